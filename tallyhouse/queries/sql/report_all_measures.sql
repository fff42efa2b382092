SELECT m.id AS measure_id, row_number() OVER (ORDER BY o.name NULLS FIRST, t.name NULLS FIRST, m.id) AS line_no,
       o.name AS observation, e.name AS measurand, t.name AS metric, m.value, m.unit
FROM wh_measure m
JOIN wh_observation o ON o.id = m.observation_id
JOIN wh_element e ON e.id = m.measurand_id
JOIN wh_metric t ON t.id = m.metric_id
