SELECT row_number() OVER (ORDER BY o.id, t.id, m.id) AS line_no, m.id AS measure_id,
       t.name AS metric_name, o.name AS observation_name, m.value
FROM wh_measure m JOIN wh_metric t ON t.id = m.metric_id JOIN wh_observation o ON o.id = m.observation_id
QUALIFY line_no <= 50
