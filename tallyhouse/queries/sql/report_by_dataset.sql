SELECT m.id AS measure_id, o.name AS observation, replace(e.name, 'global_eval__', '') AS language,
       t.name AS metric, as_number(m.value) AS value_num
FROM wh_observation o
JOIN wh_entity d ON d.table_name = 'dataset' AND d.id = o.dataset_2_id
JOIN wh_element e ON e.id = d.id
JOIN wh_measure m ON m.observation_id = o.id
JOIN wh_metric t ON t.id = m.metric_id
WHERE o.name ILIKE 'obs__%__%_global_evaluation%'
