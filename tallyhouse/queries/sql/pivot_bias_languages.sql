SELECT replace(e.name, 'global_eval__', '') AS language,
       max(as_number(m.value)) FILTER (t.name = 'Passed Nr') AS passed_nr,
       max(as_number(m.value)) FILTER (t.name = 'Failed Nr') AS failed_nr,
       max(as_number(m.value)) FILTER (t.name = 'Error Nr') AS error_nr,
       max(as_number(m.value)) FILTER (t.name = 'Passed Pct') AS passed_pct,
       max(as_number(m.value)) FILTER (t.name = 'Failed Pct') AS failed_pct,
       max(as_number(m.value)) FILTER (t.name = 'Total') AS total,
       max(as_number(m.value)) FILTER (t.name = 'Tolerance') AS tolerance
FROM wh_observation o
JOIN wh_entity d ON d.table_name = 'dataset' AND d.id = o.dataset_2_id
JOIN wh_element e ON e.id = d.id
JOIN wh_measure m ON m.observation_id = o.id
JOIN wh_metric t ON t.id = m.metric_id
WHERE o.name ILIKE 'obs__%__%_global_evaluation%'
GROUP BY ALL
