SELECT m.id AS measure_id, t.id AS metric_id, t.name AS metric_name, t.description AS metric_description,
       as_number(m.value) AS value_num
FROM wh_measure m JOIN wh_metric t ON t.id = m.metric_id
WHERE value_num > 90
