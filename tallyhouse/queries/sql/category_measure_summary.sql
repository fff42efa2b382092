SELECT c.id AS category_id, t.id AS metric_id, m.unit, c.name AS category_name, t.name AS metric_name,
       count(*) AS measure_count, count(m.x) AS numeric_count,
       min(m.x) AS min_value, avg(m.x) AS mean_value, max(m.x) AS max_value
FROM (SELECT DISTINCT * FROM wh_bridge) b
JOIN wh_entity c ON c.table_name = 'metriccategory' AND c.id = b.right_id
JOIN wh_metric t ON t.id = b.left_id
JOIN (SELECT metric_id, unit, as_number(value) AS x FROM wh_measure) m ON m.metric_id = t.id
WHERE b.table_name = 'metriccategory_metric'
GROUP BY ALL
