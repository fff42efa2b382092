SELECT m.id AS measure_id, t.id AS metric_id, t.name AS metric_name, m.observation_id, m.value, m.unit
FROM wh_measure m JOIN wh_metric t ON t.id = m.metric_id
WHERE t.id IN (
    SELECT b.left_id
    FROM wh_bridge b JOIN wh_entity c ON c.table_name = 'metriccategory' AND c.id = b.right_id
    WHERE b.table_name = 'metriccategory_metric' AND c.name = 'LLM Eval Aggregates'
)
