SELECT t.id, t.name, t.description, t.type_spec,
       direct.id IS NOT NULL AS is_direct, derived.id IS NOT NULL AS is_derived, derived.expression,
       count(m.id) AS measure_count, count(as_number(m.value)) AS numeric_count,
       count(DISTINCT m.observation_id) AS observation_count
FROM wh_metric t
LEFT JOIN wh_entity direct ON direct.table_name = 'direct' AND direct.id = t.id
LEFT JOIN wh_entity derived ON derived.table_name = 'derived' AND derived.id = t.id
LEFT JOIN wh_measure m ON m.metric_id = t.id
GROUP BY ALL
