SELECT v.id AS eval_id, e.id AS element_id, v.status, e.name AS element_name, e.type_spec,
       bool_or(b.table_name = 'evaluation_element') AS is_referenced,
       bool_or(b.table_name = 'evaluates_eval') AS is_evaluated
FROM wh_bridge b
JOIN wh_entity v ON v.table_name = 'evaluation' AND v.id = b.left_id
JOIN wh_element e ON e.id = b.right_id
WHERE b.table_name IN ('evaluation_element', 'evaluates_eval')
GROUP BY ALL
