WITH stored AS (
    SELECT DISTINCT left_id AS eval_id, right_id AS element_id FROM wh_bridge WHERE table_name = 'evaluates_eval'
), proposed AS (
    SELECT v.id, e.id
    FROM wh_measure m
    JOIN wh_observation o ON o.id = m.observation_id
    JOIN wh_entity v ON v.table_name = 'evaluation' AND v.id = o.eval_id
    JOIN wh_element e ON e.id = m.measurand_id AND lower(e.type_spec) = 'model'
)
SELECT *, false AS added FROM stored
UNION ALL
SELECT *, true FROM (FROM proposed EXCEPT FROM stored)
