SELECT r.id AS requirement_id, r.legal_ref, r.principle, p.name AS project_name,
       count(DISTINCT v.id) AS evaluation_count, count(DISTINCT o.id) AS observation_count,
       count(m.id) AS measure_count, strftime(max(o.when_observed), '%Y-%m-%d %H:%M:%S') AS last_observed
FROM wh_entity r
JOIN wh_entity p ON p.table_name = 'project' AND p.id = r.project_1_id
LEFT JOIN wh_entity v ON v.table_name = 'evaluation' AND v.project_id = p.id
LEFT JOIN wh_observation o ON o.eval_id = v.id
LEFT JOIN wh_measure m ON m.observation_id = o.id
WHERE r.table_name = 'legalrequirement'
GROUP BY ALL
