SELECT m.id AS measure_id, o.name AS observation_name, t.name AS tool_name, v.status AS evaluation_status,
       c.name AS configuration_name, p.name AS project_name,
       t.id IS NOT NULL AND c.id IS NOT NULL AND p.id IS NOT NULL AS complete
FROM wh_measure m
LEFT JOIN wh_observation o ON o.id = m.observation_id
LEFT JOIN wh_entity t ON t.table_name = 'tool' AND t.id = o.tool_id
LEFT JOIN wh_entity v ON v.table_name = 'evaluation' AND v.id = o.eval_id
LEFT JOIN wh_entity c ON c.table_name = 'configuration' AND c.id = v.config_id
LEFT JOIN wh_entity p ON p.table_name = 'project' AND p.id = v.project_id
