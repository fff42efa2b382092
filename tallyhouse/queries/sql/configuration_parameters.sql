SELECT c.id AS config_id, c.name, count(p.id) AS param_count,
       coalesce(list(concat(p.name, '=', p.value) ORDER BY p.id) FILTER (p.id IS NOT NULL), []) AS params,
       (SELECT count(*) FROM wh_entity v WHERE v.table_name = 'evaluation' AND v.config_id = c.id)
           AS evaluation_count
FROM wh_entity c LEFT JOIN wh_entity p ON p.table_name = 'confparam' AND p.conf_id = c.id
WHERE c.table_name = 'configuration'
GROUP BY c.id, c.name
