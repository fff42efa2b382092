SELECT 'observation' AS kind, id, name, description FROM wh_observation
UNION ALL SELECT 'element', id, name, description FROM wh_element
UNION ALL SELECT 'metric', id, name, description FROM wh_metric
UNION ALL
SELECT table_name, id, name, description
FROM wh_entity WHERE table_name IN ('configuration', 'confparam', 'metriccategory')
