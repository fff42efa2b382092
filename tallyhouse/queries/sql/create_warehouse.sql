WITH stored AS (
    SELECT 'measure' AS table_name, id, 'own' AS place FROM wh_measure
    UNION ALL SELECT 'observation', id, 'own' FROM wh_observation
    UNION ALL SELECT 'element', id, 'own' FROM wh_element
    UNION ALL SELECT 'metric', id, 'own' FROM wh_metric
    UNION ALL SELECT table_name, id, 'entity' FROM wh_entity
    UNION ALL SELECT table_name, NULL, 'bridge' FROM wh_bridge
), declared AS (
    SELECT unnest(['measure', 'observation', 'element', 'metric']) AS table_name, 'own' AS place
    UNION ALL
    SELECT unnest(['project', 'configuration', 'datashape', 'tool', 'evaluation', 'legalrequirement', 'confparam',
                   'dataset', 'model', 'feature', 'direct', 'derived', 'metriccategory']), 'entity'
    UNION ALL
    SELECT unnest(['evaluation_element', 'evaluates_eval', 'metriccategory_metric', 'derived_metric']), 'bridge'
)
SELECT d.table_name, count(s.place) AS row_count, max(s.id) AS max_id
FROM declared d LEFT JOIN stored s ON s.table_name = d.table_name AND s.place = d.place
GROUP BY d.table_name
