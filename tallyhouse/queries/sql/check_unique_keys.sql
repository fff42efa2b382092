WITH keyed (table_name, id, parts) AS (
    SELECT 'metric', id, [type_spec, name] FROM wh_metric
    UNION ALL SELECT 'element', id, [name, type_spec, project_id::VARCHAR] FROM wh_element
    UNION ALL SELECT 'observation', id, [name] FROM wh_observation
    UNION ALL SELECT 'measure', id, [observation_id, metric_id, measurand_id]::VARCHAR[] FROM wh_measure
    UNION ALL
    SELECT table_name, id, CASE
        WHEN table_name = 'tool' THEN [name, version]
        WHEN table_name = 'evaluation' THEN [project_id, config_id]::VARCHAR[]
        WHEN table_name = 'datashape' THEN [accepted_target_values]
        WHEN table_name IN ('project', 'configuration', 'metriccategory') THEN [name] END
    FROM wh_entity
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY table_name, parts
HAVING count(*) > 1
