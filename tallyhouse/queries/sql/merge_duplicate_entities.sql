WITH simple AS (
    SELECT table_name, id, min(id) OVER (PARTITION BY table_name, a, b) AS kept_id
    FROM (
        SELECT 'metric' AS table_name, id, type_spec AS a, name AS b FROM wh_metric
        UNION ALL SELECT 'observation', id, name, '' FROM wh_observation
        UNION ALL SELECT table_name, id, name, '' FROM wh_entity
                  WHERE table_name IN ('project', 'configuration', 'metriccategory')
        UNION ALL SELECT table_name, id, name, version FROM wh_entity WHERE table_name = 'tool'
        UNION ALL SELECT table_name, id, accepted_target_values, '' FROM wh_entity WHERE table_name = 'datashape'
    )
    WHERE a IS NOT NULL AND b IS NOT NULL
), kept AS (
    FROM simple
    UNION ALL
    SELECT 'evaluation', v.id, min(v.id) OVER (PARTITION BY coalesce(p.kept_id, project_id), coalesce(c.kept_id, config_id))
    FROM wh_entity v
    LEFT JOIN simple p ON p.table_name = 'project' AND p.id = project_id
    LEFT JOIN simple c ON c.table_name = 'configuration' AND c.id = config_id
    WHERE v.table_name = 'evaluation' AND project_id IS NOT NULL AND config_id IS NOT NULL
    UNION ALL
    SELECT 'element', e.id, min(e.id) OVER (PARTITION BY name, type_spec, coalesce(p.kept_id, project_id))
    FROM wh_element e LEFT JOIN simple p ON p.table_name = 'project' AND p.id = project_id
    WHERE name IS NOT NULL AND type_spec IS NOT NULL AND project_id IS NOT NULL
), referred AS (
    SELECT unnest(['metric', 'observation', 'element']) AS table_name,
           unnest([metric_id, observation_id, measurand_id]) AS id
    FROM wh_measure
)
SELECT k.table_name, k.id, kept_id, count(r.id) AS measures_moved
FROM kept k LEFT JOIN referred r ON r.table_name = k.table_name AND r.id = k.id
WHERE k.id > kept_id
GROUP BY ALL
