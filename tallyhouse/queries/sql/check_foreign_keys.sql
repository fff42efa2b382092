WITH stacked AS (
    FROM wh_entity WHERE table_name NOT IN ('measure', 'observation', 'element', 'metric')
    UNION ALL BY NAME SELECT 'measure' AS table_name, * FROM wh_measure
    UNION ALL BY NAME SELECT 'observation' AS table_name, * FROM wh_observation
    UNION ALL BY NAME SELECT 'element' AS table_name, * FROM wh_element
    UNION ALL BY NAME SELECT 'metric' AS table_name, * FROM wh_metric
    UNION ALL BY NAME FROM wh_bridge
), declared (table_name, column_name, parent_table) AS (
    VALUES
        ('measure', 'metric_id', 'metric'), ('measure', 'observation_id', 'observation'),
        ('measure', 'measurand_id', 'element'), ('observation', 'dataset_2_id', 'dataset'),
        ('observation', 'eval_id', 'evaluation'), ('observation', 'tool_id', 'tool'),
        ('element', 'project_id', 'project'), ('evaluation', 'config_id', 'configuration'),
        ('evaluation', 'project_id', 'project'), ('legalrequirement', 'project_1_id', 'project'),
        ('confparam', 'conf_id', 'configuration'), ('dataset', 'id', 'element'),
        ('dataset', 'datashape_id', 'datashape'), ('model', 'id', 'element'),
        ('model', 'dataset_id', 'dataset'), ('feature', 'id', 'element'),
        ('feature', 'features_id', 'datashape'), ('feature', 'date_id', 'datashape'),
        ('direct', 'id', 'metric'), ('derived', 'id', 'metric'),
        ('evaluation_element', 'left_id', 'evaluation'), ('evaluation_element', 'right_id', 'element'),
        ('evaluates_eval', 'left_id', 'evaluation'), ('evaluates_eval', 'right_id', 'element'),
        ('metriccategory_metric', 'left_id', 'metric'), ('metriccategory_metric', 'right_id', 'metriccategory'),
        ('derived_metric', 'left_id', 'metric'), ('derived_metric', 'right_id', 'derived')
), used AS (
    FROM (SELECT table_name, COLUMNS('^id$|_id$') FROM stacked)
    UNPIVOT (missing_id FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT u.table_name, column_name, missing_id, parent_table, count(*) AS row_count
FROM used u JOIN declared d USING (table_name, column_name)
WHERE NOT EXISTS (FROM stacked p WHERE p.table_name = d.parent_table AND p.id = u.missing_id)
GROUP BY ALL
