WITH RECURSIVE stacked AS (
    FROM wh_entity WHERE table_name NOT IN ('measure', 'observation', 'element', 'metric')
    UNION ALL BY NAME SELECT 'measure' AS table_name, * FROM wh_measure
    UNION ALL BY NAME SELECT 'observation' AS table_name, * FROM wh_observation
    UNION ALL BY NAME SELECT 'element' AS table_name, * FROM wh_element
    UNION ALL BY NAME SELECT 'metric' AS table_name, * FROM wh_metric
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
        ('direct', 'id', 'metric'), ('derived', 'id', 'metric')
), edges AS (
    SELECT table_name, child, parent_table, parent
    FROM (SELECT table_name, id AS child, COLUMNS('^id$|_id$') FROM stacked)
    UNPIVOT (parent FOR column_name IN (COLUMNS(* EXCLUDE (table_name, child))))
    JOIN declared USING (table_name, column_name)
), doomed (table_name, id, depth) AS (
    SELECT e.table_name, child, 0
    FROM edges e ANTI JOIN stacked p ON p.table_name = e.parent_table AND p.id = e.parent
    UNION
    SELECT e.table_name, child, depth + 1
    FROM edges e JOIN doomed d ON d.table_name = e.parent_table AND d.id = e.parent
)
SELECT table_name, id, min(depth)::BIGINT AS depth FROM doomed GROUP BY ALL
