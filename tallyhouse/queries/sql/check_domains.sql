WITH stacked AS (
    FROM wh_entity WHERE table_name NOT IN ('measure', 'observation', 'element', 'metric')
    UNION ALL BY NAME SELECT 'measure' AS table_name, * FROM wh_measure
    UNION ALL BY NAME SELECT 'observation' AS table_name, * FROM wh_observation
    UNION ALL BY NAME SELECT 'element' AS table_name, * FROM wh_element
    UNION ALL BY NAME SELECT 'metric' AS table_name, * FROM wh_metric
), cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM stacked)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, id))))
), text_columns AS (
    SELECT table_name, unnest(split(names, ' ')) AS column_name
    FROM (VALUES
        ('measure', 'unit value error'),
        ('observation', 'name description observer'),
        ('element', 'name description type_spec'),
        ('metric', 'name description type_spec'),
        ('project', 'name status'),
        ('configuration', 'name description'),
        ('datashape', 'accepted_target_values'),
        ('tool', 'name source version licensing'),
        ('evaluation', 'status'),
        ('legalrequirement', 'legal_ref standard principle'),
        ('confparam', 'name description param_type value'),
        ('dataset', 'source version licensing dataset_type'),
        ('model', 'pid data source licensing'),
        ('feature', 'feature_type'),
        ('derived', 'expression'),
        ('metriccategory', 'name description')
    ) AS t (table_name, names)
), declared AS (
    SELECT *, CASE
        WHEN column_name = 'licensing' THEN ['Proprietary', 'Open_source']
        WHEN column_name = 'dataset_type' THEN ['Training', 'Test', 'Validation']
        WHEN column_name <> 'status' THEN NULL
        WHEN table_name = 'evaluation' THEN ['Processing', 'Custom', 'Archived', 'Pending', 'Done']
        ELSE ['Created', 'Ready', 'Archived', 'Closed', 'Pending'] END AS allowed
    FROM text_columns
)
SELECT table_name, id, column_name, if(allowed IS NULL, 'length', 'enum') AS problem,
       cell AS value, length(cell) AS value_length
FROM cells JOIN declared USING (table_name, column_name)
WHERE if(allowed IS NULL, length(cell) > if(column_name = 'type_spec', 50, 100), NOT list_contains(allowed, cell))
