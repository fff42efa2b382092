WITH stacked AS (
    FROM wh_entity WHERE table_name NOT IN ('measure', 'observation', 'element', 'metric')
    UNION ALL BY NAME SELECT 'measure' AS table_name, * FROM wh_measure
    UNION ALL BY NAME SELECT 'observation' AS table_name, * FROM wh_observation
    UNION ALL BY NAME SELECT 'element' AS table_name, * FROM wh_element
    UNION ALL BY NAME SELECT 'metric' AS table_name, * FROM wh_metric
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stacked)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
), declared AS (
    SELECT table_name, unnest(split(names, ' ')) AS column_name
    FROM (VALUES
        ('measure', 'id unit value error uncertainty metric_id observation_id measurand_id'),
        ('observation', 'id name description observer when_observed dataset_2_id eval_id tool_id'),
        ('element', 'id name description type_spec project_id'),
        ('metric', 'id name description type_spec'),
        ('project', 'id name status'),
        ('configuration', 'id name description'),
        ('datashape', 'id accepted_target_values'),
        ('tool', 'id name source version licensing'),
        ('evaluation', 'id status config_id project_id'),
        ('legalrequirement', 'id legal_ref standard principle project_1_id'),
        ('confparam', 'id name description param_type value conf_id'),
        ('dataset', 'id source version licensing dataset_type datashape_id'),
        ('model', 'id pid data source licensing dataset_id'),
        ('feature', 'id min_value max_value feature_type features_id date_id'),
        ('direct', 'id'),
        ('derived', 'id expression'),
        ('metriccategory', 'id name description')
    ) AS t (table_name, names)
), counted AS (
    SELECT table_name, column_name, count(*) AS n,
           count(*) FILTER (cell IS NULL OR cell IN ('nan', '-nan')
                            AND column_name IN ('uncertainty', 'min_value', 'max_value')) AS missing
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(n, 0) AS row_count, coalesce(missing, 0) AS null_count,
       null_count = 0 AS passed
FROM declared LEFT JOIN counted USING (table_name, column_name)
