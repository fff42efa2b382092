WITH elements AS (
    SELECT id, name FROM wh_element
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM wh_element) + row_number() OVER (ORDER BY min(row_no)), model_name
    FROM long_results r ANTI JOIN wh_element e ON e.name = r.model_name
    WHERE model_name IS NOT NULL
    GROUP BY model_name
), probed AS (
    SELECT row_no, as_number(metric_value) AS value_num,
           (SELECT list(id) FROM wh_metric WHERE name = r.metric_name AND type_spec = r.metric_family) AS metrics,
           (SELECT list(id) FROM wh_observation WHERE name = r.run_name) AS observations,
           (SELECT list(id) FROM elements WHERE name = r.model_name) AS models
    FROM long_results r
), judged AS (
    SELECT *, CASE
        WHEN len(metrics) > 1 OR len(observations) > 1 OR len(models) > 1 THEN 'ambiguous'
        WHEN value_num IS NULL OR metrics IS NULL OR observations IS NULL OR models IS NULL THEN 'incomplete'
        ELSE 'loaded' END AS status
    FROM probed
)
SELECT row_no, status,
       if(status = 'loaded', (SELECT coalesce(max(id), 0) FROM wh_measure)
                             + row_number() OVER (PARTITION BY status ORDER BY row_no), NULL) AS measure_id,
       value_num,
       if(len(metrics) = 1, metrics[1], NULL) AS metric_id,
       if(len(observations) = 1, observations[1], NULL) AS observation_id,
       if(len(models) = 1, models[1], NULL) AS measurand_id
FROM judged
