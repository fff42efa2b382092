WITH probes AS (
    SELECT 'metric' AS lookup_table, row_no, metric_name AS name, metric_family AS family,
           (SELECT count(*) FROM wh_metric m WHERE m.name = metric_name AND m.type_spec = metric_family) AS matches
    FROM long_results WHERE metric_name IS NOT NULL AND metric_family IS NOT NULL
    UNION ALL
    SELECT 'observation', row_no, run_name, NULL, (SELECT count(*) FROM wh_observation o WHERE o.name = run_name)
    FROM long_results WHERE run_name IS NOT NULL
    UNION ALL
    SELECT 'element', row_no, model_name, NULL, (SELECT count(*) FROM wh_element e WHERE e.name = model_name)
    FROM long_results WHERE model_name IS NOT NULL
)
SELECT lookup_table, min(row_no) AS first_row_no, name, family,
       if(matches = 0, 'unknown', 'ambiguous') AS problem, matches, count(*) AS source_rows
FROM probes
WHERE matches <> 1
GROUP BY ALL
