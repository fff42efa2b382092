WITH logged AS (
    SELECT metric_family AS type_spec, metric_name AS name, max(row_no) AS row_no
    FROM long_results
    WHERE metric_family IS NOT NULL AND metric_name IS NOT NULL
    GROUP BY ALL
)
SELECT id, type_spec, name,
       if(row_no IS NULL, description, 'Auto-imported metric') AS description,
       if(row_no IS NULL, 'kept', 'updated') AS action
FROM wh_metric LEFT JOIN logged USING (type_spec, name)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM wh_metric) + row_number() OVER (ORDER BY row_no),
       type_spec, name, 'Auto-imported metric', 'inserted'
FROM logged ANTI JOIN wh_metric USING (type_spec, name)
