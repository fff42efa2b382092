SELECT max(row_no) AS last_row_no, run_name, model_name, metric_family, metric_name, count(*) AS copies,
       min(row_no) AS first_row_no,
       first(metric_value ORDER BY row_no) AS first_metric_value,
       last(metric_value ORDER BY row_no) AS last_metric_value,
       row_number() OVER (ORDER BY max(row_no)) AS row_position
FROM long_results
GROUP BY run_name, model_name, metric_family, metric_name
