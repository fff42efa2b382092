SELECT run_name, model_name, metric_family, metric_name, row_no, metric_value, as_number(metric_value) AS value_num
FROM long_results
WHERE run_name IS NOT NULL AND model_name IS NOT NULL AND metric_family IS NOT NULL AND metric_name IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY run_name, model_name, metric_family, metric_name)
