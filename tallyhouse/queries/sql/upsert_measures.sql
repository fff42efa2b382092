WITH used AS (
    SELECT o.id AS observation_id, m.id AS metric_id, e.id AS measurand_id,
           arg_max(metric_value, row_no) AS new_value, min(row_no) AS first_row_no
    FROM long_results r
    JOIN (FROM wh_observation QUALIFY count(*) OVER (PARTITION BY name) = 1) o ON o.name = r.run_name
    JOIN (FROM wh_element QUALIFY count(*) OVER (PARTITION BY name) = 1) e ON e.name = r.model_name
    JOIN (FROM wh_metric QUALIFY count(*) OVER (PARTITION BY name, type_spec) = 1) m
      ON m.name = r.metric_name AND m.type_spec = r.metric_family
    WHERE metric_value IS NOT NULL
    GROUP BY ALL
)
SELECT id, observation_id, metric_id, measurand_id, coalesce(new_value, value) AS value,
       if(new_value IS NULL, unit, 'score') AS unit, error, if(new_value IS NULL, 'kept', 'updated') AS action
FROM wh_measure LEFT JOIN used USING (observation_id, metric_id, measurand_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM wh_measure) + row_number() OVER (ORDER BY first_row_no),
       observation_id, metric_id, measurand_id, new_value, 'score', 'NA', 'inserted'
FROM used ANTI JOIN wh_measure USING (observation_id, metric_id, measurand_id)
