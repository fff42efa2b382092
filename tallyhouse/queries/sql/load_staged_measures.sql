SELECT (SELECT max(id) FROM wh_measure) + row_number() OVER (ORDER BY id) AS id,
       coalesce(nullif(value, ''), 'Not Available') AS value,
       coalesce(nullif(error, ''), 'Not Available') AS error,
       CASE WHEN isfinite(uncertainty) THEN uncertainty END AS uncertainty,
       coalesce(nullif(unit, ''), 'Not Available') AS unit,
       metric_id, observation_id,
       coalesce(nullif(measurand_id, 999),
                (SELECT coalesce(min(id) FILTER (name = 'Not Available'), max(id) + 1, 1) FROM wh_element)) AS measurand_id
FROM wh_measure
WHERE metric_id IS NOT NULL AND observation_id IS NOT NULL
