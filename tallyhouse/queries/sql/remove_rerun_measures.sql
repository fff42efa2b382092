SELECT min(id) AS id, observation_id, metric_id, measurand_id, value, unit, count(*) AS copies
FROM wh_measure
WHERE observation_id IS NOT NULL AND metric_id IS NOT NULL AND measurand_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT id, observation_id, metric_id, measurand_id, value, unit, 1
FROM wh_measure
WHERE observation_id IS NULL OR metric_id IS NULL OR measurand_id IS NULL
