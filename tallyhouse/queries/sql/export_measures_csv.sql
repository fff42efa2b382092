SELECT nullif(value, '') AS value, nullif(error, '') AS error, uncertainty, nullif(unit, '') AS unit,
       metric_id, observation_id, measurand_id
FROM wh_measure
