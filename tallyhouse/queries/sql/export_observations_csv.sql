SELECT nullif(observer, '') AS observer, date_trunc('second', when_observed) AS when_observed,
       tool_id, eval_id, dataset_2_id, nullif(name, '') AS name, nullif(description, '') AS description
FROM wh_observation
