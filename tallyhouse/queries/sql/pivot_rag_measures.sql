WITH measured AS (
    SELECT replace(e.name, 'Lang=', '') AS language, t.name, m.unit, as_number(m.value) AS x
    FROM wh_measure m
    JOIN wh_observation o ON o.id = m.observation_id
    JOIN wh_element e ON e.id = m.measurand_id
    JOIN wh_metric t ON t.id = m.metric_id
)
SELECT language,
       max(x) FILTER (name = 'total_rows' AND unit = 'count') AS total_rows_lang,
       max(x) FILTER (name = 'unique_strategies' AND unit = 'count') AS unique_strategies_lang,
       avg(x) FILTER (name = 'answer_relevancy' AND unit = 'ratio') AS avg_answer_relevancy,
       avg(x) FILTER (name = 'context_precision' AND unit = 'ratio') AS avg_context_precision,
       avg(x) FILTER (name = 'context_recall' AND unit = 'ratio') AS avg_context_recall,
       avg(x) FILTER (name = 'faithfulness' AND unit = 'ratio') AS avg_faithfulness,
       avg(x) FILTER (name = 'noise_sensitivity' AND unit = 'ratio') AS avg_noise_sensitivity,
       sum(x) FILTER (name = 'answer_relevancy_count' AND unit = 'count') AS count_answer_relevancy,
       sum(x) FILTER (name = 'context_precision_count' AND unit = 'count') AS count_context_precision,
       sum(x) FILTER (name = 'context_recall_count' AND unit = 'count') AS count_context_recall,
       sum(x) FILTER (name = 'faithfulness_count' AND unit = 'count') AS count_faithfulness,
       sum(x) FILTER (name = 'noise_sensitivity_count' AND unit = 'count') AS count_noise_sensitivity
FROM measured
GROUP BY language
