WITH first_rows AS (
    SELECT stripped(llm) AS model_name, COLUMNS('^[abc][12]_')
    FROM leaderboard
    WHERE llm IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY stripped(llm))
), stored AS (
    SELECT o.name AS model_name, t.name AS metric_name, m.id AS measure_id, as_number(m.value) AS stored_value
    FROM wh_measure m JOIN wh_observation o ON o.id = m.observation_id JOIN wh_metric t ON t.id = m.metric_id
    QUALIFY m.id = max(m.id) OVER (PARTITION BY o.name, t.name)
)
SELECT model_name, metric_name, if(isnan(score), NULL, score) AS board_value, measure_id, stored_value,
       CASE WHEN measure_id IS NULL THEN 'not_stored'
            WHEN board_value IS NULL AND stored_value IS NULL THEN 'same'
            WHEN abs(board_value - stored_value) < 0.000001 THEN 'same'
            ELSE 'different' END AS status
FROM first_rows UNPIVOT INCLUDE NULLS (score FOR metric_name IN (COLUMNS('^[abc][12]_')))
LEFT JOIN stored USING (model_name, metric_name)
