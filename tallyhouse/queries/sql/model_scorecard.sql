WITH mentions AS (
    SELECT lower(stripped(llm)) AS model_key, row_no AS exam_row, if(isnan(score), NULL, score) AS score
    FROM leaderboard UNPIVOT INCLUDE NULLS (score FOR level IN (COLUMNS('_total$')))
    UNION ALL BY NAME
    SELECT lower(stripped(model)) AS model_key, CASE evaluation WHEN 'Passed' THEN 1 WHEN 'Failed' THEN 0 END AS passed
    FROM bias_verdicts
    UNION ALL BY NAME
    SELECT lower(stripped(model_name)) AS model_key, run_name FROM long_results
)
SELECT model_key, count(DISTINCT exam_row) AS exam_rows, avg(score) AS exam_mean,
       count(passed) AS bias_tests, avg(passed) AS bias_passed_pct, count(DISTINCT run_name) AS logged_runs
FROM mentions
WHERE model_key <> ''
GROUP BY model_key
