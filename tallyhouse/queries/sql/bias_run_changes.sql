WITH runs AS (
    SELECT model, lower(concern) AS concern, language, run_id, count(*) AS total,
           count(*) FILTER (evaluation = 'Passed') AS passed, min(tested_at) AS started
    FROM bias_verdicts
    WHERE evaluation IN ('Passed', 'Failed') AND model IS NOT NULL AND concern IS NOT NULL AND language IS NOT NULL
    GROUP BY ALL
)
SELECT model, concern, language, run_id, total, passed / total AS passed_pct,
       lag(run_id) OVER w AS previous_run_id, lag(passed / total) OVER w AS previous_pct,
       CASE sign(passed * lag(total) OVER w - total * lag(passed) OVER w)
           WHEN 1 THEN 'better' WHEN -1 THEN 'worse' WHEN 0 THEN 'same' ELSE 'first' END AS trend
FROM runs
WINDOW w AS (PARTITION BY model, concern, language ORDER BY started, run_id)
