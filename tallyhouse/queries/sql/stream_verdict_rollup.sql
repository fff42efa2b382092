SELECT run_id, model, concern, language,
       count(*) FILTER (evaluation = 'Passed') AS passed_nr,
       count(*) FILTER (evaluation = 'Failed') AS failed_nr,
       count(*) FILTER (evaluation = 'Error') AS error_nr,
       count(*) - passed_nr - failed_nr - error_nr AS other_nr,
       passed_nr + failed_nr AS total, if(total = 0, 0, passed_nr / total) AS passed_pct
FROM bias_verdicts
GROUP BY run_id, model, concern, language
