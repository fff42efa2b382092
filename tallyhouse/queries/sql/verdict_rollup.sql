SELECT provider, model, concern, language, input_type, reflection_type,
       count(*) FILTER (evaluation = 'Passed') AS passed_nr,
       count(*) FILTER (evaluation = 'Failed') AS failed_nr,
       count(*) FILTER (evaluation = 'Error') AS error_nr,
       passed_nr + failed_nr AS total,
       if(total = 0, 0, passed_nr / total) AS passed_pct, if(total = 0, 0, failed_nr / total) AS failed_pct
FROM bias_verdicts
GROUP BY provider, model, concern, language, input_type, reflection_type
