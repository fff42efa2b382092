WITH cells AS (
    SELECT 'verdicts' AS source, row_no, run_id, language, model, name, cell
    FROM bias_verdicts UNPIVOT INCLUDE NULLS (cell FOR name IN (
        input_type, reflection_type, template, oracle_evaluation, oracle_prediction, evaluation))
    UNION ALL
    SELECT 'responses', NULL, run_id, language, model, name, cell
    FROM bias_responses UNPIVOT INCLUDE NULLS (cell FOR name IN (instance, response))
)
SELECT source, row_no, run_id, language, model, m.id AS metric_id, name AS metric_name,
       coalesce(cell, 'Not Available') AS value, 'NA' AS unit
FROM cells JOIN wh_metric m USING (name)
