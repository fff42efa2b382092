WITH cells AS (
    SELECT row_no, run_id, name, cell AS text, NULL::DOUBLE AS value_num
    FROM rag_rows UNPIVOT INCLUDE NULLS (cell FOR name IN (
        question, original_question, user_input, variant, source_language, target_language, strategy, answer,
        prediction, ground_truth, reference, reference_context, retrieved_contexts))
    UNION ALL
    SELECT row_no, run_id, name, NULL, if(isnan(cell), NULL, cell)
    FROM rag_rows UNPIVOT INCLUDE NULLS (cell FOR name IN (
        paraphrase_number, question_index, answer_relevancy, context_precision, context_recall, faithfulness,
        noise_sensitivity))
    UNION ALL
    SELECT row_no, run_id, 'translate_context',
           CASE translate_context WHEN true THEN 'True' WHEN false THEN 'False' END, NULL
    FROM rag_rows
)
SELECT row_no, m.id AS metric_id, run_id, name AS metric_name,
       if(value_num IS NULL, coalesce(text, 'Not Available'), NULL) AS value_text, value_num
FROM cells JOIN wh_metric m USING (name)
WHERE m.type_spec = 'raw'
