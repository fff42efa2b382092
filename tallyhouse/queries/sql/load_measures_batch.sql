WITH cells AS (
    SELECT row_no, name, as_number(cell) AS value_num
    FROM rag_rows UNPIVOT (cell FOR name IN (
        question, original_question, user_input, variant, source_language, target_language, strategy, answer,
        prediction, ground_truth, reference, reference_context, retrieved_contexts))
    UNION ALL
    SELECT row_no, name, cell
    FROM rag_rows UNPIVOT (cell FOR name IN (
        paraphrase_number, question_index, answer_relevancy, context_precision, context_recall, faithfulness,
        noise_sensitivity))
    UNION ALL
    SELECT row_no, 'translate_context', translate_context::INTEGER FROM rag_rows
)
SELECT m.id AS metric_id, row_no,
       (SELECT coalesce(max(id), 0) FROM wh_measure) + row_number() OVER (ORDER BY m.id, row_no) AS id,
       value_num, 'NA' AS unit, 'NA' AS error, 999::DOUBLE AS uncertainty, 999::BIGINT AS measurand_id
FROM cells JOIN wh_metric m USING (name)
WHERE isfinite(value_num)
