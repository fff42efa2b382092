WITH latest AS (
    FROM rag_rows
    WHERE question_index IS NOT NULL AND paraphrase_number IS NOT NULL
      AND strategy IS NOT NULL AND target_language IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (
        PARTITION BY run_id, question_index, paraphrase_number, strategy, target_language)
), scores AS (
    FROM latest UNPIVOT (score FOR metric IN (
        answer_relevancy, context_precision, context_recall, faithfulness, noise_sensitivity))
    WHERE NOT isnan(score)
)
SELECT run_id, question_index, target_language, strategy, metric, count(*) AS wordings,
       max(score) FILTER (paraphrase_number = 0) AS original_score,
       min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score
FROM scores
GROUP BY ALL
HAVING count(*) >= 2
