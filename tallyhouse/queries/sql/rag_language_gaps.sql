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
SELECT own.target_language AS language, strategy, metric, count(*) AS pairs,
       avg(own.score) AS mean_score, avg(english.score) AS mean_english,
       count(*) FILTER (own.score < english.score) AS worse, count(*) FILTER (own.score > english.score) AS better
FROM scores own JOIN scores english USING (run_id, question_index, paraphrase_number, strategy, metric)
WHERE own.target_language <> 'en' AND english.target_language = 'en'
GROUP BY ALL
