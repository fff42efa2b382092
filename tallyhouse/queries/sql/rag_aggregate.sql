SELECT run_id, target_language AS language, count(*) AS total_rows_lang,
       count(DISTINCT strategy) AS unique_strategies_lang,
       avg(if(isnan(answer_relevancy), NULL, answer_relevancy)) AS avg_answer_relevancy,
       avg(if(isnan(context_precision), NULL, context_precision)) AS avg_context_precision,
       avg(if(isnan(context_recall), NULL, context_recall)) AS avg_context_recall,
       avg(if(isnan(faithfulness), NULL, faithfulness)) AS avg_faithfulness,
       avg(if(isnan(noise_sensitivity), NULL, noise_sensitivity)) AS avg_noise_sensitivity,
       count(if(isnan(answer_relevancy), NULL, answer_relevancy)) AS count_answer_relevancy,
       count(if(isnan(context_precision), NULL, context_precision)) AS count_context_precision,
       count(if(isnan(context_recall), NULL, context_recall)) AS count_context_recall,
       count(if(isnan(faithfulness), NULL, faithfulness)) AS count_faithfulness,
       count(if(isnan(noise_sensitivity), NULL, noise_sensitivity)) AS count_noise_sensitivity
FROM rag_rows
WHERE target_language IS NOT NULL
GROUP BY ALL
