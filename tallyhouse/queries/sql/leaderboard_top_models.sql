WITH first_rows AS (
    SELECT stripped(llm) AS model_name, *
    FROM leaderboard
    WHERE stripped(llm) <> ''
    QUALIFY row_no = min(row_no) OVER (PARTITION BY stripped(llm))
)
SELECT name[:2] AS level, closed_open,
       row_number() OVER (PARTITION BY name, closed_open ORDER BY score DESC, row_no) AS place,
       model_name, family, size, score
FROM first_rows UNPIVOT (score FOR name IN (COLUMNS('_total$')))
WHERE closed_open IN ('Open', 'Closed') AND NOT isnan(score)
QUALIFY place <= 10
