WITH names AS (
    SELECT DISTINCT name FROM wh_entity WHERE table_name = 'tool' AND name IS NOT NULL
), counted (column_name, matching_rows) AS (
    SELECT 'llm', count(*) FROM leaderboard WHERE stripped(llm) IN (FROM names)
    UNION ALL
    SELECT 'family', count(*) FROM leaderboard WHERE stripped(family) IN (FROM names)
    UNION ALL
    SELECT 'closed_open', count(*) FROM leaderboard WHERE stripped(closed_open) IN (FROM names)
)
SELECT column_name, column_name = 'llm' AS is_candidate, matching_rows,
       needed_rows, column_name = 'llm' AND matching_rows >= needed_rows AS chosen
FROM (SELECT *, (SELECT greatest(1, count(*) // 2) FROM names) AS needed_rows FROM counted)
