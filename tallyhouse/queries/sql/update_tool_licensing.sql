WITH latest AS (
    SELECT stripped(llm) AS name, row_no, closed_open
    FROM leaderboard
    QUALIFY row_no = max(row_no) OVER (PARTITION BY stripped(llm))
)
SELECT id, name, source, version, if(row_no IS NULL, licensing, closed_open) AS licensing,
       row_no IS NOT NULL AS updated
FROM wh_entity LEFT JOIN latest USING (name)
WHERE table_name = 'tool'
