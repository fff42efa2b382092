WITH board AS (
    SELECT row_no, stripped(llm) AS name, row_number() OVER (ORDER BY row_no) AS n FROM leaderboard
), tools AS (
    SELECT id AS tool_id, name FROM wh_entity WHERE table_name = 'tool'
), observed AS (
    SELECT tool_id, min(n) AS n, count(*) AS observations
    FROM (SELECT tool_id, row_number() OVER (ORDER BY id) AS n FROM wh_observation)
    WHERE tool_id IS NOT NULL
    GROUP BY tool_id
), paired AS (
    SELECT tool_id, coalesce(observations, 0) AS observations,
           (SELECT min(row_no) FROM board WHERE board.name = tools.name) AS name_row_no,
           (SELECT row_no FROM board WHERE board.n = observed.n) AS order_row_no
    FROM tools FULL JOIN observed USING (tool_id)
)
SELECT tool_id, name_row_no, order_row_no, coalesce(name_row_no, order_row_no) AS row_no,
       CASE WHEN name_row_no IS NOT NULL THEN 'name' WHEN order_row_no IS NOT NULL THEN 'order' ELSE 'none' END
           AS paired_by,
       observations
FROM paired
