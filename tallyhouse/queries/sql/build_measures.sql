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
), taken AS (
    SELECT tool_id,
           if((SELECT count(*) FROM board SEMI JOIN tools USING (name))
              >= (SELECT greatest(1, count(DISTINCT name) // 2) FROM tools),
              coalesce(name_row_no, order_row_no), order_row_no) AS row_no
    FROM paired
), scores AS (
    SELECT row_no, name, if(isnan(score), NULL, score) AS value_num
    FROM leaderboard UNPIVOT INCLUDE NULLS (score FOR name IN (COLUMNS('^[abc][12]_')))
)
SELECT o.id AS observation_id, m.id AS metric_id,
       (SELECT coalesce(max(id), 0) FROM wh_measure) + row_number() OVER (ORDER BY o.id, m.id) AS id,
       coalesce(value_num::VARCHAR, 'Not Available') AS value, value_num,
       coalesce(m.description, 'Not Available') AS unit
FROM wh_observation o JOIN taken USING (tool_id) JOIN scores s USING (row_no) JOIN wh_metric m ON m.name = s.name
