WITH sittings AS (
    SELECT row_number() OVER (ORDER BY row_no) AS observation_id, llm AS tool_name, closed_open AS licensing,
           coalesce((SELECT min(row_no) FROM leaderboard b WHERE stripped(b.llm) = own.llm), row_no) AS score_row
    FROM leaderboard own
    WHERE llm IS NOT NULL
), catalog AS (
    SELECT row_number() OVER (ORDER BY id) AS metric_id, name AS metric_name,
           coalesce(description, 'Not Available') AS unit
    FROM wh_metric
), scores AS (
    SELECT row_no AS score_row, metric_name, if(isnan(score), NULL, score) AS value_num
    FROM leaderboard UNPIVOT INCLUDE NULLS (score FOR metric_name IN (COLUMNS('^[abc][12]_')))
)
SELECT observation_id, metric_id, row_number() OVER (ORDER BY observation_id, metric_id) AS measure_id,
       tool_name, licensing, metric_name, unit, value_num
FROM sittings JOIN scores USING (score_row) JOIN catalog USING (metric_name)
