WITH RECURSIVE links AS (
    SELECT right_id AS derived_id, left_id AS base_id
    FROM wh_bridge
    WHERE table_name = 'derived_metric'
      AND left_id IN (SELECT id FROM wh_metric) AND right_id IN (SELECT id FROM wh_metric)
), chains (derived_id, base_id, depth) AS (
    SELECT derived_id, base_id, 1 FROM links
    UNION
    SELECT c.derived_id, l.base_id, c.depth + 1
    FROM chains c JOIN links l ON l.derived_id = c.base_id
    WHERE c.depth < (SELECT count(*) FROM links)
)
SELECT derived_id, base_id, min(depth)::BIGINT AS depth,
       base_id NOT IN (SELECT derived_id FROM links) AS is_root,
       (SELECT count(*) FROM wh_measure WHERE metric_id = base_id) AS base_measures
FROM chains
GROUP BY derived_id, base_id
