WITH named AS (
    SELECT model_name, min(row_no) AS row_no, first(run_name ORDER BY row_no) AS run_name
    FROM long_results
    WHERE model_name IS NOT NULL
    GROUP BY model_name
), stored AS (
    FROM wh_element WHERE type_spec = 'model' QUALIFY id = min(id) OVER (PARTITION BY name)
), resolved AS (
    SELECT model_name,
           coalesce(id, (SELECT coalesce(max(id), 0) FROM wh_element)
                        + row_number() OVER (PARTITION BY id IS NULL ORDER BY row_no)) AS element_id,
           id IS NULL AS created, if(id IS NULL, run_name, description) AS description
    FROM named LEFT JOIN stored ON name = model_name
)
SELECT *, element_id NOT IN (SELECT id FROM wh_entity WHERE table_name = 'model') AS model_row_added
FROM resolved
