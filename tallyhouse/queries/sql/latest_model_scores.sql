WITH latest AS (
    SELECT m.measurand_id, m.metric_id, e.name AS model_name, t.name AS metric_name, m.id AS measure_id,
           as_number(m.value) AS value_num
    FROM wh_measure m
    JOIN wh_observation o ON o.id = m.observation_id
    JOIN wh_element e ON e.id = m.measurand_id
    JOIN wh_metric t ON t.id = m.metric_id
    WHERE lower(e.type_spec) = 'model' AND value_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.id, t.id ORDER BY o.when_observed DESC NULLS LAST, m.id DESC) = 1
)
SELECT *, rank() OVER (PARTITION BY metric_id ORDER BY value_num DESC) AS place FROM latest
