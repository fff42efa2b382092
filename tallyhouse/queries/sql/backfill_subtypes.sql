WITH needed AS (
    SELECT lower(type_spec) AS subtype, id, name
    FROM wh_element WHERE lower(type_spec) IN ('dataset', 'model', 'feature')
    UNION ALL
    SELECT lower(type_spec), id, name FROM wh_metric WHERE lower(type_spec) IN ('direct', 'derived')
)
SELECT n.* FROM needed n ANTI JOIN wh_entity e ON e.table_name = n.subtype AND e.id = n.id
