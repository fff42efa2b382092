WITH elements AS (
    SELECT id, name, project_id,
           if(lower(type_spec) IN ('dataset', 'model', 'feature'), lower(type_spec), 'element') AS kind
    FROM wh_element
)
SELECT e.*, s.id IS NOT NULL AS has_subtype_row,
       if(kind <> 'feature', s.source, NULL) AS source,
       if(kind <> 'feature', s.licensing, NULL) AS licensing,
       if(kind = 'dataset', s.version, NULL) AS version,
       if(kind = 'dataset', s.dataset_type, NULL) AS dataset_type,
       if(kind = 'model', s.pid, NULL) AS pid,
       if(kind = 'model', s.dataset_id, NULL) AS dataset_id,
       if(kind = 'feature', s.feature_type, NULL) AS feature_type,
       if(kind = 'feature', s.min_value, NULL) AS min_value,
       if(kind = 'feature', s.max_value, NULL) AS max_value
FROM elements e LEFT JOIN wh_entity s ON s.table_name = e.kind AND s.id = e.id AND e.kind <> 'element'
