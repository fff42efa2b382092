SELECT o.id AS observation_id, tool.name AS tool_name, tool.licensing,
       max(as_number(m.value)) FILTER (t.name = 'a1_total') AS a1_total,
       max(as_number(m.value)) FILTER (t.name = 'a2_total') AS a2_total,
       max(as_number(m.value)) FILTER (t.name = 'b1_total') AS b1_total,
       max(as_number(m.value)) FILTER (t.name = 'b2_total') AS b2_total,
       max(as_number(m.value)) FILTER (t.name = 'c1_total') AS c1_total,
       max(as_number(m.value)) FILTER (t.name = 'c2_total') AS c2_total
FROM wh_measure m
JOIN wh_metric t ON t.id = m.metric_id AND regexp_full_match(t.name, '[abc][12]_total')
JOIN wh_observation o ON o.id = m.observation_id
LEFT JOIN wh_entity tool ON tool.table_name = 'tool' AND tool.id = o.tool_id
GROUP BY ALL
