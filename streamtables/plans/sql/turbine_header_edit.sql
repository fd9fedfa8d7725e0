WITH rec AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM turbine_states)
SELECT topic, log_partition, log_offset,
  list_append(list_filter(coalesce(headers, []), lambda h: h.key IS NULL OR h.key <> 'firmware'), {'key': 'hello', 'value': CAST('world' AS BLOB)}) AS headers
FROM rec
