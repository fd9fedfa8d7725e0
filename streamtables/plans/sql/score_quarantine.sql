WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM score_events)
SELECT log_partition, log_offset, log_time, value,
  CASE WHEN value IS NULL THEN 'null' ELSE 'malformed' END AS status
FROM rec WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
