WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM score_events),
dec AS (
  SELECT log_partition, log_offset, log_time, value,
    CASE WHEN value IS NULL THEN 'null'
         WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed' ELSE 'ok' END AS status
  FROM rec),
scores AS (
  SELECT log_partition, log_offset, log_time, status,
    CASE WHEN status = 'ok' AND json_type(value, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.score') AS DOUBLE) END AS score,
    CASE WHEN status = 'ok' AND json_type(value, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.product_id') AS BIGINT) END AS product_id,
    CASE WHEN status = 'ok' AND json_type(value, '$.player_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.player_id') AS BIGINT) END AS player_id
  FROM dec),
lines AS (
  SELECT file_name, line_no, substr(line, 1, instr(line, '|') - 1) AS record_key,
    regexp_replace(substr(line, instr(line, '|') + 1), '\r$', '') AS value
  FROM product_lines WHERE instr(line, '|') > 0),
products AS (
  SELECT record_key,
    arg_max_null(CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.id') AS BIGINT) END, (file_name, line_no)) AS id,
    arg_max_null(CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END, (file_name, line_no)) AS name
  FROM lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  GROUP BY record_key)
SELECT s.log_partition, s.log_offset, s.score, s.product_id, s.player_id, p.name AS game_name
FROM scores s JOIN products p ON CAST(s.product_id AS VARCHAR) = p.record_key
