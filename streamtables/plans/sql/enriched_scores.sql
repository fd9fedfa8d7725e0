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
players AS (
  SELECT record_key, log_time AS valid_from,
    LEAD(log_time) OVER (PARTITION BY record_key ORDER BY log_time, log_partition, log_offset) AS valid_to,
    value
  FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM player_updates) p
  WHERE record_key IS NOT NULL),
live AS (
  SELECT record_key, valid_from, valid_to,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS player_name
  FROM players WHERE value IS NOT NULL),
with_player AS (
  SELECT s.log_partition, s.log_offset, s.log_time, s.score, s.product_id, s.player_id, l.player_name
  FROM scores s JOIN live l ON CAST(s.player_id AS VARCHAR) = l.record_key
   AND s.log_time >= l.valid_from AND (l.valid_to IS NULL OR s.log_time < l.valid_to)
  WHERE s.player_id IS NOT NULL),
lines AS (
  SELECT file_name, line_no, substr(line, 1, instr(line, '|') - 1) AS record_key,
    regexp_replace(substr(line, instr(line, '|') + 1), '\r$', '') AS value
  FROM product_lines WHERE instr(line, '|') > 0),
products AS (
  SELECT record_key,
    arg_max_null(CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.id') AS BIGINT) END, (file_name, line_no)) AS id,
    arg_max_null(CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END, (file_name, line_no)) AS name
  FROM lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  GROUP BY record_key),
enriched AS (
  SELECT a.log_partition, a.log_offset, a.log_time, a.player_id, a.product_id, a.player_name, p.name AS game_name, a.score
  FROM with_player a JOIN products p ON CAST(a.product_id AS VARCHAR) = p.record_key
  WHERE a.score IS NOT NULL AND a.product_id IS NOT NULL)
SELECT log_partition, log_offset, player_id, product_id, player_name, game_name, score FROM enriched
