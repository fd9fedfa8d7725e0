WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM player_updates WHERE record_key IS NOT NULL),
latest AS (
  SELECT record_key, arg_max_null(value, (log_time, log_partition, log_offset)) AS value,
    arg_max_null(value IS NULL, (log_time, log_partition, log_offset)) AS deleted,
    MAX((log_time, log_partition, log_offset)) AS o
  FROM rec GROUP BY record_key)
SELECT record_key,
  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
  o[1] AS log_time
FROM latest WHERE NOT deleted
