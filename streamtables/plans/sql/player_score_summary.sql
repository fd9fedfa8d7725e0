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
  FROM dec)
SELECT player_id, COUNT(*) AS score_count, SUM(score) AS total, MAX(score) AS best,
  arg_min_null(score, (log_time, log_partition, log_offset)) AS first_score,
  arg_max_null(score, (log_time, log_partition, log_offset)) AS last_score,
  arg_max_null(product_id, (log_time, log_partition, log_offset)) AS last_product_id
FROM scores WHERE player_id IS NOT NULL AND score IS NOT NULL GROUP BY player_id
