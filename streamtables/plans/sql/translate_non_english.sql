WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM tweets),
ok AS (SELECT * FROM rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
t AS (
  SELECT log_partition, log_offset,
    CASE WHEN json_type(value, '$.Id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.Id') AS BIGINT) END AS id,
    CASE WHEN json_type(value, '$.CreatedAt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.CreatedAt') AS BIGINT) END AS created_at,
    CASE WHEN json_type(value, '$.Text') = 'VARCHAR' THEN json_extract_string(value, '$.Text') END AS text,
    CASE WHEN json_type(value, '$.Lang') = 'VARCHAR' THEN json_extract_string(value, '$.Lang') END AS lang,
    CASE WHEN json_type(value, '$.Retweet') = 'BOOLEAN' THEN CAST(json_extract(value, '$.Retweet') AS BOOLEAN) END AS retweet
  FROM ok)
SELECT log_partition, log_offset, id, lang,
  CASE WHEN lang IS NOT NULL AND lang <> 'en' THEN 'Translated: ' || text ELSE text END AS text FROM t
