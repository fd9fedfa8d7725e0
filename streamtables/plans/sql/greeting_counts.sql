WITH u AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM user_names)
SELECT COUNT(*) AS received, COUNT(*) FILTER (WHERE username IS NOT NULL AND lower(username) <> 'randy') AS kept,
  COUNT(*) - COUNT(*) FILTER (WHERE username IS NOT NULL AND lower(username) <> 'randy') AS dropped FROM u
