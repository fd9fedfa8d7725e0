WITH u AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM user_names)
SELECT log_partition, log_offset, rowkey, 'Hello ' || username AS greeting FROM u
WHERE username IS NOT NULL AND lower(username) <> 'randy'
