WITH u AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM user_names)
SELECT log_partition, log_offset, rowkey, log_time, 'Hello, ' || username AS greeting FROM u
