SELECT log_partition, log_offset, log_time, value FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM score_events)
