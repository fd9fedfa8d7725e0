WITH deliveries AS (
  SELECT 'score_events' AS log, log_partition, log_offset, log_time FROM score_events
  UNION ALL SELECT 'player_updates' AS log, log_partition, log_offset, log_time FROM player_updates
  UNION ALL SELECT 'tweets' AS log, log_partition, log_offset, log_time FROM tweets
  UNION ALL SELECT 'user_names' AS log, log_partition, log_offset, log_time FROM user_names
  UNION ALL SELECT 'pulse_events' AS log, log_partition, log_offset, log_time FROM pulse_events
  UNION ALL SELECT 'body_temps' AS log, log_partition, log_offset, log_time FROM body_temps
  UNION ALL SELECT 'patient_events' AS log, log_partition, log_offset, log_time FROM patient_events
  UNION ALL SELECT 'production_changes' AS log, log_partition, log_offset, log_time FROM production_changes
  UNION ALL SELECT topic, log_partition, log_offset, log_time FROM turbine_states
), records AS (
  SELECT log, log_partition, log_offset, min(log_time) AS appended, count(*) AS n FROM deliveries GROUP BY ALL
), ordered AS (
  SELECT *, lag(appended) OVER (PARTITION BY log, log_partition ORDER BY log_offset) AS before FROM records
)
SELECT log, log_partition, sum(n)::BIGINT AS row_count, count(*) AS record_count, (sum(n) - count(*))::BIGINT AS repeated_count,
  min(log_offset) AS first_offset, max(log_offset) AS last_offset, max(log_offset) - min(log_offset) + 1 - count(*) AS missing_count,
  count(*) FILTER (appended < before) AS backward_count, min(appended) AS first_time, max(appended) AS last_time
FROM ordered GROUP BY log, log_partition
