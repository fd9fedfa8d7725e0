WITH rec AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM turbine_states WHERE device_key IS NOT NULL),
told AS (
  SELECT *, CASE WHEN state_type = 'REPORTED' AND power = 'OFF' THEN 'obeyed' WHEN state_type = 'DESIRED' AND power = 'ON' THEN 'overridden' END AS tells
  FROM rec),
following AS (
  SELECT *, first_value(tells IGNORE NULLS) OVER later AS next_tells,
    first_value(CASE WHEN tells IS NOT NULL THEN log_time END IGNORE NULLS) OVER later AS next_time
  FROM told
  WINDOW later AS (PARTITION BY device_key ORDER BY log_time, topic, log_partition, log_offset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT log_partition, log_offset, device_key, log_time AS signal_time, coalesce(next_tells, 'pending') AS outcome, next_time AS outcome_time,
  (epoch_us(next_time) - epoch_us(log_time)) // 1000 AS wait_ms
FROM following WHERE topic = 'reported-state-events' AND wind_speed_mph > 65 AND NOT isnan(wind_speed_mph) AND power = 'ON'
