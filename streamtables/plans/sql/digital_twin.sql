WITH rec AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM turbine_states),
merged AS (
  SELECT topic, log_partition, log_offset, log_time, device_key, reading_time, wind_speed_mph, power, state_type, 0 AS fanout_index FROM rec
  UNION ALL
  SELECT topic, log_partition, log_offset, log_time, device_key, reading_time, wind_speed_mph, 'OFF', 'DESIRED', 1 FROM rec
  WHERE topic = 'reported-state-events' AND wind_speed_mph > 65 AND power = 'ON'),
slots AS (
  SELECT *, ROW_NUMBER() OVER o AS seq,
    last_value(CASE WHEN state_type = 'REPORTED' THEN {'reading_time': reading_time, 'wind_speed_mph': wind_speed_mph, 'power': power, 'state_type': state_type} END IGNORE NULLS) OVER o AS reported,
    last_value(CASE WHEN state_type = 'DESIRED' THEN {'reading_time': reading_time, 'wind_speed_mph': wind_speed_mph, 'power': power, 'state_type': state_type} END IGNORE NULLS) OVER o AS desired
  FROM merged WHERE device_key IS NOT NULL
  WINDOW o AS (PARTITION BY device_key ORDER BY log_time, topic, log_partition, log_offset, fanout_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
twins AS (SELECT device_key, arg_max_null(reported, seq) AS reported, arg_max_null(desired, seq) AS desired FROM slots GROUP BY device_key)
SELECT device_key, reported, desired FROM twins WHERE reported IS NOT NULL OR desired IS NOT NULL
