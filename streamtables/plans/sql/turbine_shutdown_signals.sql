WITH rec AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM turbine_states)
SELECT topic, log_partition, log_offset, device_key, reading_time, wind_speed_mph, 'OFF' AS power, 'DESIRED' AS state_type
FROM rec WHERE topic = 'reported-state-events' AND wind_speed_mph > 65 AND power = 'ON'
