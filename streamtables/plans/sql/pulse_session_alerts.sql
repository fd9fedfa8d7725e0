WITH pulses AS (
  SELECT *, CASE WHEN regexp_full_match(reading_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
    THEN date_trunc('millisecond', CAST(replace(replace(reading_time, 'T', ' '), 'Z', '') AS TIMESTAMP)) END AS parsed
  FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM pulse_events)),
pulses_timed AS (
  SELECT *, coalesce(parsed, max(parsed) OVER (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS event_time
  FROM pulses),
temps AS (
  SELECT *, CASE WHEN regexp_full_match(reading_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
    THEN date_trunc('millisecond', CAST(replace(replace(reading_time, 'T', ' '), 'Z', '') AS TIMESTAMP)) END AS parsed
  FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM body_temps)),
temps_timed AS (
  SELECT *, coalesce(parsed, max(parsed) OVER (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS event_time
  FROM temps),
starts AS (
  SELECT patient_key, event_time, log_partition, log_offset, coalesce(epoch_ms(event_time) - epoch_ms(lag(event_time) OVER o) > 5000, true) AS is_start
  FROM pulses_timed WHERE event_time IS NOT NULL AND patient_key IS NOT NULL
  WINDOW o AS (PARTITION BY patient_key ORDER BY event_time, log_partition, log_offset)),
numbered AS (
  SELECT *, sum(is_start::INT) OVER (PARTITION BY patient_key ORDER BY event_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING) AS session FROM starts),
sessions AS (
  SELECT patient_key, session, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS pulse_count FROM numbered GROUP BY 1, 2)
SELECT s.patient_key, session_start, session_end, pulse_count, count(*) AS fever_count, max(temperature) AS max_temperature, min(event_time) AS first_fever_time
FROM sessions s JOIN temps_timed t ON t.patient_key = s.patient_key AND event_time BETWEEN session_start AND session_end
WHERE temperature > 100.4 AND NOT isnan(temperature)
GROUP BY 1, 2, 3, 4
