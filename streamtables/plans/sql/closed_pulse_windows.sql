WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM pulse_events),
p AS (SELECT *, CASE WHEN regexp_full_match(reading_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
      THEN date_trunc('millisecond', CAST(replace(replace(reading_time, 'T', ' '), 'Z', '') AS TIMESTAMP)) END AS parsed FROM rec),
st AS (SELECT *, max(parsed) OVER (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_before FROM p),
e AS (SELECT *, coalesce(parsed, stream_before) AS event_time, parsed IS NULL AND stream_before IS NOT NULL AS fallback FROM st),
fin AS (SELECT log_partition, max(event_time) AS stream_final FROM e GROUP BY 1),
w AS (SELECT e.*, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end
      FROM e WHERE event_time IS NOT NULL AND patient_key IS NOT NULL),
counts AS (
  SELECT patient_key, window_start, window_end, COUNT(*) AS pulse_count, max(event_time) AS window_time,
    bool_or(window_end + INTERVAL 5 SECOND <= f.stream_final) AS closed
  FROM w JOIN fin f USING (log_partition)
  WHERE NOT coalesce(window_end + INTERVAL 5 SECOND <= stream_before, false)
  GROUP BY ALL)
SELECT patient_key, window_start, window_end, pulse_count, window_time FROM counts WHERE closed
