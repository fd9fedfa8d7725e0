WITH rec AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM turbine_states),
p AS (SELECT *, CASE WHEN regexp_full_match(reading_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
      THEN date_trunc('millisecond', CAST(replace(replace(reading_time, 'T', ' '), 'Z', '') AS TIMESTAMP)) END AS parsed FROM rec),
st AS (SELECT *, max(parsed) OVER (PARTITION BY topic, log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_before FROM p)
SELECT topic, log_partition, log_offset, device_key, coalesce(parsed, stream_before) AS event_time, parsed IS NULL AND stream_before IS NOT NULL AS fallback FROM st
