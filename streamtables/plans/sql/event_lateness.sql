WITH raw AS (
  SELECT 'pulse_events' AS log, log_partition, log_offset, reading_time AS t FROM pulse_events
  UNION ALL SELECT 'body_temps', log_partition, log_offset, reading_time FROM body_temps
  UNION ALL SELECT topic, log_partition, log_offset, reading_time FROM turbine_states
  UNION ALL SELECT 'production_changes', log_partition, log_offset, created_at FROM production_changes),
rec AS (SELECT DISTINCT ON (log, log_partition, log_offset) * FROM raw),
timed AS (
  SELECT *, CASE
    WHEN log = 'production_changes' THEN CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch_ms(CAST(t AS TIMESTAMP)) END
    WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z') THEN epoch_ms(CAST(replace(replace(t, 'T', ' '), 'Z', '') AS TIMESTAMP)) END AS ms
  FROM rec),
late AS (
  SELECT log, ms, greatest(0, max(ms) OVER (PARTITION BY log, log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms) AS late_ms
  FROM timed),
placed AS (
  SELECT log, ms, CASE WHEN ms IS NOT NULL THEN coalesce(late_ms, 0) END AS late_ms,
    row_number() OVER (PARTITION BY log, ms IS NULL ORDER BY coalesce(late_ms, 0)) AS place, count(ms) OVER (PARTITION BY log) AS n
  FROM late)
SELECT log, count(*) AS record_count, count(*) - count(ms) AS untimed_count, count(*) FILTER (late_ms > 0) AS late_count,
  min(late_ms) FILTER (ms IS NOT NULL AND 100 * place >= 99 * n) AS p99_ms,
  min(late_ms) FILTER (ms IS NOT NULL AND 1000 * place >= 999 * n) AS p999_ms, max(late_ms) AS max_ms
FROM placed GROUP BY log
