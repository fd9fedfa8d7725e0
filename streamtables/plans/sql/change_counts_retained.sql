WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM production_changes WHERE log_time <= TIMESTAMPTZ '2025-03-10 00:00:00+00'),
sl AS (
  SELECT log_partition, log_offset, log_time, rowkey, title_id, created_at,
    coalesce("after".season_id, "before".season_id) AS season_id,
    "before".episode_count AS old_episode_count, "after".episode_count AS new_episode_count
  FROM rec WHERE change_type = 'season_length'),
kept AS (
  SELECT sl.*, t.title, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS event_time
  FROM sl JOIN titles t ON sl.title_id = t.id
  WHERE regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
w AS (
  SELECT *, max(event_time) OVER (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
    time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end
  FROM kept),
counts AS (
  SELECT title_id, season_id, window_start, window_end, COUNT(*) AS change_count,
    arg_max(new_episode_count, (log_time, log_partition, log_offset)) FILTER (WHERE new_episode_count IS NOT NULL) AS episode_count
  FROM w WHERE NOT coalesce(window_end + INTERVAL 10 MINUTE <= stream_time, false) GROUP BY ALL),
retained AS (
  SELECT c.* FROM counts c, (SELECT max(event_time) AS t FROM kept) h WHERE c.window_start > h.t - INTERVAL 2 DAY)
SELECT * FROM retained
