WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM production_changes WHERE log_time <= TIMESTAMPTZ '9999-01-01 00:00:00+00'),
sl AS (
  SELECT log_partition, log_offset, log_time, rowkey, title_id, created_at,
    coalesce("after".season_id, "before".season_id) AS season_id,
    "before".episode_count AS old_episode_count, "after".episode_count AS new_episode_count
  FROM rec WHERE change_type = 'season_length')
SELECT title_id, season_id, COUNT(*) AS change_count,
  arg_max(new_episode_count, (log_time, log_partition, log_offset)) FILTER (WHERE new_episode_count IS NOT NULL) AS episode_count
FROM sl GROUP BY ALL
