WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM production_changes),
sl AS (
  SELECT title_id, coalesce("after".season_id, "before".season_id) AS season_id, "after".episode_count AS n, (log_time, log_partition, log_offset) AS arrival
  FROM rec WHERE change_type = 'season_length'),
latest AS (
  SELECT title_id, season_id, arg_max(n, arrival) AS episode_count FROM sl
  WHERE title_id IS NOT NULL AND season_id IS NOT NULL AND n IS NOT NULL GROUP BY 1, 2),
seasons AS (
  SELECT title_id, list({'season_id': season_id, 'episode_count': episode_count} ORDER BY season_id) AS seasons FROM latest GROUP BY 1)
SELECT CAST(t.id AS VARCHAR) AS doc_id, t.id, t.title, coalesce(s.seasons, []) AS seasons FROM titles t LEFT JOIN seasons s ON s.title_id = t.id
