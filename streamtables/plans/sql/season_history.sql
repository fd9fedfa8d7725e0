WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM production_changes),
sl AS (
  SELECT title_id, coalesce("after".season_id, "before".season_id) AS season_id, "after".episode_count AS n, (log_time, log_partition, log_offset) AS arrival,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(created_at AS TIMESTAMP) END AS changed_at
  FROM rec WHERE change_type = 'season_length'),
seconds AS (
  SELECT title_id, season_id, changed_at, arg_max(n, arrival) AS episode_count FROM sl
  WHERE title_id IS NOT NULL AND season_id IS NOT NULL AND n IS NOT NULL AND changed_at IS NOT NULL GROUP BY 1, 2, 3),
turns AS (SELECT *, lag(episode_count) OVER (PARTITION BY title_id, season_id ORDER BY changed_at) IS DISTINCT FROM episode_count AS is_turn FROM seconds)
SELECT title_id, season_id, episode_count, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY title_id, season_id ORDER BY changed_at) AS valid_to
FROM turns WHERE is_turn
