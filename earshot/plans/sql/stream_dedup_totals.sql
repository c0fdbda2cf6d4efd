, distinct_plays AS (
  SELECT DISTINCT user_id, end_time, artist_name, track_name, ms_played FROM plays
)
SELECT user_id, track_name, artist_name, CAST(sum(ms_played) AS BIGINT) AS total_ms
FROM distinct_plays GROUP BY ALL
