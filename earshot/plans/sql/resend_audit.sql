, distinct_plays AS (
  SELECT DISTINCT user_id, end_time, artist_name, track_name, ms_played FROM plays
), all_plays AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS plays, CAST(sum(ms_played) AS BIGINT) AS total_ms
  FROM plays GROUP BY user_id
), dedup AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS distinct_plays,
         CAST(sum(ms_played) AS BIGINT) AS dedup_total_ms
  FROM distinct_plays GROUP BY user_id
)
SELECT a.user_id, a.plays, d.distinct_plays, a.plays - d.distinct_plays AS repeated,
       a.total_ms, d.dedup_total_ms
FROM all_plays a JOIN dedup d USING (user_id)
