, played AS (
  SELECT user_id, track_name, artist_name, CAST(sum(ms_played) AS BIGINT) AS total_ms, max(end_time) AS last_played
  FROM plays GROUP BY ALL
), forgotten AS (
  SELECT * FROM played p
  WHERE last_played < (SELECT max(end_time) FROM plays q WHERE q.user_id = p.user_id) - INTERVAL 4320 HOUR
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_ms DESC NULLS LAST,
           track_name NULLS LAST, artist_name NULLS LAST) AS BIGINT) AS rank
  FROM forgotten
)
SELECT user_id, rank, track_name, artist_name, total_ms, last_played FROM ranked WHERE rank <= 20
