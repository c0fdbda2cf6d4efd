, marked AS (
  SELECT user_id, end_time, ms_played,
    CASE WHEN end_time - lag(end_time) OVER w <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS begins
  FROM plays WHERE end_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY end_time)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY end_time) AS session FROM marked
)
SELECT user_id, min(end_time) AS session_start, max(end_time) AS session_end, count(*) AS plays,
  CAST(sum(ms_played) AS BIGINT) AS total_ms
FROM numbered GROUP BY user_id, session
