, days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', end_time) AS DATE) AS day FROM plays WHERE end_time IS NOT NULL
), islands AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island FROM days
)
SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
  max(day) + 2 <= (SELECT max(day) FROM days) AS ended
FROM islands GROUP BY user_id, island
