, daily AS (
  SELECT user_id, CAST(timezone('UTC', end_time) AS DATE) AS day, sum(ms_played) AS ms
  FROM plays WHERE end_time IS NOT NULL GROUP BY ALL
)
SELECT a.user_id, a.day, CAST(sum(b.ms) AS BIGINT) AS total_ms
FROM daily a JOIN daily b ON a.user_id = b.user_id AND b.day BETWEEN a.day - 27 AND a.day
GROUP BY ALL
