SELECT user_id, CAST(timezone('UTC', end_time) AS DATE) AS day, CAST(sum(ms_played) AS BIGINT) AS total_ms
FROM plays GROUP BY ALL
