SELECT user_id, total_ms, CAST(count(*) AS BIGINT) AS tracks
FROM track_totals WHERE total_ms IS NOT NULL
GROUP BY user_id, total_ms HAVING count(*) >= 2
