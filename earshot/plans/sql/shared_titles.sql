SELECT user_id, track_name, CAST(count(DISTINCT artist_name) AS BIGINT) AS artists
FROM plays WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
GROUP BY user_id, track_name HAVING count(DISTINCT artist_name) >= 2
