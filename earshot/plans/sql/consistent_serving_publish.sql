SELECT 'track' AS level, user_id, track_name, artist_name, total_ms FROM track_totals
UNION ALL
SELECT 'artist', user_id, NULL, artist_name, total_ms FROM artist_totals
UNION ALL
SELECT 'listener', user_id, NULL, NULL, total_ms FROM listener_totals
