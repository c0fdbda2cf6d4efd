SELECT user_id, 'track' AS list, rank, track_name AS name, artist_name, total_ms
FROM ranked_tracks WHERE rank <= 15
UNION ALL
SELECT user_id, 'artist' AS list, rank, artist_name AS name, NULL AS artist_name, total_ms
FROM ranked_artists WHERE rank <= 15
