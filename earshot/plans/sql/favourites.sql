SELECT t.user_id, t.track_name, t.artist_name AS track_artist, t.total_ms AS track_ms,
       a.artist_name, a.total_ms AS artist_ms
FROM ranked_tracks t JOIN ranked_artists a ON a.user_id = t.user_id AND a.rank = 1
WHERE t.rank = 1
