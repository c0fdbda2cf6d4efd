SELECT l.user_id, p.display_name, t.track_name AS favourite_track,
       t.artist_name AS favourite_track_artist, a.artist_name AS favourite_artist, l.total_ms,
       CAST((l.total_ms + 18000) // 36000 AS DOUBLE) / 100 AS hours,
       CAST((l.total_ms + 432000) // 864000 AS DOUBLE) / 100 AS days
FROM listener_totals l
LEFT JOIN ranked_tracks t ON t.user_id = l.user_id AND t.rank = 1
LEFT JOIN ranked_artists a ON a.user_id = l.user_id AND a.rank = 1
LEFT JOIN listener_profiles p ON p.user_id = l.user_id
