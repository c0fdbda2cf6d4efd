SELECT user_id, track_name, artist_name, total_ms FROM track_totals
