SELECT user_id, rank, track_name, artist_name, total_ms FROM ranked_tracks WHERE rank <= 20
