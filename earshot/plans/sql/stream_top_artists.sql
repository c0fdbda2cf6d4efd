SELECT user_id, rank, artist_name, total_ms FROM ranked_artists WHERE rank <= 20
