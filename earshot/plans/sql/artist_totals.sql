SELECT user_id, artist_name, total_ms FROM artist_totals
