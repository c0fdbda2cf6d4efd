SELECT msg_id, user_id, end_time, artist_name, track_name, ms_played FROM plays
