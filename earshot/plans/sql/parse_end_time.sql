SELECT msg_id, end_time_text, end_time FROM plays
