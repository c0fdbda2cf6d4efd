SELECT user_id, total_ms FROM listener_totals
