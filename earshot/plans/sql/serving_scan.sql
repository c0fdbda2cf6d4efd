SELECT user_id, total_ms FROM listener_totals
WHERE user_id IN (SELECT requested_uid FROM report_requests)
