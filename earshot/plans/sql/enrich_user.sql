SELECT l.user_id, p.display_name, p.country
FROM listener_totals l LEFT JOIN listener_profiles p ON p.user_id = l.user_id
