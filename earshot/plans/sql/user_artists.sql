, most_active AS (
  SELECT user_id FROM plays GROUP BY user_id ORDER BY count(*) DESC, user_id ASC LIMIT 1
)
SELECT user_id, artist_name, total_ms FROM artist_totals
WHERE user_id = (SELECT user_id FROM most_active)
