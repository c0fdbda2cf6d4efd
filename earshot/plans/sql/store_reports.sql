WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY computed_at DESC, request_id DESC) AS rn
  FROM cached_reports
)
SELECT user_id, request_id, computed_at, report FROM ranked WHERE rn = 1
