WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY computed_at DESC, request_id DESC) AS rn
  FROM cached_reports WHERE computed_at <= TIMESTAMPTZ '2024-08-01 00:00:00+00'
)
SELECT user_id, computed_at, report FROM ranked
WHERE rn = 1 AND computed_at > TIMESTAMPTZ '2024-08-01 00:00:00+00' - INTERVAL 600 SECOND
