WITH known AS (
  SELECT DISTINCT user_id FROM history_files WHERE user_id IS NOT NULL AND user_id <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY computed_at DESC, request_id DESC) AS rn
  FROM cached_reports WHERE computed_at <= TIMESTAMPTZ '2024-08-01 00:00:00+00'
), fresh AS (
  SELECT user_id FROM ranked
  WHERE rn = 1 AND computed_at > TIMESTAMPTZ '2024-08-01 00:00:00+00' - INTERVAL 600 SECOND
)
SELECT DISTINCT requested_uid AS user_id FROM report_requests
WHERE requested_uid IN (SELECT user_id FROM known)
  AND requested_uid NOT IN (SELECT user_id FROM fresh)
