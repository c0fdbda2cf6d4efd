WITH known AS (
  SELECT DISTINCT user_id FROM history_files WHERE user_id IS NOT NULL AND user_id <> ''
)
SELECT request_id, requested_uid AS user_id FROM report_requests
WHERE requested_uid IN (SELECT user_id FROM known)
