, owned AS (
  SELECT user_id FROM classified WHERE reason IS NULL OR reason = 'bad_duration'
), found AS (
  SELECT user_id, 1 AS m, 0 AS f, NULL AS r FROM owned
  UNION ALL SELECT user_id, 0, 1, NULL FROM history_files
  UNION ALL SELECT user_id, 0, 0, request_id FROM cached_reports
)
SELECT user_id, CAST(sum(m) AS BIGINT) AS messages, CAST(sum(f) AS BIGINT) AS files, count(DISTINCT r) AS reports,
  (SELECT count(*) FROM report_requests q WHERE q.requested_uid = found.user_id) AS requests
FROM found WHERE user_id <> '' AND user_id NOT IN (SELECT user_id FROM listener_profiles WHERE user_id IS NOT NULL)
GROUP BY user_id
