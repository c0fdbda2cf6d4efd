WITH answers AS (SELECT DISTINCT request_id, computed_at FROM cached_reports)
SELECT r.request_id, r.requested_uid, r.requested_at, a.computed_at
FROM report_requests r LEFT JOIN answers a ON a.request_id = r.request_id
  AND a.computed_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 600 SECONDS
