WITH found AS (
  SELECT r.request_id, r.requested_uid AS user_id, r.requested_at,
         (SELECT max(c.computed_at) FROM cached_reports c
          WHERE c.user_id = r.requested_uid AND c.user_id <> '' AND c.computed_at <= r.requested_at) AS computed_at
  FROM report_requests r
)
SELECT *, CAST(floor((epoch_us(requested_at) - epoch_us(computed_at)) / 1000000) AS BIGINT) AS age_seconds FROM found
