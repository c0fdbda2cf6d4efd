, hours AS (
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', end_time)) AS DATE) AS month,
    CAST(extract(hour FROM timezone('UTC', end_time)) AS INTEGER) AS hour, CAST(coalesce(sum(ms_played), 0) AS BIGINT) AS ms
  FROM plays WHERE end_time IS NOT NULL GROUP BY ALL
), months AS (
  SELECT DISTINCT user_id, month FROM hours
), changes AS (
  SELECT user_id, month, hour, sum(ms) AS ms FROM (
    SELECT user_id, month, hour, ms FROM hours
    UNION ALL
    SELECT h.user_id, m.month, h.hour, -h.ms FROM hours h
    JOIN months m ON m.user_id = h.user_id AND m.month = h.month + INTERVAL 1 MONTH
  ) GROUP BY ALL
)
SELECT user_id, month,
  (SELECT map_from_entries(list((hour, ms) ORDER BY hour)) FROM hours h WHERE h.user_id = m.user_id AND h.month = m.month) AS ms_by_hour,
  (SELECT map_from_entries(list((hour, CAST(ms AS BIGINT)) ORDER BY hour)) FROM changes c WHERE c.user_id = m.user_id AND c.month = m.month) AS change_by_hour
FROM months m
