, snap AS (
  SELECT s, user_id, track_name, artist_name, sum(ms_played) AS total_ms
  FROM plays, (VALUES (15), (16)) v(s)
  WHERE broker_time < TIMESTAMPTZ '2024-07-01 00:00:00+00' + to_days(s)
  GROUP BY ALL
), counts AS (
  SELECT user_id, count(*) FILTER (WHERE s = 15) AS rows_a, count(*) FILTER (WHERE s = 16) AS rows_b
  FROM snap GROUP BY user_id
), diff AS (
  SELECT DISTINCT user_id FROM (
    (SELECT user_id, track_name, artist_name, total_ms FROM snap WHERE s = 15
     EXCEPT SELECT user_id, track_name, artist_name, total_ms FROM snap WHERE s = 16)
    UNION ALL
    (SELECT user_id, track_name, artist_name, total_ms FROM snap WHERE s = 16
     EXCEPT SELECT user_id, track_name, artist_name, total_ms FROM snap WHERE s = 15))
)
SELECT c.user_id, CAST(c.rows_a AS BIGINT) AS rows_a, CAST(c.rows_b AS BIGINT) AS rows_b,
       (c.rows_a > 0 AND c.rows_b > 0 AND c.user_id NOT IN (SELECT user_id FROM diff)) AS equal
FROM counts c
