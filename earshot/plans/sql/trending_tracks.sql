, newest AS (
  SELECT date_trunc('day', timezone('UTC', min(broker_time))) AS first_day, timezone('UTC', max(broker_time)) AS last_time
  FROM play_messages
), weeks AS (
  SELECT first_day + to_days(CAST(i AS INTEGER)) AS week_start FROM newest, range(-6, 400) r(i)
  WHERE first_day + to_days(CAST(i AS INTEGER) + 7) <= last_time
), sums AS (
  SELECT week_start, track_name, artist_name, CAST(sum(ms_played) AS BIGINT) AS total_ms
  FROM weeks JOIN plays ON timezone('UTC', broker_time) >= week_start
    AND timezone('UTC', broker_time) < week_start + INTERVAL 7 DAYS
  GROUP BY ALL
), ranked AS (
  SELECT timezone('UTC', week_start) AS week_start, row_number() OVER (PARTITION BY week_start ORDER BY total_ms DESC NULLS LAST,
    track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS rank, track_name, artist_name, total_ms
  FROM sums
)
SELECT * FROM ranked WHERE rank <= 20
