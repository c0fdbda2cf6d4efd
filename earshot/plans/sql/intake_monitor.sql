SELECT date_trunc('minute', broker_time) AS minute, count(*) AS messages,
  count(*) FILTER (reason IS NULL) AS accepted, count(*) FILTER (reason = 'malformed') AS malformed,
  count(*) FILTER (reason = 'no_listener') AS no_listener, count(*) FILTER (reason = 'bad_duration') AS bad_duration
FROM classified GROUP BY ALL
