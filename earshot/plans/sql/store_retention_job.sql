SELECT CAST(p AS INTEGER) AS publication, user_id, CAST(sum(ms_played) AS BIGINT) AS total_ms
FROM range(25, 32) r(p) JOIN plays ON timezone('UTC', broker_time) < TIMESTAMP '2024-07-01' + to_days(CAST(p AS INTEGER))
GROUP BY ALL
