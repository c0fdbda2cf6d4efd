SELECT user_id, total_ms,
       CAST((total_ms + 18000) // 36000 AS DOUBLE) / 100 AS hours,
       CAST((total_ms + 432000) // 864000 AS DOUBLE) / 100 AS days
FROM listener_totals
