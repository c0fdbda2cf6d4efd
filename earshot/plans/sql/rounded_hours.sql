SELECT user_id, artist_name, total_ms,
       (total_ms + 1800000) // 3600000 AS hours,
       CASE WHEN total_ms IS NULL THEN NULL
            WHEN (total_ms + 1800000) // 3600000 = 1 THEN 'hour' ELSE 'hours' END AS hours_unit
FROM artist_totals
