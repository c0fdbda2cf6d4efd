, files AS (
  SELECT user_id, CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN content END AS arr
  FROM history_files WHERE user_id <> ''
), records AS (
  SELECT user_id, e.value AS rec, json_type(e.value, '$.msPlayed') AS ms_type,
    TRY_CAST(json_extract_string(e.value, '$.msPlayed') AS BIGINT) AS ms,
    CASE WHEN json_type(e.value, '$.endTime') = 'VARCHAR' THEN json_extract_string(e.value, '$.endTime') END AS t
  FROM files, json_each(arr) e WHERE arr IS NOT NULL
), sent AS (
  SELECT user_id,
    timezone('UTC', CASE
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
    END) AS end_time,
    json_extract_string(rec, '$.artistName') AS artist_name, json_extract_string(rec, '$.trackName') AS track_name,
    CASE WHEN ms_type IN ('BIGINT', 'UBIGINT') THEN ms END AS ms_played
  FROM records
  WHERE ms_type IS NULL OR ms_type = 'NULL' OR (ms_type IN ('BIGINT', 'UBIGINT') AND ms >= 0)
), both_sides AS (
  SELECT user_id, end_time, artist_name, track_name, ms_played, 1 AS e, 0 AS f FROM sent
  UNION ALL
  SELECT user_id, end_time, artist_name, track_name, ms_played, 0, 1 FROM plays
)
SELECT user_id, end_time, artist_name, track_name, ms_played, CAST(sum(e) AS BIGINT) AS expected, CAST(sum(f) AS BIGINT) AS found
FROM both_sides GROUP BY user_id, end_time, artist_name, track_name, ms_played HAVING sum(e) <> sum(f)
