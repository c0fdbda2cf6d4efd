WITH recs AS (
  SELECT f.user_id, e.value AS rec
  FROM (SELECT user_id, CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN content END AS arr
        FROM history_files WHERE user_id IS NOT NULL) f, json_each(f.arr) e
  WHERE f.arr IS NOT NULL
), plays AS (
  SELECT user_id, json_extract_string(rec, '$.trackName') AS track_name,
         json_extract_string(rec, '$.artistName') AS artist_name, json_type(rec, '$.msPlayed') AS ms_type,
         TRY_CAST(json_extract_string(rec, '$.msPlayed') AS BIGINT) AS ms
  FROM recs WHERE user_id <> ''
)
SELECT user_id, track_name, artist_name, CAST(sum(ms) AS BIGINT) AS total_ms FROM plays
WHERE ms_type IS NULL OR ms_type = 'NULL' OR (ms_type IN ('BIGINT', 'UBIGINT') AND ms >= 0)
GROUP BY ALL
