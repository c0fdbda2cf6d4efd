WITH files AS (
  SELECT file_id, user_id, content,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN content END AS arr
  FROM history_files
), elems AS (
  SELECT f.file_id, f.user_id, e.rowid AS rid, e.key, e.value AS rec
  FROM files f, json_each(f.arr) e
  WHERE f.arr IS NOT NULL
)
SELECT file_id, CAST(key AS INTEGER) AS pos, user_id,
       json_extract_string(rec, '$.endTime') AS end_time_text,
       json_extract_string(rec, '$.artistName') AS artist_name,
       json_extract_string(rec, '$.trackName') AS track_name,
       CASE WHEN json_type(rec, '$.msPlayed') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(rec, '$.msPlayed') AS BIGINT) END AS ms_played
FROM elems
