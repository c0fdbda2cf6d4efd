WITH files AS (
  SELECT file_id, user_id,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN content END AS arr
  FROM history_files WHERE user_id IS NOT NULL
), recs AS (
  SELECT f.file_id, CAST(e.key AS INTEGER) AS pos, f.user_id, e.value AS rec
  FROM files f, json_each(f.arr) e
  WHERE f.arr IS NOT NULL
)
SELECT file_id, pos,
  '{' || concat_ws(',',
    CASE WHEN json_exists(rec, '$.endTime') THEN '"endTime":' || json_extract(rec, '$.endTime') END,
    CASE WHEN json_exists(rec, '$.artistName') THEN '"artistName":' || json_extract(rec, '$.artistName') END,
    CASE WHEN json_exists(rec, '$.trackName') THEN '"trackName":' || json_extract(rec, '$.trackName') END,
    CASE WHEN json_exists(rec, '$.msPlayed') THEN '"msPlayed":' || json_extract(rec, '$.msPlayed') END,
    '"UID":' || to_json(user_id)) || '}' AS value
FROM recs
