WITH files AS (
  SELECT file_id, user_id,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN content END AS arr
  FROM history_files WHERE user_id IS NOT NULL
)
SELECT f.file_id, CAST(e.key AS INTEGER) AS pos, f.user_id AS UID
FROM files f, json_each(f.arr) e
WHERE f.arr IS NOT NULL
