WITH files AS (
  SELECT *, CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END AS is_array
  FROM history_files
)
SELECT file_id, user_id, path,
       CASE WHEN NOT coalesce(is_array, false) THEN 'not_json_array' ELSE 'no_owner' END AS reason
FROM files
WHERE NOT coalesce(is_array, false) OR user_id IS NULL
