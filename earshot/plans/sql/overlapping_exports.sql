WITH files AS (
  SELECT file_id, user_id, CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN content END AS arr
  FROM history_files WHERE user_id IS NOT NULL
), texts AS (
  SELECT file_id, user_id, json_extract_string(e.value, '$.endTime') AS t FROM files, json_each(arr) e WHERE arr IS NOT NULL
), times AS (
  SELECT file_id, user_id, timezone('UTC', CASE
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
    END) AS play_time
  FROM texts
), periods AS (
  SELECT file_id, user_id, min(play_time) AS s, max(play_time) AS e FROM times WHERE play_time IS NOT NULL GROUP BY ALL
)
SELECT a.user_id, a.file_id AS file_a, b.file_id AS file_b, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM periods a JOIN periods b ON a.user_id = b.user_id AND a.file_id < b.file_id AND a.s <= b.e AND b.s <= a.e
