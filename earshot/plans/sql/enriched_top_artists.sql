, keyed AS (
  SELECT lower(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS match_key, *
  FROM artist_catalog
), idx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_key ORDER BY popularity DESC NULLS LAST, id) AS rn
    FROM keyed) WHERE rn = 1
), top AS (
  SELECT * FROM ranked_artists WHERE rank <= 20
)
, ea AS (SELECT t.user_id, t.rank, t.artist_name, t.total_ms, i.id AS artist_id, i.name AS catalog_name,
       i.popularity, i.genres, i.images
FROM top t
LEFT JOIN idx i
  ON i.match_key = lower(regexp_replace(t.artist_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
)
SELECT user_id, rank, artist_name, total_ms,
       (total_ms + 1800000) // 3600000 AS hours,
       CASE WHEN total_ms IS NULL THEN NULL
            WHEN (total_ms + 1800000) // 3600000 = 1 THEN 'hour' ELSE 'hours' END AS hours_unit,
       CASE WHEN artist_id IS NOT NULL THEN array_to_string(list_transform(genres, lambda g: array_to_string(
         list_transform(string_split(g, ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')),
         ', ') END AS genre_label,
       images[1].url AS image_url,
       CASE WHEN images[1] IS NOT NULL THEN coalesce(images[1].width, 300) END AS image_width,
       CASE WHEN images[1] IS NOT NULL THEN coalesce(images[1].height, 300) END AS image_height
FROM ea
