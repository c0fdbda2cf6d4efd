, keyed AS (
  SELECT lower(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS title_key,
         lower(regexp_replace(artists[1].name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS artist_key,
         *
  FROM track_catalog
), idx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY title_key, artist_key
                                 ORDER BY popularity DESC NULLS LAST, id) AS rn
    FROM keyed) WHERE rn = 1
), top AS (
  SELECT * FROM ranked_tracks WHERE rank <= 20
)
SELECT t.user_id, t.rank, t.track_name, t.artist_name, t.total_ms, i.id AS track_id,
       i.album.name AS album_name, i.album.images AS album_images, i.artists
FROM top t
LEFT JOIN idx i
  ON i.title_key = lower(regexp_replace(t.track_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
 AND i.artist_key = lower(regexp_replace(t.artist_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
