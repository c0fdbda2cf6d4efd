, akeyed AS (
  SELECT lower(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS match_key, *
  FROM artist_catalog
), aidx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_key ORDER BY popularity DESC NULLS LAST, id) AS rn
    FROM akeyed) WHERE rn = 1
), atop AS (
  SELECT * FROM ranked_artists WHERE rank <= 20
), tkeyed AS (
  SELECT lower(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS title_key,
         lower(regexp_replace(artists[1].name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS artist_key,
         *
  FROM track_catalog
), tidx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY title_key, artist_key
                                 ORDER BY popularity DESC NULLS LAST, id) AS rn
    FROM tkeyed) WHERE rn = 1
), ttop AS (
  SELECT * FROM ranked_tracks WHERE rank <= 20
), ea AS (
SELECT t.user_id, t.rank, t.artist_name, t.total_ms, i.id AS artist_id, i.name AS catalog_name,
       i.popularity, i.genres, i.images
FROM atop t
LEFT JOIN aidx i
  ON i.match_key = lower(regexp_replace(t.artist_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))

), et AS (
SELECT t.user_id, t.rank, t.track_name, t.artist_name, t.total_ms, i.id AS track_id,
       i.album.name AS album_name, i.album.images AS album_images, i.artists
FROM ttop t
LEFT JOIN tidx i
  ON i.title_key = lower(regexp_replace(t.track_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
 AND i.artist_key = lower(regexp_replace(t.artist_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))

)
SELECT l.user_id,
       CAST((SELECT count(*) FROM et WHERE et.user_id = l.user_id) AS BIGINT) AS top_tracks,
       CAST((SELECT count(track_id) FROM et WHERE et.user_id = l.user_id) AS BIGINT) AS tracks_matched,
       CAST((SELECT count(*) FROM ea WHERE ea.user_id = l.user_id) AS BIGINT) AS top_artists,
       CAST((SELECT count(artist_id) FROM ea WHERE ea.user_id = l.user_id) AS BIGINT) AS artists_matched
FROM listener_totals l
