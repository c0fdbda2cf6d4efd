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
SELECT t.user_id, t.rank, t.artist_name, t.total_ms, i.id AS artist_id, i.name AS catalog_name,
       i.popularity, i.genres, i.images
FROM top t
LEFT JOIN idx i
  ON i.match_key = lower(regexp_replace(t.artist_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
