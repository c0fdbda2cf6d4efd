WITH keyed AS (
  SELECT lower(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS title_key,
         lower(regexp_replace(artists[1].name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS artist_key,
         *
  FROM track_catalog
), best AS (
  SELECT *, row_number() OVER (PARTITION BY title_key, artist_key
                               ORDER BY popularity DESC NULLS LAST, id) AS rn
  FROM keyed
)
SELECT title_key, artist_key, id, name, popularity FROM best WHERE rn = 1
