WITH keyed AS (
  SELECT lower(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS match_key, *
  FROM artist_catalog
), best AS (
  SELECT *, row_number() OVER (PARTITION BY match_key ORDER BY popularity DESC NULLS LAST, id) AS rn
  FROM keyed
)
SELECT match_key, id, name, popularity FROM best WHERE rn = 1
