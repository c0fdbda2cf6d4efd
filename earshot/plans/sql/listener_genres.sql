, idx AS (
  SELECT lower(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS match_key, genres
  FROM artist_catalog
  QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY popularity DESC NULLS LAST, id) = 1
), tagged AS (
  SELECT DISTINCT match_key, genre FROM (SELECT match_key, unnest(genres) AS genre FROM idx) WHERE genre IS NOT NULL
), summed AS (
  SELECT t.user_id, g.genre, CAST(sum(t.total_ms) AS BIGINT) AS total_ms
  FROM artist_totals t JOIN tagged g
    ON g.match_key = lower(regexp_replace(t.artist_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
  GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_ms DESC NULLS LAST, genre) AS BIGINT) AS rank,
       genre, total_ms
FROM summed
