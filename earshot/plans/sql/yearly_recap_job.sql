, dated AS (
  SELECT *, CAST(year(timezone('UTC', end_time)) AS INTEGER) AS year FROM plays WHERE end_time IS NOT NULL
), years AS (
  SELECT user_id, year, CAST(sum(ms_played) AS BIGINT) AS total_ms, count(DISTINCT artist_name) AS artists
  FROM dated GROUP BY ALL
), firsts AS (
  SELECT user_id, artist_name, min(year) AS year FROM dated WHERE artist_name IS NOT NULL GROUP BY ALL
), found AS (
  SELECT user_id, year, count(*) AS new_artists FROM firsts GROUP BY ALL
), year_tracks AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, year ORDER BY ms DESC NULLS LAST,
           track_name NULLS LAST, artist_name NULLS LAST) AS rn
  FROM (SELECT user_id, year, track_name, artist_name, sum(ms_played) AS ms FROM dated GROUP BY ALL)
), year_artists AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, year ORDER BY ms DESC NULLS LAST,
           artist_name NULLS LAST) AS rn
  FROM (SELECT user_id, year, artist_name, sum(ms_played) AS ms FROM dated GROUP BY ALL)
)
SELECT y.user_id, y.year, y.total_ms, y.artists, coalesce(f.new_artists, 0) AS new_artists,
       t.track_name AS top_track, t.artist_name AS top_track_artist, a.artist_name AS top_artist
FROM years y
JOIN year_tracks t ON t.user_id = y.user_id AND t.year = y.year AND t.rn = 1
JOIN year_artists a ON a.user_id = y.user_id AND a.year = y.year AND a.rn = 1
LEFT JOIN found f ON f.user_id = y.user_id AND f.year = y.year
