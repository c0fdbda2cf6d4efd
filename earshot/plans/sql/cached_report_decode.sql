WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY computed_at DESC, request_id DESC) AS rn
  FROM cached_reports
), cur AS (
  SELECT user_id, report FROM ranked
  WHERE rn = 1 AND json_valid(report) AND json_type(report) = 'OBJECT'
), lists AS (
  SELECT user_id,
    coalesce(j.top_songs, []) AS songs,
    coalesce(j.top_artist, []) AS artists,
    j.total_ms_played AS totals
  FROM (SELECT user_id, json_transform(report,
          '{"top_songs": [{"trackName": "VARCHAR", "artistName": "VARCHAR", "total_msPlayed": "BIGINT"}],
            "top_artist": [{"artistName": "VARCHAR", "total_msPlayed": "BIGINT"}],
            "total_ms_played": [{"total_msPlayed": "BIGINT"}]}') AS j
        FROM cur)
)
SELECT user_id,
  list_transform(songs, lambda s, i: {'rank': CAST(i AS BIGINT), 'track_name': s.trackName,
                                      'artist_name': s.artistName, 'total_ms': s.total_msPlayed}) AS top_tracks,
  list_transform(artists, lambda a, i: {'rank': CAST(i AS BIGINT), 'artist_name': a.artistName,
                                        'total_ms': a.total_msPlayed}) AS top_artists,
  totals[1].total_msPlayed AS total_ms
FROM lists
