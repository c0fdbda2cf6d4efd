, reports AS (
  SELECT l.user_id,
    coalesce((SELECT list({'UID': t.user_id, 'trackName': track_name, 'artistName': artist_name,
                           'total_msPlayed': total_ms} ORDER BY rank)
              FROM ranked_tracks t WHERE t.user_id = l.user_id AND t.rank <= 20), []) AS top_songs,
    coalesce((SELECT list({'UID': a.user_id, 'artistName': artist_name, 'total_msPlayed': total_ms}
                          ORDER BY rank)
              FROM ranked_artists a WHERE a.user_id = l.user_id AND a.rank <= 20), []) AS top_artist,
    [{'UID': l.user_id, 'total_msPlayed': l.total_ms}] AS total_ms_played
  FROM listener_totals l
)
SELECT user_id, to_json({'user_uid': user_id, 'top_songs': top_songs, 'top_artist': top_artist,
                         'total_ms_played': total_ms_played}) AS json
FROM reports
