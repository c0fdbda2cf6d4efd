, known AS (
  SELECT DISTINCT user_id FROM history_files WHERE user_id IS NOT NULL AND user_id <> ''
), accepted AS (
  SELECT DISTINCT requested_uid AS user_id FROM report_requests
  WHERE requested_uid IN (SELECT user_id FROM known)
), ranked_stored AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY computed_at DESC, request_id DESC) AS rn
  FROM cached_reports WHERE computed_at <= TIMESTAMPTZ '2024-08-01 00:00:00+00'
), fresh AS (
  SELECT user_id, computed_at, report FROM ranked_stored
  WHERE rn = 1 AND computed_at > TIMESTAMPTZ '2024-08-01 00:00:00+00' - INTERVAL 600 SECOND
), reports AS (
  SELECT a.user_id,
    coalesce((SELECT list({'UID': t.user_id, 'trackName': track_name, 'artistName': artist_name,
                           'total_msPlayed': total_ms} ORDER BY rank)
              FROM ranked_tracks t WHERE t.user_id = a.user_id AND t.rank <= 20), []) AS top_songs,
    coalesce((SELECT list({'UID': r.user_id, 'artistName': artist_name, 'total_msPlayed': total_ms}
                          ORDER BY rank)
              FROM ranked_artists r WHERE r.user_id = a.user_id AND r.rank <= 20), []) AS top_artist,
    coalesce((SELECT list({'UID': l.user_id, 'total_msPlayed': l.total_ms})
              FROM listener_totals l WHERE l.user_id = a.user_id), []) AS total_ms_played
  FROM accepted a
  WHERE a.user_id NOT IN (SELECT user_id FROM fresh)
), answered AS (
  SELECT f.user_id, 'cache' AS source, f.computed_at, f.report
  FROM fresh f WHERE f.user_id IN (SELECT user_id FROM accepted)
  UNION ALL
  SELECT user_id, 'computed' AS source, TIMESTAMPTZ '2024-08-01 00:00:00+00' AS computed_at,
         CAST(to_json({'user_uid': user_id, 'top_songs': top_songs, 'top_artist': top_artist,
                       'total_ms_played': total_ms_played}) AS VARCHAR) AS report
  FROM reports
)
SELECT a.user_id, a.source, a.computed_at, a.report, p.display_name
FROM answered a LEFT JOIN listener_profiles p ON p.user_id = a.user_id
