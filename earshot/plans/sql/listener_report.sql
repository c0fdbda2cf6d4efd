SELECT l.user_id,
  coalesce((SELECT list({'rank': rank, 'track_name': track_name, 'artist_name': artist_name,
                         'total_ms': total_ms} ORDER BY rank)
            FROM ranked_tracks t WHERE t.user_id = l.user_id AND t.rank <= 20), []) AS top_tracks,
  coalesce((SELECT list({'rank': rank, 'artist_name': artist_name, 'total_ms': total_ms} ORDER BY rank)
            FROM ranked_artists a WHERE a.user_id = l.user_id AND a.rank <= 20), []) AS top_artists,
  l.total_ms
FROM listener_totals l
