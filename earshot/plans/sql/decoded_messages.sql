-- Decoded play messages in DuckDB SQL, shared by the reference statements.
-- classified: every message with its reject reason (NULL when accepted).
-- plays: the accepted messages.
WITH msg AS (
  SELECT msg_id, broker_time, decode(value) AS raw FROM play_messages
), objs AS (
  SELECT *, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS obj FROM msg
), fields AS (
  SELECT *,
    json_type(obj, '$.UID') AS uid_type,
    json_type(obj, '$.msPlayed') AS ms_type,
    CASE WHEN json_type(obj, '$.msPlayed') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(obj, '$.msPlayed') AS BIGINT) END AS ms_value,
    CASE WHEN json_type(obj, '$.endTime') = 'VARCHAR'
         THEN json_extract_string(obj, '$.endTime') END AS end_time_text
  FROM objs
), classified AS (
  SELECT msg_id, broker_time, raw,
    CASE
      WHEN obj IS NULL THEN 'malformed'
      WHEN uid_type IS DISTINCT FROM 'VARCHAR' OR json_extract_string(obj, '$.UID') = '' THEN 'no_listener'
      WHEN ms_type IS NOT NULL AND ms_type <> 'NULL' AND NOT coalesce(ms_value >= 0, false) THEN 'bad_duration'
    END AS reason,
    json_extract_string(obj, '$.UID') AS user_id,
    end_time_text,
    timezone('UTC', CASE
      WHEN regexp_full_match(end_time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
        THEN try_strptime(end_time_text, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match(end_time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
        THEN try_strptime(end_time_text, '%Y-%m-%dT%H:%M:%S')
    END) AS end_time,
    json_extract_string(obj, '$.artistName') AS artist_name,
    json_extract_string(obj, '$.trackName') AS track_name,
    ms_value AS ms_played
  FROM fields
), plays AS (
  SELECT * FROM classified WHERE reason IS NULL
), track_totals AS (
  SELECT user_id, track_name, artist_name, CAST(sum(ms_played) AS BIGINT) AS total_ms
  FROM plays GROUP BY ALL
), artist_totals AS (
  SELECT user_id, artist_name, CAST(sum(ms_played) AS BIGINT) AS total_ms
  FROM plays GROUP BY ALL
), listener_totals AS (
  SELECT user_id, CAST(sum(ms_played) AS BIGINT) AS total_ms FROM plays GROUP BY ALL
), ranked_tracks AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_ms DESC NULLS LAST,
           track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS BIGINT) AS rank
  FROM track_totals
), ranked_artists AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_ms DESC NULLS LAST,
           artist_name ASC NULLS LAST) AS BIGINT) AS rank
  FROM artist_totals
)
