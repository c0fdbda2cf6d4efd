WITH credits AS (
  SELECT id, array_to_string(list_transform(artists, lambda a: a.name), ', ') AS credits
  FROM track_catalog
)
SELECT id, credits FROM credits
