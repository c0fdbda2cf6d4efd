WITH labels AS (
  SELECT id,
    array_to_string(list_transform(genres, lambda g: array_to_string(
      list_transform(string_split(g, ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')),
      ', ') AS genre_label
  FROM artist_catalog
)
SELECT id, genre_label FROM labels
