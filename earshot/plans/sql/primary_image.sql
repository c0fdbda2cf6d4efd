WITH firsts AS (
  SELECT 'artist' AS kind, id, images[1] AS img FROM artist_catalog
  UNION ALL
  SELECT 'album' AS kind, id, album.images[1] AS img FROM track_catalog
)
SELECT kind, id, img.url AS url,
       CASE WHEN img IS NOT NULL THEN coalesce(img.width, 300) END AS width,
       CASE WHEN img IS NOT NULL THEN coalesce(img.height, 300) END AS height
FROM firsts
