-- Stored behaviour of the known users behind valid requests.
WITH v AS (
  SELECT request_id, user_id FROM requests
  WHERE user_id > 0
    AND regexp_replace(query, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
), clean AS (
  SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), views AS (
  SELECT user_id, count(*) AS total_views FROM clean GROUP BY user_id
), g AS (
  SELECT DISTINCT c.user_id, unnest(string_split(m.genres, '|')) AS genre
  FROM clean c JOIN movies m USING (item_id) WHERE m.genres IS NOT NULL AND m.genres <> ''
), gl AS (
  SELECT user_id, list(genre ORDER BY genre) AS preferred_genres FROM g GROUP BY user_id
)
SELECT v.request_id, v.user_id, coalesce(views.total_views, 0) AS total_views,
       coalesce(gl.preferred_genres, []::VARCHAR[]) AS preferred_genres
FROM v JOIN users u USING (user_id) LEFT JOIN views USING (user_id) LEFT JOIN gl USING (user_id)
