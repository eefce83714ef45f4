-- Per known user: time-ordered rated items, counts, sorted genres seen, last activity.
WITH clean AS (
  SELECT user_id, item_id, to_timestamp(ts) AS rated_at FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), hist AS (
  SELECT user_id, list(item_id ORDER BY rated_at, item_id) AS viewed_items, count(*) AS n, max(rated_at) AS last_login
  FROM clean GROUP BY user_id
), g AS (
  SELECT DISTINCT c.user_id, unnest(string_split(m.genres, '|')) AS genre
  FROM clean c JOIN movies m USING (item_id) WHERE m.genres IS NOT NULL AND m.genres <> ''
), gl AS (
  SELECT user_id, list(genre ORDER BY genre) AS preferred_genres FROM g GROUP BY user_id
)
SELECT u.user_id, coalesce(hist.viewed_items, []::BIGINT[]) AS viewed_items,
       coalesce(hist.n, 0) AS total_views, coalesce(hist.n, 0) AS total_ratings,
       coalesce(gl.preferred_genres, []::VARCHAR[]) AS preferred_genres, hist.last_login,
       0.0 AS avg_session_length
FROM users u LEFT JOIN hist USING (user_id) LEFT JOIN gl USING (user_id)
