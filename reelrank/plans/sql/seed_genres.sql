-- First five distinct genres, in order of first appearance, over each user's first hundred ratings by time.
WITH clean AS (
  SELECT user_id, item_id, ts FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), f AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS p FROM clean
), seg AS (
  SELECT f.user_id, f.p, string_split(m.genres, '|') AS g
  FROM f JOIN movies m USING (item_id) WHERE f.p <= 100 AND m.genres IS NOT NULL AND m.genres <> ''
), ex AS (
  SELECT user_id, p, unnest(range(1, len(g) + 1)) AS pos, g FROM seg
), firsts AS (
  SELECT user_id, g[pos] AS genre, min(p * 100000 + pos) AS first_seen FROM ex GROUP BY user_id, g[pos]
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_seen) AS r FROM firsts
), lists AS (
  SELECT user_id, list(genre ORDER BY r) AS genres FROM ranked WHERE r <= 5 GROUP BY user_id
)
SELECT u.user_id, coalesce(l.genres, []::VARCHAR[]) AS genres FROM users u LEFT JOIN lists l USING (user_id)
