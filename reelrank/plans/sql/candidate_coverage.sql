-- Catalog coverage of the genre candidates: users served, distinct catalog items reached, share, mean list length.
WITH gc AS (
WITH clean AS (
  SELECT user_id, item_id, rating FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), h AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS hr FROM clean
), seg AS (
  SELECT h.user_id, h.hr, string_split(m.genres, '|') AS g FROM h JOIN movies m USING (item_id)
  WHERE h.hr <= 50 AND m.genres IS NOT NULL AND m.genres <> ''
), ex AS (
  SELECT user_id, hr, unnest(range(1, len(g) + 1)) AS pos, g FROM seg
), trimmed AS (
  SELECT user_id, hr, pos,
         regexp_replace(g[pos], '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS genre
  FROM ex
), counts AS (
  SELECT user_id, genre, count(*) AS c, min(hr * 100000 + pos) AS first_seen FROM trimmed WHERE genre <> '' GROUP BY ALL
), tg AS (
  SELECT user_id, genre FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, first_seen) AS gr FROM counts) WHERE gr <= 3
), means AS (
  SELECT item_id, avg(rating) AS mean_rating FROM clean GROUP BY item_id
), item_genres AS (
  SELECT DISTINCT m.item_id, unnest(string_split(m.genres, '|')) AS genre
  FROM movies m JOIN means USING (item_id) WHERE m.genres IS NOT NULL AND m.genres <> ''
), cands AS (
  SELECT DISTINCT tg.user_id, ig.item_id FROM tg JOIN item_genres ig USING (genre)
), unseen AS (
  SELECT c.* FROM cands c
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.user_id = c.user_id AND h.item_id = c.item_id AND h.hr <= 50)
), warm AS (
  SELECT u.user_id, u.item_id, means.mean_rating,
         row_number() OVER (PARTITION BY u.user_id ORDER BY round(means.mean_rating, 9) DESC, u.item_id) AS rank
  FROM unseen u JOIN means USING (item_id)
), top_all AS (
  SELECT item_id, mean_rating, row_number() OVER (ORDER BY round(mean_rating, 9) DESC, item_id) AS rank FROM means
), cold AS (
  SELECT us.user_id, t.item_id, t.mean_rating, t.rank FROM users us CROSS JOIN top_all t
  WHERE t.rank <= 30 AND us.user_id NOT IN (SELECT user_id FROM clean)
), allrows AS (
  SELECT w.* FROM warm w JOIN users USING (user_id) WHERE w.rank <= 30
  UNION ALL SELECT * FROM cold
)
SELECT a.user_id, CAST(a.rank AS INTEGER) AS rank, a.item_id, a.mean_rating, m.title,
       CASE WHEN m.item_id IS NULL THEN NULL
            WHEN m.genres IS NULL OR m.genres = '' THEN []::VARCHAR[]
            ELSE string_split(m.genres, '|') END AS genres
FROM allrows a LEFT JOIN movies m USING (item_id)
)
SELECT (SELECT count(DISTINCT user_id) FROM gc) AS users_served,
  (SELECT count(DISTINCT item_id) FROM movies) AS catalog_items,
  (SELECT count(DISTINCT item_id) FROM gc WHERE item_id IN (SELECT item_id FROM movies)) AS items_recommended,
  (SELECT count(DISTINCT item_id) FROM gc WHERE item_id IN (SELECT item_id FROM movies)) / greatest((SELECT count(DISTINCT item_id) FROM movies), 1) AS coverage,
  coalesce((SELECT avg(n) FROM (SELECT user_id, count(*) AS n FROM gc GROUP BY user_id)), 0.0) AS mean_list_length
