-- Popularity score and popular flag (threshold 10000 ratings) per catalog item.
WITH c AS (
  SELECT item_id, count(*) AS n FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id
)
SELECT m.item_id, coalesce(c.n, 0) AS views, least(coalesce(c.n, 0) / 100000, 1.0) AS popularity,
       coalesce(c.n, 0) >= 10000 AS is_popular
FROM movies m LEFT JOIN c USING (item_id)
