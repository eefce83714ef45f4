-- Rating count, half-up two-place mean and prior click-through rate per catalog item.
WITH c AS (
  SELECT item_id, count(*) AS n, sum(rating) AS s FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id
)
SELECT m.item_id, coalesce(c.n, 0) AS views,
       CASE WHEN coalesce(c.n, 0) > 0 THEN floor(c.s * 100 / c.n + 0.5) / 100 ELSE 0.0 END AS avg_rating,
       least(0.9, 0.1 + 0.001 * coalesce(c.n, 0)) AS ctr
FROM movies m LEFT JOIN c USING (item_id)
