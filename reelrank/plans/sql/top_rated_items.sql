-- Thirty rated items with the highest mean rating, no minimum count.
WITH means AS (
  SELECT item_id, avg(rating) AS mean_rating FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY round(mean_rating, 9) DESC, item_id) AS rank FROM means
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.item_id, r.mean_rating, m.title,
       CASE WHEN m.item_id IS NULL THEN NULL
            WHEN m.genres IS NULL OR m.genres = '' THEN []::VARCHAR[]
            ELSE string_split(m.genres, '|') END AS genres
FROM ranked r LEFT JOIN movies m USING (item_id) WHERE r.rank <= 30
