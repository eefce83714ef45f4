-- Each user's ten best-rated clean rating rows with catalog title and split genres.
WITH clean AS (
  SELECT user_id, item_id, rating FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), h AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS history_rank FROM clean
)
SELECT h.user_id, CAST(h.history_rank AS INTEGER) AS history_rank, h.item_id, h.rating, m.title,
       CASE WHEN m.item_id IS NULL THEN NULL
            WHEN m.genres IS NULL OR m.genres = '' THEN []::VARCHAR[]
            ELSE string_split(m.genres, '|') END AS genres
FROM h LEFT JOIN movies m USING (item_id)
WHERE h.history_rank <= 10
