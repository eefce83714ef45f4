-- Distinct genres over genre mentions of each user's ten best-rated rows.
WITH clean AS (
  SELECT user_id, item_id, rating FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), h AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS hr FROM clean
), rows_ AS (
  SELECT h.user_id, h.hr,
         CASE WHEN m.genres IS NULL OR m.genres = '' THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END AS g
  FROM h LEFT JOIN movies m USING (item_id) WHERE h.hr <= 10
), agg AS (
  SELECT user_id, count(*) AS n_items, flatten(list(g)) AS allg FROM rows_ GROUP BY user_id
)
SELECT user_id, CAST(n_items AS INTEGER) AS n_items,
       CASE WHEN n_items <= 1 OR len(allg) = 0 THEN 1.0
            ELSE len(list_distinct(allg)) / len(allg) END AS diversity
FROM agg
