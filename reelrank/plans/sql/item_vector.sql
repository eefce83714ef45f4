-- Six-value ranker profile of every catalog item as of 2025-01-01 UTC.
WITH c AS (
  SELECT item_id, count(*) AS n, sum(rating) AS s FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id
), m AS (
  SELECT item_id,
    CASE WHEN length(title) >= 5 AND regexp_matches(substr(title, length(title) - 4, 4), '^[0-9]{4}$')
         THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) ELSE 1999 END AS y,
    CASE WHEN genres IS NULL OR genres = '' THEN 0 ELSE len(string_split(genres, '|')) END AS ng
  FROM movies
), s AS (
  SELECT m.item_id, m.y, m.ng, coalesce(c.n, 0) AS views,
    CASE WHEN coalesce(c.n, 0) > 0 THEN floor(c.s * 100 / c.n + 0.5) / 100 ELSE 0.0 END AS avg_rating
  FROM m LEFT JOIN c USING (item_id)
)
SELECT item_id,
  [least(greatest((y - 1900) / 124, 0.0), 1.0), least(views / 1e6, 1.0), (avg_rating - 1) / 4,
   least(least(0.9, 0.1 + 0.001 * views) / 0.3, 1.0), ng / 10,
   CASE WHEN y <= 1900 THEN 1.0 ELSE least(datediff('day', make_date(y, 1, 1), DATE '2025-01-01') / 36500, 1.0) END
  ] AS features
FROM s
