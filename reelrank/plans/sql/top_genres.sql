-- Three most frequent trimmed genres over each user's fifty best-rated rows; ties to the first met.
WITH clean AS (
  SELECT user_id, item_id, rating FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), h AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS hr FROM clean
), seg AS (
  SELECT h.user_id, h.hr, m.genres FROM h JOIN movies m USING (item_id)
  WHERE h.hr <= 50 AND m.genres IS NOT NULL AND m.genres <> ''
), parts AS (
  SELECT user_id, hr, string_split(genres, '|') AS g FROM seg
), ex AS (
  SELECT user_id, hr, unnest(range(1, len(g) + 1)) AS pos, g FROM parts
), trimmed AS (
  SELECT user_id, hr, pos,
         regexp_replace(g[pos], '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS genre
  FROM ex
), counts AS (
  SELECT user_id, genre, count(*) AS genre_count, min(hr * 100000 + pos) AS first_seen
  FROM trimmed WHERE genre <> '' GROUP BY user_id, genre
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY genre_count DESC, first_seen) AS genre_rank FROM counts
)
SELECT user_id, CAST(genre_rank AS INTEGER) AS genre_rank, genre, genre_count FROM ranked WHERE genre_rank <= 3
