-- Id modulo one million and positions of each genre in the sorted genre vocabulary.
WITH m AS (
  SELECT item_id,
         CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS g
  FROM movies
), vocab AS (
  SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT unnest(g) AS genre FROM m)
), ex AS (
  SELECT item_id, unnest(range(1, len(g) + 1)) AS pos, g FROM m
), idx AS (
  SELECT ex.item_id, list(vocab.idx ORDER BY ex.pos) AS genre_indices
  FROM ex JOIN vocab ON vocab.genre = ex.g[ex.pos] GROUP BY ex.item_id
)
SELECT m.item_id, ((m.item_id % 1000000) + 1000000) % 1000000 AS id_index,
       coalesce(idx.genre_indices, []::INTEGER[]) AS genre_indices
FROM m LEFT JOIN idx USING (item_id)
