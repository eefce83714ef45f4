-- Catalog rows with genres split on every '|' and the year from title[-5:-1] (else 1999).
SELECT item_id, title,
  CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres,
  CAST(CASE WHEN length(title) >= 5 AND regexp_matches(substr(title, length(title) - 4, 4), '^[0-9]{4}$')
       THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) ELSE 1999 END AS INTEGER) AS release_year
FROM movies
