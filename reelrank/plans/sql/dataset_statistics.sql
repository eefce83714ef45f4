-- One-row summary of the rating data set with the catalog share of each of the 18 classic genres.
WITH clean AS (
  SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), r AS (
  SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_ratings, avg(rating) AS mean_rating,
         count(DISTINCT item_id) AS rated FROM clean
), m AS (
  SELECT count(DISTINCT item_id) AS n_items FROM movies
), shares AS (
  SELECT map_from_entries(list({'k': g, 'v': s})) AS genre_share FROM (
    SELECT g, avg(CASE WHEN contains(coalesce(movies.genres, ''), g) AND movies.genres IS NOT NULL THEN 1.0 ELSE 0.0 END) AS s
    FROM movies CROSS JOIN (SELECT unnest(['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime',
      'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi',
      'Thriller', 'War', 'Western']) AS g) GROUP BY g)
)
SELECT r.n_users, m.n_items, r.n_ratings, coalesce(r.mean_rating, 0.0) AS mean_rating,
  CASE WHEN r.n_users > 0 THEN r.n_ratings / r.n_users ELSE 0.0 END AS ratings_per_user,
  CASE WHEN r.rated > 0 THEN r.n_ratings / r.rated ELSE 0.0 END AS ratings_per_item,
  r.n_ratings / greatest(1, r.n_users * m.n_items) AS density, shares.genre_share
FROM r, m, shares
