-- Mean cross-entropy of the click model on distinct shown pairs labelled by a click on the same pair.
WITH rf AS (
WITH pairs AS (
  SELECT DISTINCT user_id, item_id FROM feed_events
  WHERE lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'impression'
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND user_id <> 0 AND item_id <> 0
), clean AS (
  SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), known AS (
  SELECT c.* FROM clean c JOIN users USING (user_id)
), ub AS (SELECT user_id, count(*) AS n, max(ts) AS last_ts FROM known GROUP BY user_id),
uvec AS (
  SELECT u.user_id, coalesce(ub.n, 0) AS n,
    [coalesce(u.age, 25) / 100, CASE WHEN u.gender = 'M' THEN 1.0 ELSE 0.0 END,
     least(coalesce(ub.n, 0) / 10000, 1.0), least(coalesce(ub.n, 0) / 1000, 1.0), 0.0,
     CASE WHEN ub.last_ts IS NULL THEN 1.0 ELSE least(floor((1735689600 - ub.last_ts) / 86400) / 30, 1.0) END] AS uf
  FROM users u LEFT JOIN ub USING (user_id)
), ug AS (
  SELECT user_id, list_distinct(flatten(list(string_split(m.genres, '|')))) AS g
  FROM known JOIN movies m USING (item_id) WHERE m.genres IS NOT NULL AND m.genres <> '' GROUP BY user_id
), seen AS (SELECT DISTINCT user_id, item_id FROM known),
c AS (SELECT item_id, count(*) AS n, sum(rating) AS s FROM clean GROUP BY item_id),
im AS (
  SELECT item_id,
    CASE WHEN length(title) >= 5 AND regexp_matches(substr(title, length(title) - 4, 4), '^[0-9]{4}$')
         THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) ELSE 1999 END AS y,
    CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS gl
  FROM movies
), ivec AS (
  SELECT im.item_id, list_distinct(im.gl) AS g, coalesce(c.n, 0) AS views, im.y, len(im.gl) AS ng,
    CASE WHEN coalesce(c.n, 0) > 0 THEN floor(c.s * 100 / c.n + 0.5) / 100 ELSE 0.0 END AS avg_rating
  FROM im LEFT JOIN c USING (item_id)
), f AS (
  SELECT p.user_id, p.item_id,
    coalesce(uvec.uf, [0.25, 0.0, 0.0, 0.0, 0.0, 1.0]) AS uf,
    coalesce(ivec.y, 2000) AS y, coalesce(ivec.views, 0) AS views, coalesce(ivec.avg_rating, 3.0) AS avg_rating,
    CASE WHEN ivec.item_id IS NULL THEN 0.05 ELSE least(0.9, 0.1 + 0.001 * ivec.views) END AS ctr,
    coalesce(ivec.ng, 0) AS ng,
    coalesce(ug.g, []::VARCHAR[]) AS ugs, coalesce(ivec.g, []::VARCHAR[]) AS igs,
    CASE WHEN seen.user_id IS NULL THEN 0.0 ELSE 1.0 END AS is_interacted,
    least(coalesce(ivec.views, 0) / 100000, 1.0) AS popularity,
    least(coalesce(uvec.n, 0) / 10000, 1.0) AS activity
  FROM pairs p LEFT JOIN uvec USING (user_id) LEFT JOIN ivec USING (item_id) LEFT JOIN ug USING (user_id)
  LEFT JOIN seen USING (user_id, item_id)
)
SELECT user_id, item_id, list_concat(uf, [
  least(greatest((y - 1900) / 124, 0.0), 1.0), least(views / 1e6, 1.0), (avg_rating - 1) / 4,
  least(ctr / 0.3, 1.0), ng / 10,
  CASE WHEN y <= 1900 THEN 1.0 ELSE least(datediff('day', make_date(y, 1, 1), DATE '2025-01-01') / 36500, 1.0) END,
  len(list_intersect(ugs, igs)) / 10,
  CASE WHEN len(list_distinct(list_concat(ugs, igs))) = 0 THEN 0.0
       ELSE len(list_intersect(ugs, igs)) / len(list_distinct(list_concat(ugs, igs))) END,
  is_interacted, popularity, activity, popularity / (activity + 0.01), 0.5, 0.5]) AS features
FROM f
), p AS (SELECT DISTINCT tensor, "row", col, value FROM ranker_params),
x AS (SELECT user_id, item_id, i, features[i + 1] AS v FROM (SELECT user_id, item_id, features, unnest(range(0, 20)) AS i FROM rf)),
h1 AS (
  SELECT x.user_id, x.item_id, w.col AS j, greatest(sum(x.v * w.value) + any_value(b.value), 0.0) AS h
  FROM x JOIN p w ON w.tensor = 'w1' AND w."row" = x.i JOIN p b ON b.tensor = 'b1' AND b.col = w.col
  GROUP BY x.user_id, x.item_id, w.col
), h2 AS (
  SELECT h1.user_id, h1.item_id, w.col AS j, greatest(sum(h1.h * w.value) + any_value(b.value), 0.0) AS h
  FROM h1 JOIN p w ON w.tensor = 'w2' AND w."row" = h1.j JOIN p b ON b.tensor = 'b2' AND b.col = w.col
  GROUP BY h1.user_id, h1.item_id, w.col
), out AS (
  SELECT h2.user_id, h2.item_id, 1.0 / (1.0 + exp(-(sum(h2.h * w.value) + any_value(b.value)))) AS ctr
  FROM h2 JOIN p w ON w.tensor = 'w3' AND w."row" = h2.j JOIN p b ON b.tensor = 'b3' AND b.col = w.col
  GROUP BY h2.user_id, h2.item_id
), clicks AS (
  SELECT DISTINCT user_id, item_id FROM feed_events
  WHERE lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'click'
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND user_id <> 0 AND item_id <> 0
), l AS (
  SELECT out.*, CASE WHEN c.user_id IS NULL THEN 0.0 ELSE 1.0 END AS y, least(greatest(out.ctr, 1e-8), 1 - 1e-8) AS pc
  FROM out LEFT JOIN clicks c USING (user_id, item_id)
)
SELECT count(*) AS n_pairs, avg(y) AS positive_rate, avg(-(y * ln(pc) + (1 - y) * ln(1 - pc))) AS log_loss FROM l
