-- Eight interaction features for every clicked pair.
WITH pairs AS (
  SELECT DISTINCT user_id, item_id FROM feed_events
  WHERE lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'click'
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND user_id <> 0 AND item_id <> 0
), clean AS (
  SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), known AS (
  SELECT c.* FROM clean c JOIN users USING (user_id)
), uviews AS (SELECT user_id, count(*) AS n FROM known GROUP BY user_id),
ug AS (
  SELECT user_id, list_distinct(flatten(list(string_split(m.genres, '|')))) AS g
  FROM known JOIN movies m USING (item_id) WHERE m.genres IS NOT NULL AND m.genres <> '' GROUP BY user_id
), seen AS (SELECT DISTINCT user_id, item_id FROM known),
iviews AS (SELECT item_id, count(*) AS n FROM clean JOIN movies USING (item_id) GROUP BY item_id),
ig AS (
  SELECT item_id, list_distinct(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL AND genres <> ''
), f AS (
  SELECT p.user_id, p.item_id,
    coalesce(ug.g, []::VARCHAR[]) AS ugs, coalesce(ig.g, []::VARCHAR[]) AS igs,
    CASE WHEN seen.user_id IS NULL THEN 0.0 ELSE 1.0 END AS is_interacted,
    least(coalesce(iviews.n, 0) / 100000, 1.0) AS popularity,
    least(coalesce(uviews.n, 0) / 10000, 1.0) AS activity
  FROM pairs p LEFT JOIN ug USING (user_id) LEFT JOIN ig USING (item_id)
  LEFT JOIN seen USING (user_id, item_id) LEFT JOIN iviews USING (item_id) LEFT JOIN uviews USING (user_id)
)
SELECT user_id, item_id, CAST(len(list_intersect(ugs, igs)) AS INTEGER) AS genre_overlap,
  CASE WHEN len(list_distinct(list_concat(ugs, igs))) = 0 THEN 0.0
       ELSE len(list_intersect(ugs, igs)) / len(list_distinct(list_concat(ugs, igs))) END AS jaccard,
  is_interacted, popularity, activity, popularity / (activity + 0.01) AS pop_activity_ratio,
  0.5 AS rating_match, 0.5 AS recency_score
FROM f
