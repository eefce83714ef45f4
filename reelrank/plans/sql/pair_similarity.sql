-- Cosine, dot and inverse-distance similarity of stored vectors for every clicked pair.
WITH store AS (
  SELECT entity, entity_id, embedding, updated_at, update_id FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, entity_id ORDER BY updated_at DESC, update_id DESC) AS r
    FROM vector_updates WHERE embedding IS NOT NULL AND len(embedding) = 32)
  WHERE r = 1
), nrm AS (
  SELECT *, CASE WHEN sqrt(list_sum(list_transform(embedding, lambda x: x * x))) > 0
                 THEN list_transform(embedding, lambda x: x / sqrt(list_sum(list_transform(embedding, lambda y: y * y))))
                 ELSE list_transform(embedding, lambda x: x * 0.0) END AS unit
  FROM store
)
, pairs AS (
  SELECT DISTINCT user_id, item_id FROM feed_events
  WHERE lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'click'
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND user_id <> 0 AND item_id <> 0
), j AS (
  SELECT p.user_id, p.item_id, u.embedding AS u, i.embedding AS v FROM pairs p
  LEFT JOIN store u ON u.entity = 'user' AND u.entity_id = p.user_id
  LEFT JOIN store i ON i.entity = 'item' AND i.entity_id = p.item_id
)
SELECT user_id, item_id,
  CASE WHEN u IS NULL OR v IS NULL THEN 0.0 ELSE list_dot_product(u, v) /
    (sqrt(list_sum(list_transform(u, lambda x: x * x))) * sqrt(list_sum(list_transform(v, lambda x: x * x))) + 1e-8) END AS cosine,
  CASE WHEN u IS NULL OR v IS NULL THEN 0.0 ELSE list_dot_product(u, v) END AS dot,
  CASE WHEN u IS NULL OR v IS NULL THEN 0.0 ELSE 1.0 / (1.0 + sqrt(list_sum(list_transform(list_zip(u, v), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))) END AS euclidean
FROM j
