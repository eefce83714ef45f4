-- Each user's shown items with stored vectors, ranked by cosine of stored vectors, best hundred.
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
, shown AS (
  SELECT DISTINCT user_id, item_id FROM feed_events
  WHERE lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'impression'
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND user_id <> 0 AND item_id <> 0
), s AS (
  SELECT sh.user_id, sh.item_id,
    list_dot_product(u.embedding, i.embedding) /
      ((sqrt(list_sum(list_transform(u.embedding, lambda x: x * x))) + 1e-8) * (sqrt(list_sum(list_transform(i.embedding, lambda x: x * x))) + 1e-8)) AS score
  FROM shown sh JOIN store u ON u.entity = 'user' AND u.entity_id = sh.user_id
  JOIN store i ON i.entity = 'item' AND i.entity_id = sh.item_id
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM r WHERE rank <= 100
