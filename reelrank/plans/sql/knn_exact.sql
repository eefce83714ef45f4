-- Hundred nearest stored item vectors of every stored user vector by cosine.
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
, s AS (
  SELECT u.entity_id AS user_id, i.entity_id AS item_id, list_dot_product(u.unit, i.unit) AS score
  FROM (SELECT * FROM nrm WHERE entity = 'user') u, (SELECT * FROM nrm WHERE entity = 'item') i
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM r WHERE rank <= 100
