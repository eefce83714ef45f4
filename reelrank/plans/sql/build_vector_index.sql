-- Flat cosine index: every stored item vector, L2-normalised.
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
SELECT entity_id AS item_id, unit AS vec FROM nrm WHERE entity = 'item'
