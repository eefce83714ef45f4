-- The hundred wide slots of every clicked pair: user bucket, 50 + item bucket, interacted, popularity.
WITH pairs AS (
  SELECT DISTINCT user_id, item_id FROM feed_events
  WHERE lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'click'
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND user_id <> 0 AND item_id <> 0
), clean AS (
  SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), seen AS (SELECT DISTINCT user_id, item_id FROM clean),
c AS (SELECT item_id, count(*) AS n FROM clean GROUP BY item_id),
h AS (
  SELECT p.user_id, p.item_id, md5('42_' || CAST(p.user_id AS VARCHAR)) AS du, md5('42_' || CAST(p.item_id AS VARCHAR)) AS di,
    CASE WHEN seen.user_id IS NULL THEN 0.0 ELSE 1.0 END AS inter, least(coalesce(c.n, 0) / 100000, 1.0) AS pop
  FROM pairs p LEFT JOIN seen USING (user_id, item_id) LEFT JOIN c USING (item_id)
), b AS (
  SELECT user_id, item_id, inter, pop,
    ((((((('0x' || substr(du, 1, 8))::BIGINT % 50) * 4294967296 + ('0x' || substr(du, 9, 8))::BIGINT) % 50)
      * 4294967296 + ('0x' || substr(du, 17, 8))::BIGINT) % 50) * 4294967296 + ('0x' || substr(du, 25, 8))::BIGINT) % 50 AS bu,
    ((((((('0x' || substr(di, 1, 8))::BIGINT % 50) * 4294967296 + ('0x' || substr(di, 9, 8))::BIGINT) % 50)
      * 4294967296 + ('0x' || substr(di, 17, 8))::BIGINT) % 50) * 4294967296 + ('0x' || substr(di, 25, 8))::BIGINT) % 50 AS bi
  FROM h
)
SELECT user_id, item_id,
  list_transform(range(0, 100), lambda i:
    CASE WHEN i = 26 THEN pop WHEN i = 25 THEN inter WHEN i = 50 + bi THEN 1.0 WHEN i = bu THEN 1.0 ELSE 0.0 END) AS slots
FROM b
