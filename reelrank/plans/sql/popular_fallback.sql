-- The ten most-rated catalog items for every cold valid request.
WITH v AS (
  SELECT request_id, user_id FROM requests
  WHERE user_id > 0
    AND regexp_replace(query, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
), clean AS (
  SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
), warm AS (
  SELECT DISTINCT u.user_id FROM users u JOIN clean USING (user_id)
), cold AS (
  SELECT v.* FROM v WHERE v.user_id NOT IN (SELECT user_id FROM warm)
), counts AS (
  SELECT m.item_id, count(c.item_id) AS n FROM movies m LEFT JOIN clean c USING (item_id) GROUP BY m.item_id
), top AS (
  SELECT item_id, row_number() OVER (ORDER BY n DESC, item_id) AS rank FROM counts
)
SELECT cold.request_id, cold.user_id, CAST(top.rank AS INTEGER) AS rank, top.item_id, 0.5 AS score, true AS is_cold_start
FROM cold CROSS JOIN top WHERE top.rank <= 10
