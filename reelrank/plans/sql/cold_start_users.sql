-- Valid requests flagged cold when the user is unknown or has no clean ratings.
WITH v AS (
  SELECT request_id, user_id FROM requests
  WHERE user_id > 0
    AND regexp_replace(query, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
), warm AS (
  SELECT DISTINCT u.user_id FROM users u JOIN ratings r USING (user_id)
  WHERE r.item_id IS NOT NULL AND r.rating IS NOT NULL
)
SELECT v.request_id, v.user_id, warm.user_id IS NULL AS is_cold_start FROM v LEFT JOIN warm USING (user_id)
