-- Clean impression, click and rating events, one per event_id.
WITH t AS (
  SELECT *, lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS kind
  FROM feed_events
), ev AS (
  SELECT event_id, kind AS event_type, user_id, item_id, CASE WHEN kind = 'rating' THEN rating END AS rating, event_ts
  FROM t
  WHERE kind IN ('impression', 'click', 'rating') AND user_id IS NOT NULL AND user_id <> 0
    AND item_id IS NOT NULL AND item_id <> 0 AND NOT (kind = 'rating' AND rating IS NULL)
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT event_id, event_type, user_id, item_id, rating, event_ts FROM ev
