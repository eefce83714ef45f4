-- Visits of every user: clean events with no pause of more than 30 minutes between neighbours.
WITH t AS (
  SELECT *, lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS kind
  FROM feed_events
), ev AS (
  SELECT event_id, kind AS event_type, user_id, item_id, CASE WHEN kind = 'rating' THEN rating END AS rating, event_ts
  FROM t
  WHERE kind IN ('impression', 'click', 'rating') AND user_id IS NOT NULL AND user_id <> 0
    AND item_id IS NOT NULL AND item_id <> 0 AND NOT (kind = 'rating' AND rating IS NULL)
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
), marked AS (
  SELECT *, coalesce(event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE, true) AS begins
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS visit FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_events,
  count(*) FILTER (WHERE event_type = 'click') AS n_clicks
FROM numbered GROUP BY user_id, visit
