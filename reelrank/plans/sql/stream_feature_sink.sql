-- The online user feature table: counts by type, last thousand impressions, last event time.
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
, imp AS (
  SELECT user_id, list(item_id ORDER BY event_ts, event_id) AS recent_items FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) AS back
    FROM ev WHERE event_type = 'impression') WHERE back <= 1000 GROUP BY user_id
), agg AS (
  SELECT user_id, count(*) FILTER (WHERE event_type = 'impression') AS total_impressions,
    count(*) FILTER (WHERE event_type = 'click') AS total_clicks, count(*) FILTER (WHERE event_type = 'rating') AS total_ratings,
    max(event_ts) AS last_event_ts FROM ev GROUP BY user_id
)
SELECT agg.user_id, total_impressions, total_clicks, total_ratings, coalesce(imp.recent_items, []::BIGINT[]) AS recent_items, last_event_ts
FROM agg LEFT JOIN imp USING (user_id)
