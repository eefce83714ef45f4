-- Title and genres for every clicked pair, with a placeholder for unknown items.
WITH pairs AS (
  SELECT DISTINCT user_id, item_id FROM feed_events
  WHERE lower(regexp_replace(event_type, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'click'
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND user_id <> 0 AND item_id <> 0
)
SELECT p.user_id, p.item_id,
       CASE WHEN m.item_id IS NULL THEN 'Item ' || CAST(p.item_id AS VARCHAR) ELSE m.title END AS title,
       CASE WHEN m.genres IS NULL OR m.genres = '' THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END AS genres
FROM pairs p LEFT JOIN movies m USING (item_id)
