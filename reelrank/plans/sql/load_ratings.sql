-- Ratings with usable item id and rating, epoch seconds as UTC instants; repeats kept.
SELECT user_id, item_id, rating, to_timestamp(ts) AS rated_at FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
