-- Six-value ranker profile of every user as of 2025-01-01 UTC (epoch 1735689600).
WITH b AS (
  SELECT user_id, count(*) AS n, max(ts) AS last_ts FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id
)
SELECT u.user_id,
  [coalesce(u.age, 25) / 100, CASE WHEN u.gender = 'M' THEN 1.0 ELSE 0.0 END,
   least(coalesce(b.n, 0) / 10000, 1.0), least(coalesce(b.n, 0) / 1000, 1.0), 0.0,
   CASE WHEN b.last_ts IS NULL THEN 1.0 ELSE least(floor((1735689600 - b.last_ts) / 86400) / 30, 1.0) END] AS features
FROM users u LEFT JOIN b USING (user_id)
