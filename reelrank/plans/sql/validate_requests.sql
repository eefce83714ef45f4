-- Every request with its trimmed query and the reason it is rejected.
WITH t AS (
  SELECT request_id, user_id,
         regexp_replace(query, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS query
  FROM requests
)
SELECT request_id, user_id, query,
       CASE WHEN user_id IS NULL OR user_id <= 0 THEN 'invalid_user_id'
            WHEN query IS NULL OR query = '' THEN 'empty_query' END AS error
FROM t
