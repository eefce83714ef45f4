-- Tf-idf postings of the catalog: 5,000 most frequent unigrams and bigrams, smooth idf, L2-normalised rows.
WITH RECURSIVE stops AS (
  -- the default English stop list of Spark ML's StopWordsRemover (181 words)
  SELECT [
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself',
    'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its',
    'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this',
    'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has',
    'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or',
    'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between',
    'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in',
    'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when',
    'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some',
    'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can',
    'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll',
    'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s',
    'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t',
    'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t',
    'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t',
    'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s',
    'when''s', 'where''s', 'who''s', 'why''s', 'would'
  ] AS ws
), docs AS (
  SELECT item_id, title || ' ' || replace(coalesce(genres, ''), '|', ' ') AS text FROM movies
), toks AS (
  SELECT item_id, list_filter(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]{2,}'), lambda t: NOT list_contains(ws, t)) AS t FROM docs, stops
), terms AS (
  SELECT item_id, unnest(list_concat(t, CASE WHEN len(t) > 1 THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE []::VARCHAR[] END)) AS term FROM toks
), tf AS (
  SELECT item_id, term, count(*) AS tf FROM terms GROUP BY item_id, term
), n AS (SELECT count(*) AS n FROM movies),
vocab AS (
  SELECT term, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM (
    SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term ORDER BY total DESC, term LIMIT 5000), n
), w AS (
  SELECT tf.item_id, tf.term, vocab.idf, tf.tf * vocab.idf AS w FROM tf JOIN vocab USING (term)
), postings AS (
  SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight, idf FROM w
)
SELECT item_id, term, weight, idf FROM postings WHERE weight > 0
