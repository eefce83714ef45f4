-- Seeded MD5 buckets (seed 42, one million buckets) of each item id and of its genres.
WITH m AS (
  SELECT item_id,
         CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS g
  FROM movies
), h AS (
  SELECT item_id, g, md5('42_' || CAST(item_id AS VARCHAR)) AS d FROM m
), idb AS (
  SELECT item_id, g,
    ((((((((('0x' || substr(d, 1, 8))::BIGINT % 1000000) * 4294967296 + ('0x' || substr(d, 9, 8))::BIGINT) % 1000000)
        * 4294967296 + ('0x' || substr(d, 17, 8))::BIGINT) % 1000000) * 4294967296 + ('0x' || substr(d, 25, 8))::BIGINT) % 1000000)) AS id_bucket
  FROM h
), gb AS (
  SELECT item_id, g, id_bucket,
    list_transform(g, lambda x: (
      ((((((('0x' || substr(md5('42_' || x), 1, 8))::BIGINT % 1000000) * 4294967296 + ('0x' || substr(md5('42_' || x), 9, 8))::BIGINT) % 1000000)
        * 4294967296 + ('0x' || substr(md5('42_' || x), 17, 8))::BIGINT) % 1000000) * 4294967296 + ('0x' || substr(md5('42_' || x), 25, 8))::BIGINT) % 1000000
    )) AS genre_buckets
  FROM idb
)
SELECT item_id, id_bucket, genre_buckets, list_concat([id_bucket], genre_buckets) AS all_buckets FROM gb
