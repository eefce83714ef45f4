"""TF-IDF text search over the catalog.

The sparse matrix of a single-machine index becomes two tables: ``vocab``
(term, idf) and ``postings`` (item_id, term, weight).  A search lets blocks of
texts meet blocks of items: a task adds up the products of one such pair of
blocks and keeps each text's local top-k, so the matches of common terms are
never rows.  Each distinct query text is searched once, however many requests share it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round9
from ..functions.text import terms, tokens
from ..functions.topk import global_top_k, top_k

TEXT_BLOCK = 4096
ITEM_BLOCK = 65_536
SCORE_SCALE = 1e9  # scores are ranked after rounding to 9 decimals


@dataclass
class TfidfIndex:
    vocab: DataFrame  # term, idf, term_no
    postings: DataFrame  # item_id, term, weight, idf, term_no
    n_items: int


def catalog_documents(movies: DataFrame) -> DataFrame:
    """One document per movie: title, a blank, then the genres with '|' read as blanks."""
    text = F.concat(F.col("title"), F.lit(" "), F.regexp_replace(F.coalesce(F.col("genres"), F.lit("")), r"\|", " "))
    return movies.select(F.col("item_id").alias("doc_id"), text.alias("text"))


def term_counts(docs: DataFrame, key: str = "doc_id", stop_words=None) -> DataFrame:
    """(key, term, tf): raw term counts of each document's unigrams and bigrams."""
    cut = docs.select(key, tokens(F.col("text"), stop_words).alias("_tokens"))  # a column of its own, so each text is cut once
    return (
        cut.select(key, F.explode(terms(F.col("_tokens"))).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def tfidf_index(movies: DataFrame, max_features: int = 5000, stop_words=None) -> TfidfIndex:
    """Vocabulary of the ``max_features`` most frequent terms and L2-normalised tf-idf postings."""
    docs = catalog_documents(movies)
    tf = term_counts(docs, "doc_id", stop_words)
    n_docs = docs.count()
    totals = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    vocab = global_top_k(totals, [F.col("total").desc(), F.col("term").asc()], max_features, "_r")
    vocab = vocab.select("term", (F.log(F.lit(1.0 + n_docs) / (1 + F.col("df"))) + 1).alias("idf"), F.col("_r").alias("term_no"))
    raw = tf.join(F.broadcast(vocab), "term").select(
        F.col("doc_id").alias("item_id"), "term", "idf", "term_no", (F.col("tf") * F.col("idf")).alias("w")
    )
    norms = raw.groupBy("item_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    postings = raw.join(norms, "item_id").select(
        "item_id", "term", (F.col("w") / F.col("norm")).alias("weight"), "idf", "term_no"
    ).where(F.col("weight") > 0)
    return TfidfIndex(vocab, postings, n_docs)


def _best_matches(texts: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """The ``k`` best items of every text, by rounded score and id, among those with a score above 0."""
    ids = items["item_id"].to_numpy()
    order = np.argsort(ids)
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    ids = ids[order]
    lists = items["terms"].combine_chunks()
    held = lists.flatten()
    term, owner, weight = held.field("term_no").to_numpy(), np.repeat(place, lists.value_lengths().to_numpy()), held.field("weight").to_numpy()
    by_term = np.argsort(term, kind="stable")
    term, owner, weight = term[by_term], owner[by_term], weight[by_term]

    lists = texts["terms"].combine_chunks()
    asked = lists.flatten()
    ends = np.cumsum(lists.value_lengths().to_numpy())
    first, last = (np.searchsorted(term, asked.field("term_no").to_numpy(), side).tolist() for side in ("left", "right"))
    share = asked.field("wq").to_numpy()
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
    for text, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
        spans = [(slice(first[i], last[i]), share[i]) for i in range(start, end) if first[i] < last[i]]
        if not spans:
            continue
        scores = np.bincount(np.concatenate([owner[s] for s, _ in spans]), np.concatenate([weight[s] * w for s, w in spans]))
        hits = np.flatnonzero(scores > 0)
        key = -np.rint(scores[hits] * SCORE_SCALE).astype(np.int64) * len(ids) + hits
        hits = hits[np.argpartition(key, k - 1)[:k]] if len(hits) > k else hits
        found.append((np.full(len(hits), text), ids[hits], scores[hits]))
    text, item, score = map(np.concatenate, zip(*found))
    return pa.table({"text": texts["text"].take(pa.array(text)), "item_id": item, "score": score})


def search_texts(texts: DataFrame, index: TfidfIndex, k: int, stop_words=None) -> DataFrame:
    """Top-``k`` items per distinct ``text``: (text, rank, item_id, score), score > 0 only."""
    # texts are few bytes but much work: a fixed number of parts keeps them from being joined into one task
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.select("text").where(F.col("text").isNotNull()).repartition(parts, "text").distinct()
    text_blocks, item_blocks = 1 + distinct.count() // TEXT_BLOCK, 1 + index.n_items // ITEM_BLOCK
    qtf = term_counts(distinct, "text", stop_words)
    qw = qtf.join(F.broadcast(index.vocab), "term").select("text", F.struct("term_no", (F.col("tf") * F.col("idf")).alias("w")).alias("t"))
    length = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda total, t: total + t["w"] * t["w"]))
    asked = qw.groupBy("text").agg(F.collect_list("t").alias("terms")).withColumn("length", length).select(
        "text", F.transform("terms", lambda t: F.struct(t["term_no"], (t["w"] / F.col("length")).alias("wq"))).alias("terms"))
    held = index.postings.groupBy("item_id").agg(F.collect_list(F.struct("term_no", "weight")).alias("terms"))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(key: str, blocks: int):
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    asked = asked.withColumn("text_block", own("text", text_blocks)).withColumn("item_block", every(item_blocks))
    held = held.withColumn("item_block", own("item_id", item_blocks)).withColumn("text_block", every(text_blocks))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({"text": pa.array([], asked.schema.field("text").type), "item_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        return _best_matches(asked, held, k)

    blocks = ["text_block", "item_block"]
    found = asked.groupBy(blocks).cogroup(held.groupBy(blocks)).applyInArrow(compare, "text string, item_id long, score double")
    ranked = top_k(found, ["text"], [round9(F.col("score")).desc(), F.col("item_id").asc()], k, "rank")
    return ranked.select("text", F.col("rank").cast("int"), "item_id", "score")


def tfidf_search(queries: DataFrame, index: TfidfIndex, k: int = 20, key: str = "request_id", stop_words=None) -> DataFrame:
    """Best ``k`` items per query row (``key``, ``query``) by cosine of tf-idf vectors."""
    q = queries.select(key, F.col("query").alias("text"))
    hits = search_texts(q, index, k, stop_words)
    return q.join(hits, "text").select(key, "rank", "item_id", "score")
