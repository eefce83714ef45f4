"""Embedding store views, the vector index and nearest-neighbour search.

The index is a table (item_id, vec) of L2-normalised item vectors, optionally
with a learned ``cell`` per vector for inverted-file (IVF) search.  Search
scores queries against items in blocks: each (cell, query block, item block)
group is scored with one NumPy matrix product inside an Arrow ``cogroup`` and
keeps only its local top-k, and a per-query window merges the blocks.  Neither
the users-by-items product nor a whole hot cell ever meets in one task: a big
cell is simply cut into more item blocks.  An index below a checked size is
broadcast instead, so the queries are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import round9
from ..functions.topk import top_k
from ..functions.vectors import dot, norm, normalize
from ..sources.store import EMBEDDING_DIM, latest_vectors

SCORE_SCALE = 1e9  # scores are ranked after rounding to 9 decimals
BROADCAST_INDEX_BYTES = 64 * 1024 * 1024
QUERY_BLOCK = 1024
ITEM_BLOCK = 8192
QUERY_ROWS = 256  # queries scored at once, so a task holds few scores however many queries it reads
INDEX_CUTOFF = datetime(2024, 6, 16, tzinfo=timezone.utc)


def stored_vectors(store: DataFrame, entity: str) -> DataFrame:
    """(id, embedding) of one entity kind from the embedding store."""
    return store.where(F.col("entity") == entity).select(F.col("entity_id").alias("id"), "embedding")


def user_vectors(store: DataFrame, ratings: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """(id, embedding) of users: the stored vector, else the mean stored vector of the items they rated.

    The mean is ``dim`` plain averages, so heavy users are summed up before the shuffle.
    """
    stored = stored_vectors(store, "user")
    items = stored_vectors(store, "item").select(F.col("id").alias("item_id"), "embedding")
    rated = ratings.join(stored.select(F.col("id").alias("user_id")), "user_id", "left_anti").join(items, "item_id")
    means = rated.groupBy(F.col("user_id").alias("id")).agg(*[F.avg(F.col("embedding")[i]).alias(f"x{i}") for i in range(dim)])
    return stored.unionByName(means.select("id", F.array(*[f"x{i}" for i in range(dim)]).alias("embedding")))


def build_vector_index(store: DataFrame) -> DataFrame:
    """Flat cosine index: every stored item vector, L2-normalised (a zero vector stays zero)."""
    return store.where(F.col("entity") == "item").select(
        F.col("entity_id").alias("item_id"), normalize(F.col("embedding")).alias("vec")
    )


def index_from_updates(updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """(item_id, vec, updated_at): latest valid item vector per item, normalised."""
    latest = latest_vectors(updates.where(F.col("entity") == "item"), dim)
    return latest.select(F.col("entity_id").alias("item_id"), normalize(F.col("embedding")).alias("vec"), "updated_at")


def update_vector_index(index: DataFrame, updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Replace the vectors of items with newer valid pushes and add new items.

    ``index`` holds (item_id, vec, updated_at).  An item keeps its indexed
    vector unless a valid push is newer; only the updated keys are touched.
    """
    fresh = index_from_updates(updates, dim).withColumnRenamed("updated_at", "_u").withColumnRenamed("vec", "_v")
    merged = index.join(fresh, "item_id", "full_outer")
    newer = F.col("_u").isNotNull() & (F.col("updated_at").isNull() | (F.col("_u") > F.col("updated_at")))
    return merged.select(
        "item_id",
        F.when(newer, F.col("_v")).otherwise(F.col("vec")).alias("vec"),
        F.when(newer, F.col("_u")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def index_statistics(index: DataFrame, kind: str = "flat") -> DataFrame:
    """Size, dimension and kind of a vector index."""
    return index.agg(
        F.count(F.lit(1)).alias("n_vectors"), F.coalesce(F.max(F.size("vec")), F.lit(0)).cast("int").alias("dimension")
    ).withColumn("kind", F.lit(kind))


# ------------------------------------------------------------------ block top-k


def _scores(q: np.ndarray, items: np.ndarray, metric: str) -> np.ndarray:
    """Inner product, or 1 / (1 + squared Euclidean distance) for ``l2``."""
    ip = q @ items.T
    if metric == "ip":
        return ip
    d2 = np.maximum((q * q).sum(axis=1)[:, None] + (items * items).sum(axis=1)[None, :] - 2 * ip, 0.0)
    return 1.0 / (1.0 + d2)


def _chunk_topk(q: np.ndarray, items: np.ndarray, ids: np.ndarray, k: int, metric: str = "ip"):
    """Exact top-k of the scores of ``q`` against ``items`` per row, ranked by
    (score rounded to 9 places desc, id asc).

    ``ids`` must be sorted ascending.  Rounded scores and the position in the
    id order combine into one integer key, so ``argpartition`` is exact.
    """
    s = _scores(q, items, metric)
    si = np.rint(s * SCORE_SCALE).astype(np.int64)
    n = items.shape[0]
    key = -si * n + np.arange(n, dtype=np.int64)[None, :]
    kk = min(k, n)
    if kk < n:
        part = np.argpartition(key, kk - 1, axis=1)[:, :kk]
    else:
        part = np.broadcast_to(np.arange(n), key.shape)
    sel = np.take_along_axis(key, part, axis=1)
    order = np.take_along_axis(part, np.argsort(sel, axis=1), axis=1)
    return ids[order], np.take_along_axis(s, order, axis=1), np.take_along_axis(si, order, axis=1)


def _merge_topk(a, b, k: int):
    ids = np.concatenate([a[0], b[0]], axis=1)
    sc = np.concatenate([a[1], b[1]], axis=1)
    si = np.concatenate([a[2], b[2]], axis=1)
    order = np.lexsort((ids, -si), axis=1)[:, :k]
    return (np.take_along_axis(ids, order, axis=1), np.take_along_axis(sc, order, axis=1),
            np.take_along_axis(si, order, axis=1))


def block_topk(q: np.ndarray, items: np.ndarray, ids: np.ndarray, k: int, chunk: int = ITEM_BLOCK, metric: str = "ip"):
    """Top-k ids and scores of every query row over all items, scanning items in chunks."""
    if (ids[1:] < ids[:-1]).any():
        srt = np.argsort(ids, kind="stable")
        items, ids = items[srt], ids[srt]
    found = []
    for at in range(0, len(q), QUERY_ROWS):
        best = None
        for start in range(0, len(ids), chunk):
            part = _chunk_topk(q[at:at + QUERY_ROWS], items[start:start + chunk], ids[start:start + chunk], k, metric)
            best = part if best is None else _merge_topk(best, part, k)
        found.append(best)
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _matrix(series: pd.Series, dim: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, dim))
    return np.stack([np.asarray(v, dtype=float) for v in series])


def _rows(qids: np.ndarray, best, k_out: int) -> pd.DataFrame:
    ids, sc, _ = best
    n, kk = ids.shape
    return pd.DataFrame({"qid": np.repeat(qids, kk), "item_id": ids.reshape(-1), "score": sc.reshape(-1)})


_OUT_SCHEMA = "qid long, item_id long, score double"


def _grid_search(queries: DataFrame, items: DataFrame, k: int, dim: int, q_block: int, i_block: int,
                 metric: str = "ip") -> DataFrame:
    """Local top-k per (key, query block, item block) group; both sides carry ``key``."""
    nq = queries.groupBy("key").agg(F.count(F.lit(1)).alias("_nq"))
    ni = items.groupBy("key").agg(F.count(F.lit(1)).alias("_ni"))
    # one row per cell (at most the number of learned cells), so this side is small by construction
    blocks = nq.join(ni, "key").select(
        "key",
        F.ceil(F.col("_nq") / q_block).cast("int").alias("_nqb"),
        F.ceil(F.col("_ni") / i_block).cast("int").alias("_nib"),
    )
    qs = queries.join(F.broadcast(blocks), "key").select(
        "key", "qid", "vec",
        F.pmod(F.xxhash64("qid"), F.col("_nqb")).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.col("_nib") - 1)).alias("ib"),
    )
    its = items.join(F.broadcast(blocks), "key").select(
        "key", "item_id", "vec",
        F.pmod(F.xxhash64("item_id"), F.col("_nib")).cast("int").alias("ib"),
        F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)).alias("qb"),
    )

    def score(qpdf: pd.DataFrame, ipdf: pd.DataFrame) -> pd.DataFrame:
        if len(qpdf) == 0 or len(ipdf) == 0:
            return pd.DataFrame({"qid": [], "item_id": [], "score": []}).astype(
                {"qid": "int64", "item_id": "int64", "score": "float64"})
        best = block_topk(_matrix(qpdf["vec"], dim), _matrix(ipdf["vec"], dim), ipdf["item_id"].to_numpy(np.int64), k,
                          metric=metric)
        return _rows(qpdf["qid"].to_numpy(np.int64), best, k)

    return qs.groupBy("key", "qb", "ib").cogroup(its.groupBy("key", "qb", "ib")).applyInPandas(score, _OUT_SCHEMA)


def _search_batches(batches: Iterable[pd.DataFrame], ids: np.ndarray, items: np.ndarray, k: int, dim: int, metric: str = "ip") -> Iterator[pd.DataFrame]:
    """The neighbours of a few queries at a time, so a worker never holds those of a whole batch."""
    for batch in batches:
        for at in range(0, len(batch) if len(ids) else 0, QUERY_ROWS):
            few = batch[at:at + QUERY_ROWS]
            yield _rows(few["qid"].to_numpy(np.int64), block_topk(_matrix(few["vec"], dim), items, ids, k, metric=metric), k)


def _broadcast_search(spark: SparkSession, queries: DataFrame, items: DataFrame, k: int, dim: int,
                      metric: str = "ip") -> DataFrame:
    pdf = items.select("item_id", "vec").toPandas().sort_values("item_id")
    ids = pdf["item_id"].to_numpy(np.int64)
    bc = spark.sparkContext.broadcast((ids, _matrix(pdf["vec"], dim)))

    def run(batches):
        yield from _search_batches(batches, *bc.value, k, dim, metric)

    return queries.select("qid", "vec").mapInPandas(run, _OUT_SCHEMA)


def knn_search(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    dim: int = EMBEDDING_DIM,
    by_cell: bool = False,
    broadcast_limit_bytes: int = BROADCAST_INDEX_BYTES,
    q_block: int = QUERY_BLOCK,
    i_block: int = ITEM_BLOCK,
    metric: str = "ip",
) -> DataFrame:
    """Top-``k`` items per query: (qid, rank, item_id, score).

    ``metric`` "ip" scores by inner product (cosine on normalised vectors);
    "l2" by 1 / (1 + squared Euclidean distance).  ``queries`` has
    (qid, vec[, cell]) and ``items`` (item_id, vec[, cell]); with ``by_cell`` a
    query only meets the items of its own cell.  Ranking is by score rounded
    to 9 places, then item_id.
    """
    if metric not in ("ip", "l2"):
        raise ValueError(f"unknown metric {metric!r}; expected 'ip' or 'l2'")
    spark = queries.sparkSession
    if by_cell:
        q = queries.select("qid", "vec", F.col("cell").alias("key"))
        i = items.select("item_id", "vec", F.col("cell").alias("key"))
        local = _grid_search(q, i, k, dim, q_block, i_block, metric)
    else:
        n_items = items.count()
        if n_items * dim * 8 <= broadcast_limit_bytes:
            local = _broadcast_search(spark, queries, items, k, dim, metric)
        else:
            q = queries.select("qid", "vec", F.lit(0).alias("key"))
            i = items.select("item_id", "vec", F.lit(0).alias("key"))
            local = _grid_search(q, i, k, dim, q_block, i_block, metric)
    ranked = top_k(local, ["qid"], [round9(F.col("score")).desc(), F.col("item_id").asc()], k, "rank")
    return ranked.select("qid", F.col("rank").cast("int"), "item_id", "score")


def knn_exact(store: DataFrame, k: int = 100, **kw) -> DataFrame:
    """For every stored user vector, the ``k`` nearest stored item vectors by cosine."""
    users = stored_vectors(store, "user").select(F.col("id").alias("qid"), normalize(F.col("embedding")).alias("vec"))
    out = knn_search(users, build_vector_index(store), k, **kw)
    return out.select(F.col("qid").alias("user_id"), "rank", "item_id", "score")


# ------------------------------------------------------------------ IVF


def nearest_cells(df: DataFrame, centroids: list[list[float]], vec_col: str = "vec") -> DataFrame:
    """Add ``cell`` (highest inner product with a centroid, lower cell on ties) and its ``centroid``.

    The centroids (at most ``nlist`` rows) ship with the function; each Arrow
    batch is one matrix product.
    """
    from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

    schema = StructType(list(df.schema.fields) + [StructField("cell", IntegerType()), StructField("centroid", ArrayType(DoubleType()))])
    if not centroids:
        return df.sparkSession.createDataFrame([], schema)
    cents = np.asarray(centroids, dtype=float)
    dim = cents.shape[1]

    def run(batches):
        for pdf in batches:
            scores = _matrix(pdf[vec_col], dim) @ cents.T
            cell = np.argmax(scores, axis=1) if len(pdf) else np.zeros(0, dtype=int)
            pdf = pdf.copy()
            pdf["cell"] = cell.astype("int32")
            pdf["centroid"] = [cents[c] for c in cell]
            yield pdf

    return df.mapInPandas(run, schema)


def learn_centroids(index: DataFrame, nlist: int = 100, seed: int = 42, max_iter: int = 20) -> list[list[float]]:
    """k-means centroids over all index vectors; ``nlist`` is capped by the number of vectors."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    n = index.count()
    if n == 0:
        return []
    data = index.orderBy("item_id").select(array_to_vector("vec").alias("features"))
    if n == 1 or nlist == 1:
        return [list(map(float, data.groupBy().agg(Summarizer.mean(F.col("features")).alias("m")).first().m))]
    model = KMeans(k=min(nlist, n), seed=seed, maxIter=max_iter, initMode="k-means||").fit(data)
    return [list(map(float, c)) for c in model.clusterCenters()]


def assign_cells(index: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """(item_id, cell, centroid, vec): every index vector in its nearest cell."""
    return nearest_cells(index.select("item_id", "vec"), centroids).select("item_id", "cell", "centroid", "vec")


def build_ivf_index(index: DataFrame, nlist: int = 100, seed: int = 42) -> tuple[DataFrame, list[list[float]]]:
    centroids = learn_centroids(index, nlist, seed)
    return assign_cells(index, centroids), centroids


def probe_cells(queries: DataFrame, centroids: list[list[float]], nprobe: int) -> DataFrame:
    """(qid, vec, cell) for each query's ``nprobe`` cells of highest inner product (lower cell on ties)."""
    from pyspark.sql.types import IntegerType, StructField, StructType

    schema = StructType(list(queries.select("qid", "vec").schema.fields) + [StructField("cell", IntegerType())])
    if not centroids:
        return queries.sparkSession.createDataFrame([], schema)
    cents = np.asarray(centroids, dtype=float)
    dim = cents.shape[1]
    n = min(nprobe, len(cents))

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            scores = _matrix(pdf["vec"], dim) @ cents.T
            order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            yield pd.DataFrame({
                "qid": np.repeat(pdf["qid"].to_numpy(), n),
                "vec": [v for v in pdf["vec"] for _ in range(n)],
                "cell": order.reshape(-1).astype("int32"),
            })

    return queries.select("qid", "vec").mapInPandas(run, schema)


def knn_ivf(queries: DataFrame, ivf: DataFrame, centroids: list[list[float]], k: int = 100, nprobe: int = 1) -> DataFrame:
    """Probe each query's ``nprobe`` nearest cells only; fewer than ``k`` rows when they are small.

    Every item sits in exactly one cell, so the per-cell lists never overlap
    and their merged top-k equals the exact search once every cell is probed.
    """
    q = probe_cells(queries, centroids, nprobe)
    return knn_search(q, ivf.select("item_id", "vec", "cell"), k, by_cell=True)


# ------------------------------------------------------------------ pairs


def recall_candidates(shown: DataFrame, store: DataFrame, k: int = 100) -> DataFrame:
    """Rank each user's shown items (user_id, item_id) by cosine of stored vectors; keep ``k``."""
    u = stored_vectors(store, "user").select(F.col("id").alias("user_id"), F.col("embedding").alias("u"))
    v = stored_vectors(store, "item").select(F.col("id").alias("item_id"), F.col("embedding").alias("v"))
    j = shown.select("user_id", "item_id").distinct().join(u, "user_id").join(v, "item_id")
    score = dot(F.col("u"), F.col("v")) / ((norm(F.col("u")) + 1e-8) * (norm(F.col("v")) + 1e-8))
    s = j.select("user_id", "item_id", score.alias("score"))
    ranked = top_k(s, ["user_id"], [round9(F.col("score")).desc(), F.col("item_id").asc()], k, "rank")
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", "score")


def pair_similarity(pairs: DataFrame, store: DataFrame) -> DataFrame:
    """Cosine, dot and inverse-distance similarity of stored user and item vectors per pair."""
    from ..functions.vectors import euclidean

    u = stored_vectors(store, "user").select(F.col("id").alias("user_id"), F.col("embedding").alias("u"))
    v = stored_vectors(store, "item").select(F.col("id").alias("item_id"), F.col("embedding").alias("v"))
    j = pairs.select("user_id", "item_id").join(u, "user_id", "left").join(v, "item_id", "left")
    both = F.col("u").isNotNull() & F.col("v").isNotNull()
    d = dot(F.col("u"), F.col("v"))
    return j.select(
        "user_id",
        "item_id",
        F.when(both, d / (norm(F.col("u")) * norm(F.col("v")) + 1e-8)).otherwise(F.lit(0.0)).alias("cosine"),
        F.when(both, d).otherwise(F.lit(0.0)).alias("dot"),
        F.when(both, 1.0 / (1.0 + euclidean(F.col("u"), F.col("v")))).otherwise(F.lit(0.0)).alias("euclidean"),
    )


def split_at(updates: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Rows before ``cutoff`` (the current state) and rows from it on (the updates)."""
    before = F.col("updated_at") < F.lit(cutoff)  # compared as it is stored, so the filter reaches the scan
    return updates.where(before), updates.where(~before)



def ivf_recall(exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """Per query: how many of its exact neighbours the approximate search also returned.

    Both inputs are (user_id, rank, item_id, score) neighbour lists of the same k.
    """
    found = approximate.select("user_id", "item_id", F.lit(1).alias("_hit"))
    j = exact.select("user_id", "item_id").join(found, ["user_id", "item_id"], "left")
    agg = j.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_exact"), F.count("_hit").alias("n_found"))
    return agg.select("user_id", "n_exact", "n_found", (F.col("n_found") / F.col("n_exact")).alias("recall"))
