"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised on their own, so k centroids each give k * k cells.  A query
walks the cells in the order of its summed distance to their two centroids, kept in a heap, until they
hold enough vectors, and those are compared exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import slices, written

SAMPLE_ROWS = 20_000
MAX_CODES = 1024
CELL_ROWS = 128
LEAST_CANDIDATES = 1024
BLOCK_ROWS = 4096
QUERY_ROWS = 1 << 14
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def train_codebook(points: np.ndarray, codes: int, rounds: int = 15, seed: int = 7) -> np.ndarray:
    """Lloyd's k-means on a bounded sample; a centroid that loses all points moves to a far one."""
    centres = points[np.random.default_rng(seed).choice(len(points), codes, replace=False)]
    for _ in range(rounds):
        distances = _distances(points, centres)
        owner = distances.argmin(1)
        counts = np.bincount(owner, minlength=codes)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        empty = np.flatnonzero(counts == 0)
        centres[empty] = points[np.argsort(distances.min(1))[::-1][:len(empty)]]
    return centres


def walk_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells in ascending order of left[i] + right[j] until they hold ``enough`` vectors; empty ones are passed over."""
    first, second = np.argsort(left), np.argsort(right)
    heap, cells, held = [(left[first[0]] + right[second[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if n := counts[first[i], second[j]]:
            cells.append(int(first[i]) * len(second) + int(second[j]))
            held += int(n)
        if j + 1 < len(second):
            heapq.heappush(heap, (left[first[i]] + right[second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (left[first[i + 1]] + right[second[0]], i + 1, 0))
    return cells


def share_to_visit(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float, asked: int = 256) -> float:
    """The share of vectors to compare so that cell order alone finds ``recall`` of the ``k`` nearest.

    Measured within the sample against brute force.  Vectors in clear groups need a small share, those
    spread evenly in many dimensions a large one.  In a denser table neighbours are closer, so it is enough.
    """
    half = books[0].shape[1]
    parts = sample[:, :half], sample[:, half:]
    cells = [_distances(part, book).argmin(1) for part, book in zip(parts, books)]
    shares = []
    for i in range(min(asked, len(sample))):
        nearest_rows = np.argsort(((sample - sample[i]) ** 2).sum(1))[1:k + 1]
        order = sum(_distances(part[i:i + 1], book)[0][cell] for part, book, cell in zip(parts, books, cells))
        shares += np.searchsorted(np.sort(order), order[nearest_rows], side="right").tolist()
    return float(np.quantile(shares, recall)) / len(sample) if shares else 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def sample_vectors(vectors: DataFrame, count: int, rows: int) -> DataFrame:
    """At most ``rows`` of the ``count`` vectors, by the hash of their ids.

    A threshold leaves little more than the sample before it is sorted: a sorted limit alone would send
    that many rows from every task to the driver.
    """
    share = min(1.0, (1.1 * rows + 100) / max(1, count))
    return vectors.withColumn("h", F.xxhash64("vec_id")).where(F.col("h") <= min(2**63 - 1, int(share * 2**64) - 2**63)).orderBy("h").limit(rows)


def nearest(vectors: DataFrame, queries: Column, k: int = 10, recall: float = 0.95, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest found for every row of (vec_id, embedding) that the condition ``queries`` selects.

    Returns (query_id, rank, vec_id, score): Euclidean distance in double precision, nearest first, ties
    to the smaller vec_id, rows with the query's own id left out.  All usable vectors of the most common
    length are indexed; others and rows without an id take no part.  Repeated rows count once; if an id
    has several vectors, the smallest one asks and each of them can be found.  The codebooks come from at most ``sample_rows`` vectors, as
    does the share of vectors to compare that reaches the wanted ``recall``; the cell counts come from all.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", queries.alias("asks")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = vectors.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("count"), F.count_if("asks").alias("asks"))
    lengths = lengths.orderBy(F.desc("count"), "n").first()
    if lengths is None or lengths.n < 2:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == lengths.n)
    sample = np.array([r.embedding for r in sample_vectors(vectors, lengths["count"], sample_rows).collect()], np.float64)
    codes = min(MAX_CODES, len(sample), max(1, math.isqrt(lengths["count"] // CELL_ROWS)))
    half = lengths.n // 2
    books = train_codebook(sample[:, :half], codes), train_codebook(sample[:, half:], codes)

    share = share_to_visit(sample, books, k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_ROWS):
            points = _matrix(batch.column(1))
            i, j = (_distances(part, book).argmin(1) for part, book in zip((points[:, :half], points[:, half:]), books))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i * codes + j)], names=["vec_id", "embedding", "asks", "cell"])

    # of equal vectors only the k + 1 smallest ids can be among the nearest; queries are all kept
    order = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = written(vectors.select("vec_id", "embedding").withColumn("order", order).where(F.col("order") <= k + 1)
                    .dropDuplicates(["embedding", "vec_id"]).withColumn("asks", F.lit(False))
                    .select("vec_id", "embedding", "asks").mapInArrow(assign, vectors.schema.add("cell", "long")).drop("asks"), "multi-index")
    counts = np.zeros((codes, codes), np.int64)
    for row in index.groupBy("cell").count().collect():  # at most MAX_CODES squared
        counts[row.cell // codes, row.cell % codes] = row["count"]

    candidates = max(LEAST_CANDIDATES, math.ceil(share * counts.sum()))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            points = _matrix(batch.column(1))
            left, right = (_distances(part, book) for part, book in zip((points[:, :half], points[:, half:]), books))
            rows: dict[str, list] = {name: [] for name in ("row", "block", "query", "cells")}
            for query, (a, b) in enumerate(zip(left, right)):
                cells = np.array(walk_cells(a, b, counts, candidates), np.int64)
                for row in np.unique(cells // codes):  # a crowded row is searched in several blocks
                    for block in range(-(-int(counts[row].sum()) // BLOCK_ROWS)):
                        for name, value in zip(rows, (row, block, query, cells[cells // codes == row])):
                            rows[name].append(value)
            query = pa.array(rows["query"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["row"], pa.int64()), pa.array(rows["block"], pa.int64()), batch.column(0).take(query), batch.column(1).take(query),
                 pa.array(rows["cells"], pa.list_(pa.int64()))], names=["row", "block", "query_id", "query", "cells"])

    element = vectors.schema["embedding"].dataType.simpleString()
    asked = vectors.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).mapInArrow(
        route, f"row long, block long, query_id long, query {element}, cells array<long>")
    # neither side of a group grows with the table: queries are split too, and each part meets a copy of the block
    parts = max(1, math.ceil(lengths.asks / QUERY_ROWS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))
    # cells with the same first centroid are a row of the index and searched together, so a query meets each row once
    index = index.withColumn("row", F.floor(F.col("cell") / codes))
    sizes = index.groupBy("row").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    blocks = index.join(sizes, "row").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and held.num_rows:
            ids, points = held["vec_id"].to_numpy(), _matrix(held["embedding"].combine_chunks())
            order = np.argsort(ids)
            ids, points, owner = ids[order], points[order], held["cell"].to_numpy()[order]
            for query_id, query, cells in zip(asked["query_id"].to_numpy(), _matrix(asked["query"].combine_chunks()), asked["cells"].to_pylist()):
                seen = np.flatnonzero(np.isin(owner, cells) & (ids != query_id))
                distances = np.sqrt(((points[seen] - query) ** 2).sum(1))
                best = np.argsort(distances, kind="stable")[:k]
                out.append((np.full(len(best), query_id), ids[seen[best]], distances[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = asked.groupBy("row", "block", "part").cogroup(blocks.groupBy("row", "block", "part")).applyInArrow(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
