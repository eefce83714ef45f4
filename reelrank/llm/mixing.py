"""Mix sources to target weights with a low-discrepancy schedule of equal blocks.

Every source's rows are laid end to end in shuffled order and cut into blocks of
``block`` tokens.  The schedule has one slot per block: slot i looks at the i-th
van der Corput point, the source whose share of the unit interval holds the point
owns the slot, and the slot's rank among the source's slots names the block.  Any
stretch of the schedule therefore holds the sources in nearly their target shares,
and over the whole schedule every source fills its target to the token.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_targets(sizes: Sequence[float], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Split ``total`` by weight; no target exceeds ``max_repeats`` times its size, the excess is shared again."""
    targets = [0.0] * len(sizes)
    left, open_ = float(total), [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] >= max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def reversed_bits(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The van der Corput points of ``numbers`` in base 2, times 2**bits."""
    out = np.zeros_like(numbers)
    for k in range(bits):
        out |= ((numbers >> k) & 1) << (bits - 1 - k)
    return out


def points_below(numbers: np.ndarray, limits: np.ndarray, bits: int) -> np.ndarray:
    """For every n: how many i < n have a point below the limit.  Ranks slots without looking at other slots."""
    count = np.zeros_like(numbers)
    for k in range(bits):
        # numbers below n that agree with it above bit k and have a 0 where n has a 1
        prefix = reversed_bits((numbers >> (k + 1)) << (k + 1), bits)
        step = bits - k
        below = (limits - prefix + (1 << step) - 1) >> step
        count += np.where((numbers >> k) & 1, np.clip(below, 0, 1 << k), 0)
    return count


def slots_of(source_no: np.ndarray, block: np.ndarray, blocks: Sequence[int]) -> np.ndarray:
    """The slot of every source's block, where source i owns ``blocks[i]`` slots, spread evenly over the schedule."""
    ends = np.cumsum([0, *blocks], dtype=np.int64)
    bits = max(1, int(ends[-1] - 1).bit_length())
    low, high = ends[source_no], ends[source_no + 1]
    slots = np.zeros_like(block)
    for k in reversed(range(bits)):  # the last slot with no more than ``block`` slots of the source before it
        later = slots | 1 << k
        slots = np.where(points_below(later, high, bits) - points_below(later, low, bits) <= block, later, slots)
    return slots


def place_rows(rows: DataFrame, size: Column, source: Column, order: Column, weights: Sequence[float] = (5, 2, 1),
               share: float = 1.5, max_repeats: float = 2.0) -> tuple[DataFrame, list[int]]:
    """Give every row its place in its source's shuffled stream, and every source its target.

    ``size`` is the row's tokens and must not be null, ``order`` a long that identifies the row;
    sources take the ``weights`` in turn, by code point with null last, and share ``share`` times
    all tokens.  Returns (row, size, source_no, source_size, target, place) with the given row in the
    struct ``row``, so its column names cannot clash, and the tokens to take of every source.
    One number per source passes through the driver.
    """
    spark = rows.sparkSession
    rows = rows.select(F.struct("*").alias("row"), size.cast("long").alias("size"), source.cast("string").alias("source"),
                       F.xxhash64(F.lit("mix"), order).alias("shuffled"))
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found = sorted(found, key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in found]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), max_repeats)
    sources = spark.createDataFrame(pa.table({
        "source": pa.array([r.source for r in found], pa.string()), "source_no": pa.array(range(len(found)), pa.int32()),
        "source_size": pa.array(sizes, pa.int64()), "target": pa.array(targets, pa.float64())}))
    # running sums in two levels: a hot source is spread over about sqrt(rows) pieces
    pieces = max(1, math.isqrt(sum(r.n for r in found)))
    rows = rows.withColumn("piece", F.pmod("shuffled", F.lit(pieces)))
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "piece").agg(F.sum("size").alias("total")).select(
        F.col("source").alias("s"), F.col("piece").alias("p"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "piece").orderBy("shuffled", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("piece") == F.col("p")))
        .drop("s")
        .join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select("row", "size", "source_no", "source_size", "target", (F.col("start") + F.col("offset")).alias("place"))
    )
    return placed, [round(t) for t in targets]


def mix_rows(placed: DataFrame, quotas: Sequence[int], block: int = 1024) -> DataFrame:
    """The mix: one row per part of a row in a block, with its ``slot`` in the schedule.

    Adds ``start`` (first token of the part within its row) and ``taken`` (its tokens).  A source whose
    target exceeds its size runs through its rows again; its last block is cut at the target.  Rows
    without tokens are in no block.  An empty table gives an empty mix.
    """
    quota = F.element_at(F.array(*[F.lit(q).cast("long") for q in quotas] or [F.lit(0).cast("long")]), F.col("source_no") + 1)
    size, n = F.col("source_size"), F.lit(block)
    passes = F.sequence(F.lit(0).cast("long"), F.floor((quota - F.col("place") - 1) / size))
    parts = (
        placed.where((F.col("size") > 0) & (F.col("place") < quota))
        .withColumn("first", F.explode(F.transform(passes, lambda p: p * size + F.col("place"))))
        .withColumn("end", F.least(F.col("first") + F.col("size"), quota))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / n), F.floor((F.col("end") - 1) / n))))
        .withColumn("from", F.greatest(F.col("first"), F.col("block") * n))
        .withColumn("taken", F.least(F.col("end"), (F.col("block") + 1) * n) - F.col("from"))
        .withColumn("start", F.col("from") - F.col("first"))
        .drop("first", "end", "from")
    )
    blocks = [-(-q // block) for q in quotas]

    def find(source_no: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(slots_of(source_no.to_numpy(np.int64), number.to_numpy(np.int64), blocks))

    # computed, not joined, so that the rows are not shuffled for it
    return parts.withColumn("slot", F.pandas_udf(find, "long")("source_no", "block"))
