"""Ordered scans that stay parallel when one group holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_before(df: DataFrame, group: str, block: Sequence[Column], order: Sequence[str], key: Column, value: Column,
                out: str) -> DataFrame:
    """Add ``out``: the ``value`` of the row with the greatest ``key`` among the earlier rows
    (by ``order``) of the same ``group``; null for a group's first row.

    A window over the whole group would put a hot group in one task.  Instead ``block`` cuts a
    group into stretches: its columns must rise with ``order`` and come from the row alone, so every
    task and every repeated run agrees on them.  Each stretch keeps a running best of its own rows,
    and the best of all earlier stretches (a table of one row per stretch) is carried in.  ``key``
    must be unique within a group.
    """
    pair = F.struct(key.alias("k"), value.alias("v"))
    cut = df.withColumn("_kv", pair).withColumn("_block", F.struct(*[b.alias(f"b{i}") for i, b in enumerate(block)]))
    local_w = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumn("_local", F.max_by("_kv", F.col("_kv.k")).over(local_w))
    summary = cut.groupBy(group, "_block").agg(F.max_by("_kv", F.col("_kv.k")).alias("_best"))
    carry_w = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(group, "_block", F.max_by("_best", F.col("_best.k")).over(carry_w).alias("_carry"))
    j = local.join(carry, [group, "_block"], "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return j.withColumn(out, best["v"]).drop("_kv", "_block", "_local", "_carry")
