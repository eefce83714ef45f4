"""Top-k helpers.

Per-key top-k is ``row_number() <= k`` over a window; Catalyst turns it into a
partial WindowGroupLimit before the shuffle and a final one after it, so a hot
key sends at most k rows per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Best k rows of a whole table: TakeOrderedAndProject, then a rank over the k survivors."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def attach_list(keys: DataFrame, fixed: DataFrame, max_rows: int) -> DataFrame:
    """Give every row of ``keys`` the same short list ``fixed`` of at most ``max_rows`` rows.

    The list is bounded by a parameter (a top-k), so it is collected once and
    attached as a literal array: the big side is never shuffled and no join,
    let alone a cartesian product, is planned.
    """
    rows = fixed.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"attach_list expects at most {max_rows} rows")
    fields = fixed.schema.fields
    cols = [f.name for f in fields]
    element = F.array(
        *[F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in fields]) for r in rows]
    ) if rows else F.array().cast(ArrayType(StructType(fields)))
    return keys.select(*keys.columns, F.explode(element).alias("_f")).select(
        *keys.columns, *[F.col(f"_f.{c}").alias(c) for c in cols]
    )
