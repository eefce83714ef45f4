"""Feature-table lookups and section upserts, the table form of a key/value feature store.

A batch of single-key lookups becomes one join; an update of one section of
a record becomes a full outer join that replaces only that section's columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_features(keys: DataFrame, features: DataFrame, key: str | Sequence[str], how: str = "inner",
                    defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Attach ``features`` to ``keys``.

    ``how="inner"`` leaves unknown keys out, as a batch get does; ``how="left"``
    keeps them with ``defaults`` (column -> value) filled in for missing values.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    on = [key] if isinstance(key, str) else list(key)
    out = keys.join(features, on, how)
    for col, value in (defaults or {}).items():
        dtype = features.schema[col].dataType
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(dtype)))
    return out


def upsert_columns(current: DataFrame, updates: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                   updated_at: str = "updated_at") -> DataFrame:
    """Replace ``columns`` for every key in ``updates`` and keep the rest of each record.

    The latest update per key wins (greatest ``updated_at``, a partial
    aggregate, so a hot key is reduced map-side); a key absent from ``current``
    is created with nulls outside ``columns``; ``updated_at`` becomes the
    update's time for updated keys.  Keys without updates pass through.
    """
    on = [key] if isinstance(key, str) else list(key)
    cols = list(columns)
    latest = updates.groupBy(*on).agg(
        F.max_by(F.struct(*cols, updated_at), F.col(updated_at)).alias("_u")
    ).withColumn("_hit", F.lit(True))
    j = current.join(latest, on, "full_outer")
    hit = F.col("_hit").isNotNull()
    out = []
    for name in current.columns:
        if name in on:
            out.append(F.col(name))
        elif name in cols or name == updated_at:
            out.append(F.when(hit, F.col(f"_u.{name}")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return j.select(*out)
