"""The embedding store as a table: latest valid vector per (entity, entity_id).

The key/value store of an online service becomes a Parquet table.  Upserts
write a new snapshot folder; the newest complete one is current, so readers
never see a half-written version and no path is overwritten while it is read.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import is_valid_vector

EMBEDDING_DIM = 32
STORE_COLUMNS = ["entity", "entity_id", "embedding", "updated_at", "update_id"]
EMBEDDING_TTL_SECONDS = 3600


def valid_updates(updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    return updates.where(is_valid_vector(F.col("embedding"), dim))


def latest_per_key(rows: DataFrame, keys: list[str], value_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Row with the greatest ``order_cols`` per key, as a partial hash aggregate.

    ``max_by`` keeps one candidate per key in each map task, so a key with a
    huge number of versions never gathers them in one place.
    """
    best = F.max_by(F.struct(*value_cols, *order_cols), F.struct(*order_cols)).alias("_best")
    agg = rows.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols + order_cols])


def latest_vectors(updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Latest valid vector per (entity, entity_id): greatest updated_at, then update_id."""
    return latest_per_key(
        valid_updates(updates, dim), ["entity", "entity_id"], ["embedding"], ["updated_at", "update_id"]
    ).select(*STORE_COLUMNS)


def upsert_store(current: DataFrame, updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Merge pushes into a store; equal to ``latest_vectors`` over all rows at once."""
    return latest_vectors(current.select(*STORE_COLUMNS).unionByName(updates.select(*STORE_COLUMNS)), dim)


def expire_store(store: DataFrame, as_of: datetime, ttl_seconds: int = EMBEDDING_TTL_SECONDS) -> DataFrame:
    """Records still alive at ``as_of``: updated_at + ttl > as_of (exactly ttl old is hidden)."""
    as_of_micros = int(as_of.replace(tzinfo=as_of.tzinfo or timezone.utc).timestamp() * 1_000_000)
    return store.where(F.unix_micros("updated_at") + F.lit(ttl_seconds * 1_000_000) > F.lit(as_of_micros))


def export_features(store: DataFrame) -> DataFrame:
    """Key/value records: key recsys:<entity>_emb:<id>, value the vector as a JSON array."""
    return store.select(
        F.concat(F.lit("recsys:"), F.col("entity"), F.lit("_emb:"), F.col("entity_id").cast("string")).alias("key"),
        F.to_json(F.col("embedding")).alias("value"),
    )


_NUM = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMERIC_ARRAY = rf"^\s*\[\s*(?:{_NUM}(?:\s*,\s*{_NUM})*)?\s*\]\s*$"


def import_features(records: DataFrame) -> DataFrame:
    """Typed (entity, entity_id, embedding) from exported records; malformed records are skipped."""
    kind = F.regexp_extract(F.col("key"), r"^recsys:([A-Za-z]+)_emb:", 1)
    entity = F.when(kind == "user", F.lit("user")).when(kind == "item", F.lit("item"))
    entity_id = F.substring_index(F.col("key"), ":", -1).try_cast("bigint")
    vec = F.when(F.col("value").rlike(_NUMERIC_ARRAY), F.from_json(F.col("value"), "array<double>"))
    out = records.select(entity.alias("entity"), entity_id.alias("entity_id"), vec.alias("embedding"))
    return out.where(
        F.col("entity").isNotNull()
        & F.col("entity_id").isNotNull()
        & F.col("embedding").isNotNull()
        & ~F.exists("embedding", lambda x: x.isNull())
    )


# instants in UTC, whatever the session's time zone
_JSON = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def export_records(df: DataFrame, kind: str, key_col: str) -> DataFrame:
    """Key/value records of a feature table: key recsys:<kind>:<id>, value the other columns as JSON."""
    others = [c for c in df.columns if c != key_col]
    return df.select(
        F.concat(F.lit(f"recsys:{kind}:"), F.col(key_col).cast("string")).alias("key"),
        F.to_json(F.struct(*others), _JSON).alias("value"),
    )


def import_records(records: DataFrame, kind: str, key_col: str, value_schema) -> DataFrame:
    """Typed feature rows from exported records of one ``kind``; other kinds and bad ids are skipped."""
    prefix = f"recsys:{kind}:"
    rows = records.where(F.col("key").startswith(prefix)).select(
        F.substr(F.col("key"), F.lit(len(prefix) + 1)).try_cast("bigint").alias(key_col),
        F.from_json(F.col("value"), value_schema, _JSON).alias("_v"),
    )
    return rows.where(F.col(key_col).isNotNull() & F.col("_v").isNotNull()).select(key_col, "_v.*")


# ---------------------------------------------------------------- snapshots
# A snapshot is a new folder below ``base`` named by its UTC write time; the
# newest complete one (marked ``_SUCCESS`` by Spark) is current.  Nothing is
# rewritten or deleted, so a reader never sees a half-written store.

_SNAPSHOT_PREFIX = "v-"


def write_snapshot(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version below ``base``; it becomes current once complete."""
    version = f"{_SNAPSHOT_PREFIX}{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    target = f"{base.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(target)
    return target


def current_snapshot_path(base: str) -> str | None:
    from .folders import complete_subfolders

    done = complete_subfolders(base.rstrip("/"), _SNAPSHOT_PREFIX)
    return f"{base.rstrip('/')}/{done[-1]}" if done else None


def read_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    path = current_snapshot_path(base)
    return None if path is None else spark.read.parquet(path)
