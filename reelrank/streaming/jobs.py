"""Checkpointed streaming jobs: event normalisation, the online feature sink and embedding pushes.

Every table is one Structured Streaming query with its own checkpoint folder.
Totals live in Spark's state; a batch writes only the rows it changed, in a folder named by
the batch.  Embeddings are folded into bucketed tables (see ``bucketed``).  Stopping
and restarting a query resumes at the first uncommitted batch and rebuilds
exactly what that batch would have written.  A handler that raises fails the
batch; the query stops and the batch is retried on restart.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.vectors import is_valid_vector, normalize
from ..sources.store import EMBEDDING_DIM, STORE_COLUMNS, latest_per_key, latest_vectors
from ..sources.folders import complete_subfolders
from . import events as E
from .bucketed import BucketedTable
from .replays import SeenEvents

Handler = Callable[[DataFrame, int], None]


def _run(writer, available_now: bool = True, timeout_s: float | None = None):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def _last_attempts(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Everything that batches wrote below ``path``; of a repeated batch only what its last complete attempt wrote."""
    last = {f.split("-")[1]: f for f in complete_subfolders(path, "batch-")}
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in last.values()]) if last else spark.createDataFrame([], schema)


def _attempt(batch_id: int) -> str:
    return f"batch-{batch_id:012d}-{time.time_ns():020d}"


TOTALS = {"users": ("user_id", E.user_totals), "items": ("item_id", E.item_totals), "ratings": ("user_id", E.rating_totals)}


class FeatureSink:
    """Writes the rows that each micro-batch changed, and reads the latest row of every key.

    The totals themselves are in the queries' state, so a small batch writes little.
    """

    def __init__(self, spark: SparkSession, base: str, schemas: dict[str, StructType]):
        self.spark, self.base = spark, base.rstrip("/")
        self.schemas = {name: StructType([*schema.fields]).add("batch", "long").add("processed_at", "timestamp") for name, schema in schemas.items()}

    def write(self, name: str) -> Handler:
        def write(changed: DataFrame, batch_id: int) -> None:
            changed.withColumns({"batch": F.lit(batch_id).cast("long"), "processed_at": F.current_timestamp()}).write.parquet(f"{self.base}/{name}/{_attempt(batch_id)}")

        return write

    def changes(self, name: str) -> DataFrame:
        return _last_attempts(self.spark, f"{self.base}/{name}", self.schemas[name])

    def read(self, name: str) -> DataFrame:
        key, columns = TOTALS[name][0], self.schemas[name].names[:-2]
        return latest_per_key(self.changes(name), [key], [c for c in columns if c != key], ["batch"]).select(columns)

    def report(self) -> DataFrame:
        """Batches that changed a user, all events that are in the users' totals, and the time of the last change."""
        events = self.read("users").agg(F.sum(F.col("total_impressions") + F.col("total_clicks") + F.col("total_ratings"))).first()[0] or 0
        return self.changes("users").agg(F.countDistinct("batch").alias("batches"), F.lit(events).alias("events_processed"), F.max("processed_at").alias("last_processed_at"))


@dataclass
class FeatureRun:
    sink: FeatureSink

    @property
    def users(self) -> DataFrame:
        return self.sink.read("users")

    @property
    def items(self) -> DataFrame:
        return self.sink.read("items")

    @property
    def ratings(self) -> DataFrame:
        return self.sink.read("ratings")


def run_feature_stream(raw_stream: DataFrame, base: str, checkpoint: str, n: int = E.RECENT_N,
                       extra_handlers: Sequence[Handler] = (), tables: Sequence[str] = ("users", "items")) -> FeatureRun:
    """Process everything available in ``raw_stream`` and return the published tables.

    ``tables`` names the totals to keep: users, items or ratings.  Replayed deliveries count once: the ids seen so far
    are in the state too, without a watermark, as no event is dropped for being old.  ``extra_handlers`` get every
    batch of clean events; one that raises fails the batch.
    """
    events = E.tag_events(raw_stream).events.dropDuplicates(["event_id"])
    streams = {name: TOTALS[name][1](events, n) for name in tables}
    sink = FeatureSink(raw_stream.sparkSession, base, {name: stream.schema for name, stream in streams.items()})
    for name, stream in streams.items():
        _run(stream.writeStream.foreachBatch(sink.write(name)).option("checkpointLocation", f"{checkpoint}/{name}").outputMode("update"))
    if extra_handlers:
        def handle(batch: DataFrame, batch_id: int) -> None:
            for handler in extra_handlers:
                handler(batch, batch_id)

        _run(events.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/handlers").outputMode("append"))
    return FeatureRun(sink)


@dataclass
class NormalizeRun:
    events: DataFrame
    quarantined: DataFrame


def run_normalize_stream(raw_stream: DataFrame, base: str) -> NormalizeRun:
    """Write clean events, one per event_id, and the rows set aside with a reason, replays among them.

    Every batch writes folders of its own, named by its number.  A batch that is repeated after a
    failure writes new ones, and only its last complete folder is read.
    """
    spark = raw_stream.sparkSession
    seen = SeenEvents(spark, f"{base}/seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tagged = E.tag_events(batch)
            split = seen.split(tagged.events, batch_id)
            new = split.events.persist()
            attempt = _attempt(batch_id)
            set_aside = tagged.quarantined.unionByName(split.quarantined)
            new.drop("day").write.mode("errorifexists").parquet(f"{base}/events/{attempt}")
            set_aside.write.mode("errorifexists").parquet(f"{base}/quarantine/{attempt}")
            seen.remember(new, batch_id)
            new.unpersist()
        finally:
            batch.unpersist()

    _run(raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoints/events"))
    raw = spark.createDataFrame([], raw_stream.schema)
    empty = E.tag_events(raw)
    schemas = {"events": empty.events.select(*E.EVENT_COLUMNS).schema, "quarantine": empty.quarantined.schema}

    return NormalizeRun(*[_last_attempts(spark, f"{base}/{name}", schema) for name, schema in schemas.items()])


class EmbeddingSink:
    """foreachBatch sink keeping the latest valid vector per key and the normalised item index.

    Both tables are bucketed by key; a batch rewrites only the buckets of the
    keys it carries.  Index rows keep the version of their vector, so an older
    push arriving late never replaces a newer one.
    """

    def __init__(self, spark: SparkSession, base: str, dim: int = EMBEDDING_DIM):
        self.spark = spark
        self.base = base.rstrip("/")
        self.dim = dim
        self.store = BucketedTable(spark, f"{self.base}/store", ["entity", "entity_id"])
        self.index = BucketedTable(spark, f"{self.base}/item_index", ["item_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = is_valid_vector(F.col("embedding"), self.dim)
            counts = batch.agg(F.count(F.lit(1)).alias("pushes"), F.count_if(~valid).alias("invalid")).first()
            delta = latest_vectors(batch.select(*STORE_COLUMNS), self.dim).persist()
            touched = self.store.touched(delta)
            if touched:
                old = self.store.read(below=batch_id, buckets=touched)
                rows = delta if old is None else old.select(*STORE_COLUMNS).unionByName(delta)
                self.store.publish(latest_vectors(rows, self.dim), batch_id, touched)
            items = delta.where(F.col("entity") == "item").select(
                F.col("entity_id").alias("item_id"), normalize(F.col("embedding")).alias("vec"), "updated_at", "update_id"
            )
            touched_items = self.index.touched(items)
            if touched_items:
                old = self.index.read(below=batch_id, buckets=touched_items)
                rows = items if old is None else old.select(*items.columns).unionByName(items)
                best = F.max_by(F.struct("vec", "updated_at", "update_id"), F.struct("updated_at", "update_id"))
                merged = rows.groupBy("item_id").agg(best.alias("_b")).select("item_id", "_b.*")
                self.index.publish(merged, batch_id, touched_items)
            delta.unpersist()
            stats = self.spark.createDataFrame(
                [(batch_id, int(counts["pushes"]), int(counts["invalid"]))], "batch_id long, pushes long, invalid long"
            )
            stats.write.mode("errorifexists").parquet(f"{self.base}/stats/attempt={uuid.uuid4().hex[:12]}")
        finally:
            batch.unpersist()


@dataclass
class EmbeddingRun:
    store: DataFrame
    index: DataFrame
    sink: EmbeddingSink


def run_embedding_stream(updates_stream: DataFrame, base: str, checkpoint: str, dim: int = EMBEDDING_DIM) -> EmbeddingRun:
    spark = updates_stream.sparkSession
    sink = EmbeddingSink(spark, base, dim)
    _run(updates_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    store = sink.store.read()
    index = sink.index.read()
    if store is None:
        store = spark.createDataFrame([], "entity string, entity_id long, embedding array<double>, updated_at timestamp, update_id long")
    if index is None:
        index = spark.createDataFrame([], "item_id long, vec array<double>, updated_at timestamp, update_id long")
    return EmbeddingRun(store.select(*STORE_COLUMNS), index, sink)
