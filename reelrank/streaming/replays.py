"""Tell replayed deliveries from new events, however late or out of order files arrive.

A replay repeats the original row, ingestion time included.  The ids of kept events are therefore
stored by ingestion day, and a batch looks only at the days it carries: its cost follows the batch,
and no event is ever dropped for being old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.folders import folder_exists
from .events import EVENT_COLUMNS, Normalized

class SeenEvents:
    """The ids kept so far, below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def split(self, events: DataFrame, batch_id: int) -> Normalized:
        """The events of a batch that are new, and its replays with a reason.

        Ids written by this batch itself, in an attempt that failed later, do not count.
        """
        marked = events.withColumn("day", F.coalesce(F.date_format("ingested_at", "'d'yyyyMMdd"), F.lit("none")))
        days = [r.day for r in marked.select("day").distinct().collect()]
        seen = self._read().where(F.col("day").isin(days) & (F.col("batch") < batch_id)).select("day", "event_id").distinct()
        first = F.row_number().over(Window.partitionBy("day", "event_id").orderBy("event_ts"))
        known = marked.withColumn("_no", first).join(seen.withColumn("_seen", F.lit(True)), ["day", "event_id"], "left")
        new = F.col("_seen").isNull() & (F.col("_no") == 1)
        return Normalized(known.where(new).select(*EVENT_COLUMNS, "day"), known.where(~new).select(*events.columns, F.lit("replay").alias("reason")))

    def remember(self, new: DataFrame, batch_id: int) -> None:
        new.select("event_id", F.lit(batch_id).cast("long").alias("batch"), "day").hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.path)

    def _read(self) -> DataFrame:
        empty = self.spark.createDataFrame([], "event_id long, batch long, day string")
        if not folder_exists(self.path):
            return empty
        return self.spark.read.schema(empty.schema).parquet(self.path)
