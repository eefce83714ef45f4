"""Feature tables split into hash buckets of their key, rewritten a bucket at a time.

A micro-batch only touches the keys it carries, so it rewrites only their
buckets: the merged rows go to a new version folder, partitioned by bucket,
and a small manifest maps every bucket to the version that holds its current
rows.  A version counts once its manifest exists; a batch replayed after a
failure writes a second, equal attempt; nothing is rewritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.folders import fs_for

DEFAULT_BUCKETS = 64


class BucketedTable:
    def __init__(self, spark: SparkSession, base: str, keys: list[str], buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.base = base.rstrip("/")
        self.keys = keys
        self.buckets = buckets

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _manifests(self) -> list[tuple[int, str]]:
        import pyarrow.fs as pafs

        fs, inner = fs_for(self.base)
        out = []
        for info in fs.get_file_info(pafs.FileSelector(inner, allow_not_found=True)):
            name = info.base_name
            if info.type == pafs.FileType.File and name.startswith("manifest-") and name.endswith(".json"):
                number = name[len("manifest-"):].split("-", 1)[0]
                if number.isdigit():
                    out.append((int(number), name))
        return sorted(out)

    def _state(self, below: int | None) -> dict[int, str]:
        """bucket -> folder of its current rows, as of the newest version older than ``below``."""
        found = [name for v, name in self._manifests() if below is None or v < below]
        if not found:
            return {}
        fs, inner = fs_for(self.base)
        with fs.open_input_stream(f"{inner}/{found[-1]}") as fh:
            return {int(b): p for b, p in json.loads(fh.read().decode()).items()}

    def read(self, below: int | None = None, buckets: set[int] | None = None) -> DataFrame | None:
        state = self._state(below)
        paths = [f"{self.base}/{p}" for b, p in sorted(state.items()) if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def touched(self, delta: DataFrame) -> set[int]:
        """Buckets a batch's keys fall in (at most ``buckets`` values)."""
        return {r[0] for r in delta.select(self.bucket_of()).distinct().collect()}

    def publish(self, rows: DataFrame, version: int, touched: set[int]) -> None:
        """Write the merged rows of the ``touched`` buckets as a new version and record its manifest."""
        folder = f"v-{version:012d}-{uuid.uuid4().hex[:12]}"
        # cluster by bucket first, so each bucket is written by one task as one file
        clustered = rows.withColumn("_bucket", self.bucket_of()).repartition(min(len(touched), self.buckets), "_bucket")
        clustered.write.mode("errorifexists").partitionBy("_bucket").parquet(f"{self.base}/{folder}")
        state = self._state(version)
        for b in touched:
            state[b] = f"{folder}/_bucket={b}"
        fs, inner = fs_for(self.base)
        with fs.open_output_stream(f"{inner}/manifest-{version:012d}-{uuid.uuid4().hex[:12]}.json") as out:
            out.write(json.dumps({str(b): p for b, p in sorted(state.items())}).encode())
