"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema means a drifted file fails loudly instead of
silently changing types, and Parquet gets column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I, _B, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType(), T.TimestampType()
_METRICS = T.MapType(_S, _D)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(("item_id", _L), ("title", _S), ("genres", _S)),
    "users": _schema(("user_id", _L), ("gender", _S), ("age", _I), ("occupation", _S), ("zip_code", _S)),
    "ratings": _schema(("user_id", _L), ("item_id", _L), ("rating", _D), ("ts", _L)),
    "feed_events": _schema(
        ("event_id", _L), ("event_type", _S), ("user_id", _L), ("item_id", _L), ("rating", _D),
        ("event_ts", _TS), ("ingested_at", _TS),
    ),
    "requests": _schema(("request_id", _L), ("user_id", _L), ("query", _S), ("requested_at", _TS)),
    "model_replies": _schema(("request_id", _L), ("stage", _S), ("reply", _S), ("replied_at", _TS)),
    "vector_updates": _schema(
        ("update_id", _L), ("entity", _S), ("entity_id", _L), ("embedding", T.ArrayType(_D)), ("updated_at", _TS),
    ),
    "goals": _schema(
        ("goal_id", _L), ("primary_metric", _S), ("higher_is_better", _B), ("target_delta", _D),
        ("guardrails", _METRICS), ("budget_limit", _D), ("latency_limit_ms", _D),
    ),
    "experiment_runs": _schema(
        ("run_id", _L), ("goal_id", _L), ("iteration", _I), ("max_canary_ratio", _D),
        ("primary_metrics", _METRICS), ("guardrail_metrics", _METRICS), ("cost_metrics", _METRICS),
        ("risk_metrics", _METRICS), ("started_at", _TS),
    ),
    "agent_steps": _schema(
        ("swarm_id", _L), ("traj_id", _L), ("step", _I), ("reward", _D), ("value", _D), ("done", _B),
    ),
    "swarm_rounds": _schema(
        ("run_id", _L), ("round_no", _I), ("parallel_reward", _D), ("finish_reward", _D),
        ("performance_reward", _D), ("main_steps", _I), ("subagent_steps", T.ArrayType(_I)),
    ),
    "ranker_params": _schema(("tensor", _S), ("row", _I), ("col", _I), ("value", _D)),
    "wide_deep_params": _schema(("tensor", _S), ("row", _I), ("col", _I), ("value", _D)),
    "tower_params": _schema(("tower", _S), ("tensor", _S), ("row", _I), ("col", _I), ("value", _D)),
    "tower_embeddings": _schema(("tower", _S), ("field", _S), ("bucket", _L), ("vec", T.ArrayType(_D))),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of files) as a stream in file order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    # a stream reads folders, so a table of one file is read as the file of that name in its folder
    if [file.rsplit("/", 1)[-1] for file in spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()] == [f"{name}.parquet"]:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
