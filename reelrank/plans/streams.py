"""Streaming jobs over the raw tables, read as streams in file (arrival) order.

Each job runs its query until everything available is processed, then
returns the published result table.  State lives in the job's checkpoint below
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.parts import parts_for
from ..session import job_dir
from ..sources.tables import read_table, stream_table
from ..streaming import events as E
from ..streaming import jobs as S


def _features(spark: SparkSession, root: str, table: str) -> S.FeatureRun:
    base = job_dir(spark, "online-features")
    return S.run_feature_stream(stream_table(spark, root, "feed_events"), base, f"{base}/_checkpoint", tables=(table,))


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean impression, click and rating events, one row per event_id."""
    base = job_dir(spark, "clean-events")
    return S.run_normalize_stream(stream_table(spark, root, "feed_events"), base).events


def stream_recent_items(spark: SparkSession, root: str) -> DataFrame:
    """Each user's last thousand impressed items in event-time order."""
    return E.recent_items(_features(spark, root, "users").users)


def stream_item_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Running views, clicks and click-through rate per item."""
    return E.item_ctr(_features(spark, root, "items").items)


def stream_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running rating-event count and last rating time per user."""
    return _features(spark, root, "ratings").ratings


def stream_feature_sink(spark: SparkSession, root: str) -> DataFrame:
    """The online user feature table after the whole event stream."""
    return E.user_features(_features(spark, root, "users").users)


def stream_embedding_updates(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid vector per user and item after consuming all embedding pushes as a stream."""
    base = job_dir(spark, "embedding-stream")
    return S.run_embedding_stream(stream_table(spark, root, "vector_updates"), base, f"{base}/_checkpoint").store


def event_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of clean events per type: percentiles, maximum and share over an hour late."""
    return E.arrival_lag(read_table(spark, root, "feed_events"))


def daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, clicks, ratings, active users and click-through rate by event time."""
    return E.daily_engagement(read_table(spark, root, "feed_events"))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every user's visits; the visits and each user's average length are written."""
    base = job_dir(spark, "user-sessions")
    raw = read_table(spark, root, "feed_events")
    E.user_sessions(E.normalize_events(raw).events, parts=parts_for(raw)).write.parquet(f"{base}/sessions")
    sessions = spark.read.parquet(f"{base}/sessions")
    E.session_lengths(sessions).write.parquet(f"{base}/session_lengths")
    return sessions
