"""Request-side jobs: validation, cold-start detection, fallback and feature lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ..operators import requests as R
from ..session import job_dir
from ..sources.tables import read_table


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its trimmed query and the reason it is rejected; rejected rows are also
    written to a quarantine table."""
    checked = R.validate_requests(read_table(spark, root, "requests"))
    checked.where(F.col("error").isNotNull()).write.mode("errorifexists").parquet(
        f"{job_dir(spark, 'requests')}/quarantine"
    )
    return checked


def cold_start_users(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests flagged cold when their user is unknown or has no ratings."""
    return R.cold_start_users(
        read_table(spark, root, "requests"), read_table(spark, root, "users"), read_table(spark, root, "ratings")
    )


def popular_fallback(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-rated catalog items for every cold request."""
    return R.popular_fallback(
        read_table(spark, root, "requests"),
        read_table(spark, root, "users"),
        read_table(spark, root, "ratings"),
        read_table(spark, root, "movies"),
        k=10,
    )


def request_user_features(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour features of the known users behind valid requests."""
    return R.request_user_features(
        read_table(spark, root, "requests"),
        read_table(spark, root, "users"),
        read_table(spark, root, "ratings"),
        read_table(spark, root, "movies"),
    )


def enrich_items(spark: SparkSession, root: str) -> DataFrame:
    """Title and genres for every clicked user-item pair."""
    pairs = R.clicked_pairs(read_table(spark, root, "feed_events"))
    return R.enrich_items(pairs, read_table(spark, root, "movies"))
