"""Feature-table jobs: item statistics, user behaviour, encodings and ranker inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as F_
from ..operators.requests import clicked_pairs
from ..sources.tables import read_table


def item_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog item: rating count, two-place mean and prior click-through rate."""
    return F_.item_statistics(read_table(spark, root, "movies"), read_table(spark, root, "ratings"))


def user_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Per known user: time-ordered rated items, counts, genres seen and last activity."""
    return F_.user_behavior(
        read_table(spark, root, "users"), read_table(spark, root, "ratings"), read_table(spark, root, "movies")
    )


def hash_features(spark: SparkSession, root: str) -> DataFrame:
    """Seeded MD5 buckets of each item id and its genres."""
    return F_.hash_features(read_table(spark, root, "movies"))


def index_features(spark: SparkSession, root: str) -> DataFrame:
    """Id modulo one million and sorted-vocabulary genre positions per item."""
    return F_.index_features(read_table(spark, root, "movies"))


def user_vector(spark: SparkSession, root: str) -> DataFrame:
    """Six-value ranker profile of every user."""
    return F_.user_vector(
        read_table(spark, root, "users"), read_table(spark, root, "ratings"), read_table(spark, root, "movies")
    )


def item_vector(spark: SparkSession, root: str) -> DataFrame:
    """Six-value ranker profile of every catalog item."""
    return F_.item_vector(read_table(spark, root, "movies"), read_table(spark, root, "ratings"))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Popularity score and popular flag per catalog item."""
    return F_.item_popularity(read_table(spark, root, "movies"), read_table(spark, root, "ratings"))


def _clicked(spark: SparkSession, root: str) -> DataFrame:
    return clicked_pairs(read_table(spark, root, "feed_events"))


def cross_features(spark: SparkSession, root: str) -> DataFrame:
    """Eight user-item interaction features per clicked pair."""
    return F_.cross_features(
        _clicked(spark, root),
        read_table(spark, root, "users"),
        read_table(spark, root, "ratings"),
        read_table(spark, root, "movies"),
    )


def ranking_features(spark: SparkSession, root: str) -> DataFrame:
    """The ranker's twenty inputs per clicked pair."""
    return F_.ranking_features(
        _clicked(spark, root),
        read_table(spark, root, "users"),
        read_table(spark, root, "ratings"),
        read_table(spark, root, "movies"),
    )


def wide_features(spark: SparkSession, root: str) -> DataFrame:
    """The hundred wide slots per clicked pair."""
    return F_.wide_features(_clicked(spark, root), read_table(spark, root, "ratings"))
