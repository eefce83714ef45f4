"""Catalog and user file parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import release_year, split_genres


def load_catalog(movies: DataFrame) -> DataFrame:
    """One row per catalog line: genres split on every '|', year taken from the title (else 1999)."""
    return movies.select(
        "item_id",
        "title",
        split_genres(F.col("genres")).alias("genres"),
        release_year(F.col("title")).alias("release_year"),
    )


def load_users(users: DataFrame) -> DataFrame:
    """Users copied as given; a missing zip code becomes ''."""
    return users.select(
        "user_id", "gender", "age", "occupation", F.coalesce(F.col("zip_code"), F.lit("")).alias("zip_code")
    )


def catalog_lookup(movies: DataFrame) -> DataFrame:
    """item_id → title and split genres, the shape joined onto candidate lists."""
    return movies.select("item_id", "title", split_genres(F.col("genres")).alias("genres"))
