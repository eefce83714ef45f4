"""Ingest jobs: read the raw exports with declared schemas, set bad rows aside, write clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources.catalog import load_catalog as _load_catalog
from ..sources.catalog import load_users as _load_users
from ..sources.files import read_dat
from ..sources.ratings import load_ratings as _load_ratings
from ..sources.ratings import prepare_dataset as _prepare_dataset
from ..sources.ratings import read_archive
from ..sources.tables import read_table, table_path


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings with rated_at; rows with a null item id or rating go to a quarantine table."""
    split = _load_ratings(read_table(spark, root, "ratings"))
    base = job_dir(spark, "ratings")
    split.quarantined.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return _write(spark, split.kept, f"{base}/clean")


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The parsed catalog: genre lists and release years."""
    return _write(spark, _load_catalog(read_table(spark, root, "movies")), f"{job_dir(spark, 'catalog')}/catalog")


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """The user table with missing zip codes as ''."""
    return _write(spark, _load_users(read_table(spark, root, "users")), f"{job_dir(spark, 'users')}/users")


def prepare_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Catalog, ratings and one default user per rater, written as headed CSV files."""
    # read with the files' own schemas: a declared one would fill a missing column with nulls
    movies, ratings = (spark.read.parquet(table_path(root, name)) for name in ("movies", "ratings"))
    return _prepare_dataset(movies, ratings, job_dir(spark, "prepared-dataset"))


def load_dat(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read headerless '::'-separated ``users``, ``movies`` or ``ratings`` files into a written table; skipped lines are written beside it."""
    parsed, base = read_dat(spark, path, kind), job_dir(spark, f"dat-{kind}")
    parsed.skipped.write.parquet(f"{base}/skipped")
    return _write(spark, parsed.rows, f"{base}/{kind}")


def load_archive(spark: SparkSession, archives: str) -> DataFrame:
    """Read zipped exports: ratings, the parsed catalog and the number of skipped lines per member become tables."""
    found, base = read_archive(spark, archives), job_dir(spark, "archive")
    found.catalog.write.parquet(f"{base}/catalog")
    skipped = found.skipped.select(F.lit("ratings").alias("member")).unionByName(found.skipped_catalog.select(F.lit("catalog").alias("member")))
    skipped.groupBy("member").count().write.parquet(f"{base}/skipped")
    return _write(spark, found.ratings, f"{base}/ratings")
