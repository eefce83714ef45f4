"""Rating exports: cleaning, CSV and zipped '::' text readers, dataset preparation."""

from __future__ import annotations

import io
import itertools
import zipfile
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import is_local_path, job_dir, local_path
from .files import parse_movie_lines, parse_rating_lines

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows whose item id and rating are usable; repeats and re-rates stay."""
    return ratings.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())


def with_rated_at(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("rated_at", F.timestamp_seconds(F.col("ts")))


@dataclass
class Split:
    """Rows kept by a cleaning step and the rows it set aside, with a reason each."""

    kept: DataFrame
    quarantined: DataFrame


def load_ratings(ratings: DataFrame) -> Split:
    """Typed ratings with ``rated_at``; rows with a null item id or rating go to quarantine."""
    reason = (
        F.when(F.col("item_id").isNull(), F.lit("null_item_id"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
    )
    tagged = ratings.withColumn("reason", reason)
    kept = with_rated_at(tagged.where(F.col("reason").isNull())).select(*RATING_COLUMNS)
    quarantined = tagged.where(F.col("reason").isNotNull())
    return Split(kept, quarantined)


_USER_ALIASES = ("userId", "user_id")
_ITEM_ALIASES = ("movieId", "movie_id", "item_id", "itemId")


def read_csv_ratings(spark: SparkSession, path: str, default_rating: float = 3.0) -> DataFrame:
    """Read a headed rating CSV in either header spelling.

    Ids that do not parse as integers drop the row; an absent rating column
    gives ``default_rating`` and an absent timestamp column gives epoch 0.
    A missing user or item id column is an error.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    names = {c.strip(): c for c in raw.columns}

    def pick(aliases):
        for a in aliases:
            if a in names:
                return F.col(f"`{names[a]}`")
        return None

    user, item = pick(_USER_ALIASES), pick(_ITEM_ALIASES)
    if user is None or item is None:
        raise ValueError(f"rating CSV {path} lacks a user or item id column: {raw.columns}")
    rating = pick(("rating",))
    ts = pick(("timestamp", "ts"))
    out = raw.select(
        user.try_cast("bigint").alias("user_id"),
        item.try_cast("bigint").alias("item_id"),
        (rating.try_cast("double") if rating is not None else F.lit(default_rating)).alias("rating"),
        F.timestamp_seconds(ts.try_cast("bigint") if ts is not None else F.lit(0).cast("bigint")).alias("rated_at"),
    )
    return out.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def _open_binary(path: str):
    if is_local_path(path):
        return open(local_path(path), "rb")
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _archive_lines(members: tuple[str, ...], batch_lines: int = 65536):
    """mapInPandas body: stream (path, member, pos, line) of the wanted members of each archive, decoded as Latin-1."""

    def run(batches):
        for path in (path for pdf in batches for path in pdf["path"]):
            with _open_binary(path) as file, zipfile.ZipFile(file) as archive:
                for name in archive.namelist():
                    member = name.rsplit("/", 1)[-1]
                    if member not in members:
                        continue
                    pos = 0
                    with io.TextIOWrapper(archive.open(name), encoding="latin-1") as text:
                        while lines := [line.strip() for line in itertools.islice(text, batch_lines)]:
                            yield pd.DataFrame({"path": path, "member": member, "pos": range(pos, pos + len(lines)), "line": lines})
                            pos += len(lines)

    return run


@dataclass
class ArchiveRead:
    ratings: DataFrame
    catalog: DataFrame
    skipped: DataFrame
    skipped_catalog: DataFrame


def read_archive(
    spark: SparkSession, archives: str, ratings_member: str = "ratings.dat", movies_member: str = "movies.dat"
) -> ArchiveRead:
    """Read zipped '::'-separated Latin-1 exports straight out of the archives.

    Each archive is opened once, by one task, which writes the lines of both members as it reads
    them: one folder a member would have it sort them all first.  They are then parsed all over the cluster
    like the plain '::' files.  A rating line needs at least
    four fields whose first three parse as integer, integer and number.  The catalog member is
    parsed like ``load_catalog``.  The lines of each member that do not parse are returned too.
    """
    files = spark.read.format("binaryFile").load(archives).select("path")
    n_files = max(1, files.count())
    schema = "path string, member string, pos long, line string"
    path = job_dir(spark, "archive-lines")
    files.repartition(n_files).mapInPandas(_archive_lines((ratings_member, movies_member)), schema).write.parquet(path)
    lines = spark.read.schema(schema).parquet(path).select("member", "line", F.struct("path", "pos").alias("pos"))
    ratings = parse_rating_lines(lines.where(F.col("member") == ratings_member))
    movies = parse_movie_lines(lines.where(F.col("member") == movies_member))
    return ArchiveRead(ratings.rows, movies.rows, ratings.skipped, movies.skipped)


MOVIE_REQUIRED = ("item_id", "title", "genres")
RATING_REQUIRED = ("user_id", "item_id", "rating", "ts")


def prepare_dataset(movies: DataFrame, ratings: DataFrame, out_dir: str) -> DataFrame:
    """Check required columns, write catalog, ratings and default users as headed CSV.

    Fails before writing anything when a required column is missing, and
    refuses to write into folders that already exist.  Quotes and outer
    blanks survive a round trip through this library's CSV readers.  Every
    distinct non-null rater becomes a user (M, 25, 'other', '00000').
    """
    for name, df, required in (("movies", movies, MOVIE_REQUIRED), ("ratings", ratings, RATING_REQUIRED)):
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise ValueError(f"{name} lacks required columns {missing}")
    users = (
        ratings.where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .select(
            "user_id",
            F.lit("M").alias("gender"),
            F.lit(25).alias("age"),
            F.lit("other").alias("occupation"),
            F.lit("00000").alias("zip_code"),
        )
    )
    base = out_dir.rstrip("/")
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name, df in (("movies", movies.select(*MOVIE_REQUIRED)), ("ratings", ratings.select(*RATING_REQUIRED)), ("users", users)):
        df.write.mode("errorifexists").options(**exact).csv(f"{base}/{name}")
    return users
