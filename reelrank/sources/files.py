"""Readers of plain-text exports: headerless '::' files and headed CSV files of users and movies.

Lines are read whole (decoded as Latin-1 for the '::' exports) and split on
the JVM, so field counts and unparsable ids are judged per line exactly;
bad lines are returned beside the parsed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import release_year, split_genres
from .catalog import load_catalog

_BLANKS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"  # white space in Latin-1


@dataclass
class Parsed:
    rows: DataFrame
    skipped: DataFrame


def text_lines(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """(line, pos): every line of the files, without white space at its ends, with its position in file order."""
    raw = spark.read.text(path)
    pos = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return raw.select(F.btrim(F.decode(F.col("value").cast("binary"), encoding), F.lit(_BLANKS)).alias("line"), pos.alias("pos"))


def _fields(line):
    return F.split(line, "::", -1)


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """user_id::item_id::rating::ts lines; at least four fields and three parsable ones."""
    parts = _fields(F.col("line"))
    parsed = lines.select(
        "line",
        F.size(parts).alias("n_fields"),
        F.get(parts, F.lit(0)).try_cast("bigint").alias("user_id"),
        F.get(parts, F.lit(1)).try_cast("bigint").alias("item_id"),
        F.get(parts, F.lit(2)).try_cast("double").alias("rating"),
        F.get(parts, F.lit(3)).try_cast("bigint").alias("ts"),
    )
    ok = (F.col("n_fields") >= 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    rows = parsed.where(ok).select("user_id", "item_id", "rating", F.timestamp_seconds(F.col("ts")).alias("rated_at"))
    return Parsed(rows, parsed.where(~ok).select("line"))


def _last_per_id(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keep the last line (greatest position) of each id, as a partial aggregate."""
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("pos")).alias("_l"))
    return best.select(key, *[F.col(f"_l.{c}").alias(c) for c in cols])


def parse_movie_lines(lines: DataFrame) -> Parsed:
    """item_id::title::genres lines; at least three fields and an integer id; last line wins."""
    parts = _fields(F.col("line"))
    parsed = lines.select(
        "line", "pos", F.size(parts).alias("n_fields"),
        F.get(parts, F.lit(0)).try_cast("bigint").alias("item_id"), F.get(parts, F.lit(1)).alias("title"), F.get(parts, F.lit(2)).alias("genres"),
    )
    ok = (F.col("n_fields") >= 3) & F.col("item_id").isNotNull()
    movies = _last_per_id(parsed.where(ok), "item_id", ["title", "genres"])
    return Parsed(load_catalog(movies), parsed.where(~ok).select("line"))


def parse_user_lines(lines: DataFrame) -> Parsed:
    """user_id::gender::age::occupation[::zip] lines; at least four fields; other empty fields are null, a missing zip is ''."""
    parts = _fields(F.col("line"))
    parsed = lines.select(
        "line", "pos", F.size(parts).alias("n_fields"),
        F.get(parts, F.lit(0)).try_cast("bigint").alias("user_id"), F.nullif(F.get(parts, F.lit(1)), F.lit("")).alias("gender"),
        F.get(parts, F.lit(2)).try_cast("int").alias("age"), F.nullif(F.get(parts, F.lit(3)), F.lit("")).alias("occupation"),
        F.coalesce(F.get(parts, F.lit(4)), F.lit("")).alias("zip_code"),
    )
    ok = (F.col("n_fields") >= 4) & F.col("user_id").isNotNull()
    users = _last_per_id(parsed.where(ok), "user_id", ["gender", "age", "occupation", "zip_code"])
    return Parsed(users, parsed.where(~ok).select("line"))


def read_dat(spark: SparkSession, path: str, kind: str) -> Parsed:
    """Read headerless '::'-separated Latin-1 ``users``, ``movies`` or ``ratings`` files."""
    lines = text_lines(spark, path)
    if kind == "ratings":
        return parse_rating_lines(lines)
    if kind == "movies":
        return parse_movie_lines(lines)
    if kind == "users":
        return parse_user_lines(lines)
    raise ValueError(f"unknown kind {kind!r}; expected users, movies or ratings")


def _csv(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str]]:
    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    return raw, {c.strip(): c for c in raw.columns}


def _pick(raw_names: dict[str, str], *aliases: str):
    for a in aliases:
        if a in raw_names:
            return F.col(f"`{raw_names[a]}`")
    return None


def read_csv_users(spark: SparkSession, path: str) -> DataFrame:
    """Headed user CSV; absent columns default to gender 'M', age 25, occupation 'other', zip ''."""
    raw, names = _csv(spark, path)
    uid = _pick(names, "user_id", "userId")
    if uid is None:
        raise ValueError(f"user CSV {path} lacks a user id column: {raw.columns}")

    def col_or(alias, default, cast=None):
        c = _pick(names, alias)
        if c is None:
            return F.lit(default)
        return c.try_cast(cast) if cast else c

    out = raw.select(
        uid.try_cast("bigint").alias("user_id"),
        col_or("gender", "M").alias("gender"),
        col_or("age", 25, "int").cast("int").alias("age"),
        col_or("occupation", "other").cast("string").alias("occupation"),
        F.coalesce(col_or("zip_code", ""), F.lit("")).alias("zip_code"),
    )
    return out.where(F.col("user_id").isNotNull())


def read_csv_movies(spark: SparkSession, path: str) -> DataFrame:
    """Headed movie CSV in either id spelling; absent title is 'Movie <id>'; year from a year
    column, else from the title, else 1999."""
    raw, names = _csv(spark, path)
    iid = _pick(names, "movie_id", "movieId", "item_id")
    if iid is None:
        raise ValueError(f"movie CSV {path} lacks a movie id column: {raw.columns}")
    item = iid.try_cast("bigint")
    title = _pick(names, "title")
    genres = _pick(names, "genres")
    year = _pick(names, "year")
    base = raw.select(
        item.alias("item_id"),
        (title if title is not None else F.concat(F.lit("Movie "), item.cast("string"))).alias("title"),
        (genres if genres is not None else F.lit(None).cast("string")).alias("genres"),
        (year.try_cast("int") if year is not None else F.lit(None).cast("int")).alias("_year"),
    ).where(F.col("item_id").isNotNull())
    return base.select(
        "item_id", "title", split_genres(F.col("genres")).alias("genres"),
        F.coalesce(F.col("_year"), release_year(F.col("title"))).alias("release_year"),
    )
