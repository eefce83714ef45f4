"""Request validation, cold-start detection and the popular-items fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import split_genres, trim_ws
from ..functions.topk import attach_list, global_top_k
from ..sources.ratings import clean_ratings


def validate_requests(requests: DataFrame) -> DataFrame:
    """Trim each query and give a reason to bad rows: invalid_user_id, then empty_query."""
    query = trim_ws(F.col("query"))
    error = (
        F.when(F.col("user_id").isNull() | (F.col("user_id") <= 0), F.lit("invalid_user_id"))
        .when(query.isNull() | (query == ""), F.lit("empty_query"))
    )
    return requests.select("request_id", "user_id", query.alias("query"), error.alias("error"))


def valid_requests(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).where(F.col("error").isNull()).select("request_id", "user_id", "query")


def warm_users(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Known users with at least one clean rating."""
    raters = clean_ratings(ratings).select("user_id").distinct()
    return users.select("user_id").join(raters, "user_id", "left_semi")


def cold_start_users(requests: DataFrame, users: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per valid request; cold when the user is unknown or has no clean rating."""
    warm = warm_users(users, ratings).withColumn("_warm", F.lit(True))
    return valid_requests(requests).join(warm, "user_id", "left").select(
        "request_id", "user_id", F.col("_warm").isNull().alias("is_cold_start")
    )


def most_rated_items(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalog items with the most clean rating rows, ties to the lower id."""
    counts = clean_ratings(ratings).groupBy("item_id").agg(F.count(F.lit(1)).alias("views"))
    cat = movies.select("item_id").join(counts, "item_id", "left").select(
        "item_id", F.coalesce("views", F.lit(0)).alias("views")
    )
    return global_top_k(cat, [F.col("views").desc(), F.col("item_id").asc()], k, "rank")


def popular_fallback(
    requests: DataFrame, users: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Cold requests get the same ``k`` most-rated items, score 0.5."""
    cold = cold_start_users(requests, users, ratings).where("is_cold_start").select("request_id", "user_id")
    top = most_rated_items(movies, ratings, k).select(F.col("rank").cast("int").alias("rank"), "item_id")
    return attach_list(cold, top, k).select(
        "request_id", "user_id", "rank", "item_id", F.lit(0.5).alias("score"), F.lit(True).alias("is_cold_start")
    )


def request_user_features(requests: DataFrame, users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Stored behaviour of the users behind valid requests; unknown users give no row."""
    from .features import user_behavior
    from .lookups import lookup_features

    ub = user_behavior(users, ratings, movies).select("user_id", "total_views", "preferred_genres")
    return lookup_features(valid_requests(requests), ub, "user_id", "inner").select(
        "request_id", "user_id", "total_views", "preferred_genres"
    )


def event_type(col: str = "event_type"):
    return F.lower(trim_ws(F.col(col)))


def event_pairs(feed_events: DataFrame, kind: str) -> DataFrame:
    """Distinct (user_id, item_id) of events of one type with non-null, non-zero ids."""
    ok = (
        (event_type() == kind)
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & (F.col("user_id") != 0)
        & (F.col("item_id") != 0)
    )
    return feed_events.where(ok).select("user_id", "item_id").distinct()


def clicked_pairs(feed_events: DataFrame) -> DataFrame:
    return event_pairs(feed_events, "click")


def enrich_items(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach title and genres; items outside the catalog get 'Item <id>' and []."""
    cat = movies.select("item_id", "title", split_genres(F.col("genres")).alias("genres"), F.lit(True).alias("_known"))
    out = pairs.join(cat, "item_id", "left")
    return out.select(
        *[c for c in pairs.columns],
        F.when(F.col("_known").isNull(), F.concat(F.lit("Item "), F.col("item_id").cast("string")))
        .otherwise(F.col("title"))
        .alias("title"),
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
    )
