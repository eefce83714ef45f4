"""User, item and user-item feature tables for the ranker.

Every feature of a single-entity lookup becomes a column of a table keyed by
the entity; user-item features are joins of those tables with a pair table.
``as_of`` is explicit so features never depend on the wall clock.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import release_year, split_genres
from ..functions.hashing import md5_bucket, md5_buckets
from ..sources.ratings import clean_ratings

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
MOVIELENS_GENRES = [
    # the 18 genre names of the classic MovieLens catalog
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
    "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
]


def _as_of_seconds(as_of: datetime) -> int:
    return int(as_of.replace(tzinfo=as_of.tzinfo or timezone.utc).timestamp())


def _rating_counts(ratings: DataFrame) -> DataFrame:
    return clean_ratings(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum("rating").alias("rating_sum")
    )


def avg_rating_2dp(total: Column, n: Column) -> Column:
    """Mean rounded half up to two places; 0 for an unrated item."""
    return F.when(n > 0, F.floor(total * 100 / n + 0.5) / 100).otherwise(F.lit(0.0)).cast("double")


def prior_ctr(views: Column) -> Column:
    return F.least(F.lit(0.9), F.lit(0.1) + F.lit(0.001) * views)


def item_statistics(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalog item: rating count, mean to two places and the prior click-through rate."""
    stats = movies.select("item_id").join(_rating_counts(ratings), "item_id", "left")
    views = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    return stats.select(
        "item_id",
        views.alias("views"),
        avg_rating_2dp(F.col("rating_sum"), views).alias("avg_rating"),
        prior_ctr(views).alias("ctr"),
    )


def item_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Parsed catalog row plus views, avg_rating and ctr in one join."""
    base = movies.select(
        "item_id",
        "title",
        split_genres(F.col("genres")).alias("genres"),
        release_year(F.col("title")).alias("release_year"),
    ).join(_rating_counts(ratings), "item_id", "left")
    views = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    return base.select(
        "item_id",
        "title",
        "genres",
        "release_year",
        views.alias("views"),
        avg_rating_2dp(F.col("rating_sum"), views).alias("avg_rating"),
        prior_ctr(views).alias("ctr"),
    )


def user_behavior(users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per known user: items in time order, counts, the sorted set of genres seen, last activity."""
    cr = clean_ratings(ratings).withColumn("rated_at", F.timestamp_seconds("ts"))
    hist = cr.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rated_at", "item_id"))).alias("_h"),
        F.count(F.lit(1)).alias("_n"),
        F.max("rated_at").alias("last_login"),
    )
    pairs = cr.select("user_id", "item_id").distinct()
    genres = (
        pairs.join(movies.select("item_id", "genres"), "item_id")
        .select("user_id", F.explode(split_genres(F.col("genres"))).alias("genre"))
        .distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("genre")).alias("_g"))
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (
        users.select("user_id")
        .join(hist, "user_id", "left")
        .join(genres, "user_id", "left")
        .select(
            "user_id",
            F.coalesce(F.transform("_h", lambda x: x["item_id"]), F.array().cast("array<bigint>")).alias("viewed_items"),
            n.alias("total_views"),
            n.alias("total_ratings"),
            F.coalesce(F.col("_g"), F.array().cast("array<string>")).alias("preferred_genres"),
            "last_login",
            F.lit(0.0).alias("avg_session_length"),
        )
    )


def hash_features(movies: DataFrame, buckets: int = 1_000_000, seed: int = 42) -> DataFrame:
    """Seeded MD5 buckets of each item id and of its genres, in list order."""
    g = split_genres(F.col("genres"))
    idb = md5_bucket(F.col("item_id"), buckets, seed)
    return movies.select(
        "item_id",
        idb.alias("id_bucket"),
        md5_buckets(g, buckets, seed).alias("genre_buckets"),
    ).withColumn("all_buckets", F.concat(F.array("id_bucket"), F.col("genre_buckets")))


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct genre strings sorted by code point with their 0-based position.

    The vocabulary is the set of distinct genre labels, a small dimension, so
    ranking it in one window is cheap.
    """
    from pyspark.sql import Window

    vocab = movies.select(F.explode(split_genres(F.col("genres"))).alias("genre")).distinct()
    return vocab.withColumn("genre_index", (F.row_number().over(Window.orderBy("genre")) - 1).cast("int"))


def index_features(movies: DataFrame, id_modulo: int = 1_000_000) -> DataFrame:
    """Item id modulo ``id_modulo`` and genre positions in the sorted genre vocabulary."""
    vocab = genre_vocabulary(movies)
    pos = movies.select("item_id", F.posexplode(split_genres(F.col("genres"))).alias("pos", "genre"))
    idx = (
        pos.join(vocab, "genre")
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "genre_index"))).alias("_p"))
    )
    return movies.select("item_id").join(idx, "item_id", "left").select(
        "item_id",
        F.pmod(F.col("item_id"), F.lit(id_modulo)).cast("bigint").alias("id_index"),
        F.coalesce(F.transform("_p", lambda x: x["genre_index"]), F.array().cast("array<int>")).alias("genre_indices"),
    )


def user_vector_expr(age: Column, gender: Column, total_views: Column, total_ratings: Column,
                     last_login: Column, as_of: datetime) -> Column:
    elapsed = F.lit(_as_of_seconds(as_of)) - F.unix_seconds(last_login)
    recency = F.when(last_login.isNull(), F.lit(1.0)).otherwise(
        F.least(F.floor(elapsed / 86400) / 30, F.lit(1.0))
    )
    return F.array(
        (F.coalesce(age, F.lit(25)) / 100).cast("double"),
        F.when(gender == "M", F.lit(1.0)).otherwise(F.lit(0.0)),
        F.least(F.coalesce(total_views, F.lit(0)) / 10000, F.lit(1.0)),
        F.least(F.coalesce(total_ratings, F.lit(0)) / 1000, F.lit(1.0)),
        F.lit(0.0),
        recency.cast("double"),
    )


UNKNOWN_USER_VECTOR = [0.25, 0.0, 0.0, 0.0, 0.0, 1.0]


def user_table(users: DataFrame, ratings: DataFrame, movies: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per known user: preferred_genres, total_views and the six-value profile ``features``."""
    ub = user_behavior(users, ratings, movies)
    return users.select("user_id", "age", "gender").join(ub, "user_id").select(
        "user_id",
        "preferred_genres",
        "total_views",
        user_vector_expr(
            F.col("age"), F.col("gender"), F.col("total_views"), F.col("total_ratings"), F.col("last_login"), as_of
        ).alias("features"),
    )


def user_vector(users: DataFrame, ratings: DataFrame, movies: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return user_table(users, ratings, movies, as_of).select("user_id", "features")


def item_vector_expr(year: Column, views: Column, avg_rating: Column, ctr: Column, n_genres: Column,
                     as_of: datetime) -> Column:
    as_of_date = F.lit(as_of.astimezone(timezone.utc).date())
    age = F.when(year <= 1900, F.lit(1.0)).otherwise(
        F.least(F.datediff(as_of_date, F.make_date(year, F.lit(1), F.lit(1))) / 36500, F.lit(1.0))
    )
    return F.array(
        F.least(F.greatest((year - 1900) / 124, F.lit(0.0)), F.lit(1.0)).cast("double"),
        F.least(views / 1e6, F.lit(1.0)).cast("double"),
        ((avg_rating - 1) / 4).cast("double"),
        F.least(ctr / 0.3, F.lit(1.0)).cast("double"),
        (n_genres / 10).cast("double"),
        age.cast("double"),
    )


def item_table(movies: DataFrame, ratings: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per catalog item: genre set, views and the six-value profile ``features``."""
    p = item_profile(movies, ratings)
    return p.select(
        "item_id",
        F.array_distinct("genres").alias("genre_set"),
        "views",
        item_vector_expr(
            F.col("release_year"), F.col("views"), F.col("avg_rating"), F.col("ctr"), F.size("genres"), as_of
        ).alias("features"),
    )


def item_vector(movies: DataFrame, ratings: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return item_table(movies, ratings, as_of).select("item_id", "features")


def unknown_item_vector(as_of: datetime = DEFAULT_AS_OF) -> Column:
    """Profile of an item outside the catalog: year 2000, no views, rating 3.0, ctr 0.05, no genres."""
    return item_vector_expr(F.lit(2000), F.lit(0), F.lit(3.0), F.lit(0.05), F.lit(0), as_of)


def item_popularity(movies: DataFrame, ratings: DataFrame, threshold: int = 10000) -> DataFrame:
    stats = movies.select("item_id").join(_rating_counts(ratings), "item_id", "left")
    views = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    return stats.select(
        "item_id",
        views.alias("views"),
        F.least(views / 100000, F.lit(1.0)).alias("popularity"),
        (views >= threshold).alias("is_popular"),
    )


CROSS_COLUMNS = [
    "genre_overlap", "jaccard", "is_interacted", "popularity", "activity", "pop_activity_ratio", "rating_match",
    "recency_score",
]


def _pair_frame(pairs: DataFrame, users: DataFrame, ratings: DataFrame, movies: DataFrame, as_of: datetime,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs joined to the user table, item table and known users' rated pairs; ``keep`` columns ride along."""
    ut = user_table(users, ratings, movies, as_of).select(
        "user_id", "preferred_genres", "total_views", F.col("features").alias("_uf"), F.lit(True).alias("_uk")
    )
    it = item_table(movies, ratings, as_of).select(
        "item_id", "genre_set", F.col("views").alias("_iv"), F.col("features").alias("_if"), F.lit(True).alias("_ik")
    )
    seen = (
        clean_ratings(ratings).select("user_id", "item_id").distinct()
        .join(users.select("user_id"), "user_id", "left_semi")
        .withColumn("_seen", F.lit(1.0))
    )
    return (
        pairs.select("user_id", "item_id", *keep)
        .join(ut, "user_id", "left")
        .join(it, "item_id", "left")
        .join(seen, ["user_id", "item_id"], "left")
    )


def _cross_columns(f: DataFrame) -> list[Column]:
    ug = F.coalesce(F.col("preferred_genres"), F.array().cast("array<string>"))
    ig = F.coalesce(F.col("genre_set"), F.array().cast("array<string>"))
    overlap = F.size(F.array_intersect(ug, ig))
    union = F.size(F.array_union(ug, ig))
    popularity = F.least(F.coalesce(F.col("_iv"), F.lit(0)) / 100000, F.lit(1.0))
    activity = F.least(F.coalesce(F.col("total_views"), F.lit(0)) / 10000, F.lit(1.0))
    return [
        overlap.cast("int").alias("genre_overlap"),
        F.when(union == 0, F.lit(0.0)).otherwise(overlap / union).alias("jaccard"),
        F.coalesce(F.col("_seen"), F.lit(0.0)).alias("is_interacted"),
        popularity.alias("popularity"),
        activity.alias("activity"),
        (popularity / (activity + 0.01)).alias("pop_activity_ratio"),
        F.lit(0.5).alias("rating_match"),
        F.lit(0.5).alias("recency_score"),
    ]


def cross_features(pairs: DataFrame, users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Eight user-item interaction features per pair."""
    f = _pair_frame(pairs, users, ratings, movies, DEFAULT_AS_OF)
    return f.select("user_id", "item_id", *_cross_columns(f))


def ranking_features(
    pairs: DataFrame, users: DataFrame, ratings: DataFrame, movies: DataFrame, as_of: datetime = DEFAULT_AS_OF,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The ranker's 20 inputs per pair: user profile, item profile, then the cross features."""
    f = _pair_frame(pairs, users, ratings, movies, as_of, keep)
    c = f.select("user_id", "item_id", *keep, "_uf", "_if", *_cross_columns(f))
    uf = F.coalesce(F.col("_uf"), F.array(*[F.lit(v) for v in UNKNOWN_USER_VECTOR]))
    itf = F.coalesce(F.col("_if"), unknown_item_vector(as_of))
    cross = F.array(
        (F.col("genre_overlap") / 10).cast("double"),
        *[F.col(n).cast("double") for n in CROSS_COLUMNS[1:]],
    )
    return c.select("user_id", "item_id", *keep, F.concat(uf, itf, cross).alias("features"))


def wide_features(pairs: DataFrame, ratings: DataFrame, seed: int = 42, side_buckets: int = 50) -> DataFrame:
    """100 wide slots: user bucket, 50 + item bucket, then slot 25 = interacted and 26 = popularity."""
    cr = clean_ratings(ratings)
    seen = cr.select("user_id", "item_id").distinct().withColumn("_seen", F.lit(1.0))
    counts = cr.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    f = pairs.select("user_id", "item_id").join(seen, ["user_id", "item_id"], "left").join(counts, "item_id", "left")
    inter = F.coalesce(F.col("_seen"), F.lit(0.0))
    pop = F.least(F.coalesce(F.col("_n"), F.lit(0)) / 100000, F.lit(1.0))
    bu = md5_bucket(F.col("user_id"), side_buckets, seed)
    bi = md5_bucket(F.col("item_id"), side_buckets, seed)

    def one_hot(bucket: Column) -> Column:
        # built from repeats, so the bucket hash is evaluated once per row, not once per slot
        return F.concat(
            F.array_repeat(F.lit(0.0), bucket.cast("int")),
            F.array(F.lit(1.0)),
            F.array_repeat(F.lit(0.0), (F.lit(side_buckets - 1) - bucket).cast("int")),
        )

    f = f.select("user_id", "item_id", inter.alias("_i"), pop.alias("_p"), one_hot(bu).alias("_u"), one_hot(bi).alias("_v"))
    slots = F.transform(
        F.concat("_u", "_v"),
        lambda x, i: F.when(i == 26, F.col("_p")).when(i == 25, F.col("_i")).otherwise(x),
    )
    return f.select("user_id", "item_id", slots.alias("slots"))


def dataset_statistics(ratings: DataFrame, movies: DataFrame, genres: list[str] = MOVIELENS_GENRES) -> DataFrame:
    """One-row summary of the rating data set with the catalog share of each genre.

    The catalog side is one small aggregate whose single row is read back and
    folded in as literals, so the two summaries meet without a join.
    """
    cr = clean_ratings(ratings)
    shares = [F.avg(F.when(F.col("genres").contains(g), F.lit(1.0)).otherwise(F.lit(0.0))).alias(f"_g{i}")
              for i, g in enumerate(genres)]
    m = movies.agg(F.countDistinct("item_id").alias("n_items"), *shares).first()
    n_items = int(m["n_items"])
    r = cr.agg(
        F.countDistinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("_mean"),
        F.countDistinct("item_id").alias("_rated_items"),
    )

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0)).cast("double")

    gmap = F.create_map(
        *[x for i, g in enumerate(genres) for x in (F.lit(g), F.lit(float(m[f"_g{i}"] or 0.0)))]
    )
    return r.select(
        "n_users",
        F.lit(n_items).cast("bigint").alias("n_items"),
        "n_ratings",
        F.coalesce(F.col("_mean"), F.lit(0.0)).alias("mean_rating"),
        ratio(F.col("n_ratings"), F.col("n_users")).alias("ratings_per_user"),
        ratio(F.col("n_ratings"), F.col("_rated_items")).alias("ratings_per_item"),
        (F.col("n_ratings") / F.greatest(F.lit(1), F.col("n_users") * F.lit(n_items))).cast("double").alias("density"),
        gmap.alias("genre_share"),
    )
