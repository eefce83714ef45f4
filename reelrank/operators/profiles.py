"""User taste profiles and genre-based candidate lists.

A user's *history* is their clean rating rows ordered by rating (best first)
then item id.  History top-k, genre counts and candidate lists are all per-user
window or aggregate steps, so one job serves every user at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round9, split_genres, trim_ws
from ..functions.parts import parts_for
from ..functions.topk import attach_list, global_top_k, top_k
from ..sources.catalog import catalog_lookup
from ..sources.ratings import clean_ratings
from .requests import most_rated_items


def history_order():
    return [F.col("rating").desc(), F.col("item_id").asc()]


def ranked_history(ratings: DataFrame, n: int) -> DataFrame:
    """First ``n`` history rows per user with ``history_rank`` 1..n."""
    r = clean_ratings(ratings).select("user_id", "item_id", "rating")
    return top_k(r, ["user_id"], history_order(), n, "history_rank")


def user_history(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` best-rated rows with title and genres (null outside the catalog)."""
    h = ranked_history(ratings, n)
    return h.join(catalog_lookup(movies), "item_id", "left").select(
        "user_id", "history_rank", "item_id", "rating", "title", "genres"
    )


def _genres_and_last(ratings: DataFrame, movies: DataFrame, history_n: int, n: int) -> DataFrame:
    """``top_genres`` with ``last``: position, rating and item of the last history row that has the genre."""
    h = ranked_history(ratings, history_n)
    # genres are cut once for every movie, not for every history row
    cut = movies.select("item_id", F.posexplode(split_genres(F.col("genres"))).alias("seg_pos", "raw"))
    seg = h.join(cut.select("item_id", "seg_pos", trim_ws(F.col("raw")).alias("genre")).where(F.col("genre") != ""), "item_id")
    # the place as one number: numbers are counted by hashing, a struct would have every segment sorted
    place = F.shiftleft(F.col("history_rank").cast("long"), 32) + F.col("seg_pos")
    last = [F.max("history_rank").alias("last_rank"), *[F.max_by(c, "history_rank").alias(f"last_{c}") for c in ("rating", "item_id")]]
    counts = seg.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("genre_count"), F.min(place).alias("first"), *last)
    ranked = top_k(counts, ["user_id"], [F.col("genre_count").desc(), F.col("first").asc()], n, "genre_rank")
    return ranked.select("user_id", F.col("genre_rank").cast("int"), "genre", "genre_count", F.struct("last_rank", "last_rating", "last_item_id").alias("last"))


def top_genres(ratings: DataFrame, movies: DataFrame, history_n: int = 50, n: int = 3) -> DataFrame:
    """The ``n`` most frequent trimmed genres over each user's first ``history_n`` history rows.

    Ties go to the genre met first (history position, then segment position).
    """
    return _genres_and_last(ratings, movies, history_n, n).drop("last")


def seed_genres(users: DataFrame, ratings: DataFrame, movies: DataFrame, n_items: int = 100, n: int = 5) -> DataFrame:
    """Up to ``n`` distinct genres, in order of first appearance, from each user's first ``n_items`` ratings."""
    first = top_k(
        clean_ratings(ratings).select("user_id", "item_id", "ts"),
        ["user_id"],
        [F.col("ts").asc(), F.col("item_id").asc()],
        n_items,
        "pos",
    )
    seg = first.join(movies.select("item_id", "genres"), "item_id").select(
        "user_id", "pos", F.posexplode(split_genres(F.col("genres"))).alias("seg", "genre")
    )
    firsts = seg.groupBy("user_id", "genre").agg(F.min(F.struct("pos", "seg")).alias("first"))
    kept = top_k(firsts, ["user_id"], [F.col("first").asc()], n, "r")
    lists = kept.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("r", "genre"))).alias("g"))
    return (
        users.select("user_id")
        .join(lists, "user_id", "left")
        .select("user_id", F.coalesce(F.transform("g", lambda x: x["genre"]), F.array().cast("array<string>")).alias("genres"))
    )


def item_means(ratings: DataFrame) -> DataFrame:
    return clean_ratings(ratings).groupBy("item_id").agg(F.avg("rating").alias("mean_rating"))


def mean_order():
    return [round9(F.col("mean_rating")).desc(), F.col("item_id").asc()]


def top_rated_items(ratings: DataFrame, movies: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` rated items with the highest unrounded mean rating, no minimum count."""
    top = global_top_k(item_means(ratings), mean_order(), k, "rank")
    return top.join(catalog_lookup(movies), "item_id", "left").select(
        F.col("rank").cast("int"), "item_id", "mean_rating", "title", "genres"
    )


def _best_outside_history(tg: DataFrame, best_per_genre: DataFrame, rated: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best items of their genres' lists that are not in their history.

    The listed items, a fixed number for every genre, are numbered from best to worst.  A user's lists and
    rated items are then short arrays in one row.  A listed item is in the history if its rating comes no later
    in ``history_order`` than the ``last`` row with one of the user's genres, so ratings are not ranked again.
    """
    listed = best_per_genre.groupBy("item_id").agg(F.max("mean_rating").alias("mean_rating"))
    places = listed.withColumn("place", F.row_number().over(Window.orderBy(*mean_order())))
    numbers = places.select("item_id", "place")
    lists = best_per_genre.join(numbers, "item_id").groupBy("genre").agg(F.collect_list("place").alias("places"))
    wanted = tg.join(lists, "genre").groupBy("user_id").agg(F.flatten(F.collect_list("places")).alias("wanted"), F.max("last").alias("last"))
    known = rated.join(F.broadcast(numbers), "item_id").groupBy("user_id", "place").agg(F.max("rating").alias("rating"), F.max("item_id").alias("item_id"))
    known = known.groupBy("user_id").agg(F.collect_list(F.struct("place", "rating", "item_id")).alias("known"))
    last_rating, last_item = F.col("last.last_rating"), F.col("last.last_item_id")
    seen = F.filter("known", lambda r: (r["rating"] > last_rating) | ((r["rating"] == last_rating) & (r["item_id"] <= last_item)))
    left = F.array_except("wanted", F.coalesce(F.transform(seen, lambda r: r["place"]), F.array().cast("array<int>")))
    best = wanted.join(known, "user_id", "left").select("user_id", F.posexplode(F.slice(F.sort_array(left), 1, k)).alias("before", "place"))
    return best.join(places.join(catalog_lookup(movies), "item_id", "left"), "place").select(
        "user_id", (F.col("before") + 1).alias("rank"), "item_id", "mean_rating", "title", "genres"
    )


def _best_unrated(tg: DataFrame, per_genre: DataFrame, targets: DataFrame, ratings: DataFrame, movies: DataFrame, k: int, light_history: int) -> DataFrame:
    """Each user's ``k`` best items of their genres that they never rated."""
    seen = clean_ratings(ratings).join(targets, "user_id", "left_semi").select("user_id", "item_id").distinct()
    sizes = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    light = sizes.where(F.col("_n") <= light_history).select("user_id")
    heavy = sizes.where(F.col("_n") > light_history).select("user_id")
    best_per_genre = top_k(per_genre, ["genre"], mean_order(), k + light_history, "grank").drop("grank")
    cands = (
        tg.join(light, "user_id", "left_semi").join(best_per_genre, "genre")
        .unionByName(tg.join(heavy, "user_id", "left_semi").join(per_genre, "genre"))
        .select("user_id", "item_id", "mean_rating")
    )
    cands = cands.dropDuplicates(["user_id", "item_id"]).join(seen, ["user_id", "item_id"], "left_anti")
    warm = top_k(cands, ["user_id"], mean_order(), k, "rank")
    return warm.join(catalog_lookup(movies), "item_id", "left").select(
        "user_id", F.col("rank").cast("int"), "item_id", "mean_rating", "title", "genres"
    )


def genre_candidates(
    targets: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = 30, history_n: int = 50,
    exclude_seen: bool = False, light_history: int = 200,
) -> DataFrame:
    """Up to ``k`` unseen items in each target user's top genres, best mean rating first.

    ``targets`` holds the ``user_id`` values to serve.  A user with clean ratings
    gets catalog items rated by anyone whose untrimmed genre segments contain
    one of the user's top genres, minus their first ``history_n`` history items
    (or, with ``exclude_seen``, minus every item they rated).  A user without
    clean ratings gets ``top_rated_items``.

    Each genre keeps only its best ``k + history_n`` items before meeting the
    users: at most ``history_n`` of them can be excluded, so the result is the
    same as scanning every rated item, but the join is bounded per user.  With
    ``exclude_seen`` the bound is ``k + light_history`` for users with at most
    ``light_history`` distinct rated items; heavier users, who are few, meet
    their genres' full item lists, so the result stays exact.
    """
    targets = targets.select("user_id").distinct()
    means = item_means(ratings)
    cat = movies.select("item_id", "title", F.col("genres").alias("genres_text")).join(means, "item_id")
    per_genre = cat.select(
        "item_id", "mean_rating", F.explode(F.array_distinct(split_genres(F.col("genres_text")))).alias("genre")
    )
    # only the ratings of users to serve, dealt by user once, into parts of a bounded size, for both of their uses
    rated = clean_ratings(ratings).select("user_id", "item_id", "rating").join(targets, "user_id", "left_semi")
    rated = rated.repartition(parts_for(ratings), "user_id")
    tg = _genres_and_last(rated, movies, history_n, 3).select("user_id", "genre", "last")
    if exclude_seen:
        warm = _best_unrated(tg.drop("last"), per_genre, targets, ratings, movies, k, light_history)
    else:
        best_per_genre = top_k(per_genre, ["genre"], mean_order(), k + history_n, "grank").drop("grank")
        warm = _best_outside_history(tg, best_per_genre, rated, movies, k)
    raters = clean_ratings(ratings).select("user_id").distinct()
    cold = targets.join(raters, "user_id", "left_anti")
    fallback = attach_list(cold, top_rated_items(ratings, movies, k), k).select(
        "user_id", "rank", "item_id", "mean_rating", "title", "genres"
    )
    return warm.unionByName(fallback)


LIKED_FROM = 4
BACKTEST_CUTOFF = 1_719_792_000  # 2024-07-01 00:00:00 UTC


def compare_recommenders(users: DataFrame, ratings: DataFrame, movies: DataFrame, cutoff: int = BACKTEST_CUTOFF, k: int = 30) -> DataFrame:
    """Backtest three lists of ``k`` items made from ratings before ``cutoff`` on the items users liked later.

    One row per list: genre candidates, top-rated items and most-rated items.  Items a user had rated
    before do not count.  The two common lists are ``k`` rows, so only they are sent to every task.
    """
    clean, pair, parts = clean_ratings(ratings), ["user_id", "item_id"], parts_for(ratings)
    history = clean.where(F.col("ts") < cutoff)
    liked = clean.where((F.col("ts") >= cutoff) & (F.col("rating") >= LIKED_FROM)).join(users.select("user_id").distinct(), "user_id", "left_semi")
    later, before = (rows.select(pair).repartition(parts, *pair) for rows in (liked, history))
    targets = later.distinct().join(before, pair, "left_anti")
    personal = genre_candidates(targets.select("user_id").distinct(), history, movies, k).select("user_id", "item_id", F.lit(True).alias("genre"))
    marked = targets.join(personal, pair, "left")
    for name, common in (("top_rated", top_rated_items(history, movies, k)), ("popular", most_rated_items(movies, history, k))):
        marked = marked.join(F.broadcast(common.select("item_id", F.lit(True).alias(name))), "item_id", "left")
    names = ("genre", "top_rated", "popular")
    per_user = marked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *[F.count(name).alias(name) for name in names])
    totals = per_user.agg(
        F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_targets"),
        *[F.struct(F.lit(name).alias("recommender"), F.coalesce(F.sum(name), F.lit(0)).alias("hits"), F.count_if(F.col(name) > 0).alias("hit_users")).alias(name) for name in names])
    rows = totals.select("n_users", "n_targets", F.inline(F.array(*names)))
    return rows.select(
        "recommender", "n_users", "n_targets", "hits", F.try_divide("hits", "n_targets").alias("recall"), F.try_divide("hit_users", "n_users").alias("hit_rate"))


def list_diversity(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Distinct genres / genre mentions over each user's ``n`` best-rated rows (1.0 for ≤1 row or none)."""
    h = ranked_history(ratings, n)
    g = h.join(movies.select("item_id", "genres"), "item_id", "left").select(
        "user_id", split_genres(F.col("genres")).alias("g")
    )
    agg = g.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"), F.flatten(F.collect_list("g")).alias("all"))
    mentions = F.size("all")
    diversity = F.when((F.col("n_items") <= 1) | (mentions == 0), F.lit(1.0)).otherwise(
        F.size(F.array_distinct("all")) / mentions
    )
    return agg.select("user_id", F.col("n_items").cast("int"), diversity.alias("diversity"))


def candidate_coverage(candidates: DataFrame, movies: DataFrame) -> DataFrame:
    """One row: users served, catalog size, distinct catalog items recommended to anyone,
    their share of the catalog, and the mean list length per served user."""
    n_catalog = movies.select("item_id").distinct().count()
    in_catalog = candidates.join(movies.select("item_id").distinct(), "item_id", "left_semi")
    per_user = candidates.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    served = per_user.agg(F.count(F.lit(1)).alias("users_served"), F.avg("_n").alias("mean_list_length"))
    items = in_catalog.agg(F.countDistinct("item_id").alias("items_recommended"))
    row_items = items.first()["items_recommended"]
    return served.select(
        "users_served",
        F.lit(n_catalog).cast("bigint").alias("catalog_items"),
        F.lit(row_items).cast("bigint").alias("items_recommended"),
        (F.lit(row_items) / F.greatest(F.lit(n_catalog), F.lit(1))).cast("double").alias("coverage"),
        F.coalesce(F.col("mean_list_length"), F.lit(0.0)).alias("mean_list_length"),
    )
