"""Whole jobs: the ingest that builds every feature table and the vector recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import split_genres
from ..functions.topk import attach_list
from ..functions.weights import load_dense
from ..operators import features as FE
from ..operators import ranking as K
from ..operators import towers as T
from ..operators import vectors as V
from ..operators.profiles import seed_genres
from ..operators.requests import cold_start_users, most_rated_items
from ..session import job_dir
from ..sources import store as S
from ..sources.catalog import load_catalog, load_users
from ..sources.ratings import load_ratings
from ..sources.tables import read_table


def build_feature_tables(spark: SparkSession, root: str, out_dir: str | None = None, index_only: bool = False) -> DataFrame:
    """Ingest job: load users, catalog and ratings; write item statistics, user behaviour,
    item and user tower embeddings and the flat item index.

    Returns one row per written table with its row count and path.  Fails on an
    empty catalog, since nothing downstream can be served without one.  With
    ``index_only`` only the item embeddings and the index are rebuilt.
    """
    base = out_dir or job_dir(spark, "feature-tables")
    users_raw, movies, ratings_raw = (read_table(spark, root, t) for t in ("users", "movies", "ratings"))
    if movies.limit(1).count() == 0:
        raise ValueError("the catalog is empty; refusing to build feature tables")
    ratings = load_ratings(ratings_raw)
    catalog = load_catalog(movies)
    item_emb = T.tower_embeddings(catalog.select("item_id", "genres"), "item_id", "genres", "item")
    user_emb = T.tower_embeddings(seed_genres(users_raw, ratings_raw, movies), "user_id", "genres", "user")
    tables = {
        "users": load_users(users_raw),
        "catalog": catalog,
        "ratings": ratings.kept,
        "ratings_quarantine": ratings.quarantined,
        "item_statistics": FE.item_statistics(movies, ratings_raw),
        "user_behavior": FE.user_behavior(users_raw, ratings_raw, movies),
        "item_embeddings": item_emb,
        "user_embeddings": user_emb,
        "item_index": item_emb.select("item_id", V.normalize(F.col("embedding")).alias("vec")),
    }
    if index_only:
        tables = {name: tables[name] for name in ("item_embeddings", "item_index")}
    rows = []
    for name, df in tables.items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table string, n_rows bigint, path string")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


POPULAR_REASON = "Popular with other viewers"


def recommend_vector(spark: SparkSession, root: str, recall_k: int = 100, k: int = 10) -> DataFrame:
    """The vector recommender for every valid request.

    Cold requests (unknown user or no ratings) get the ``k`` most-rated items
    with score 0.5, as do the few users for whom no vector can be found.
    Others: stored user vector, or else the mean of the stored vectors of the
    items they rated, which lie in the same space -> ``recall_k`` nearest stored item vectors -> click-model
    probability over the ranking features -> best ``k``, with the predicted
    click-through rate as the reason.
    """
    requests, users, ratings, movies = (read_table(spark, root, t) for t in ("requests", "users", "ratings", "movies"))
    store = S.latest_vectors(read_table(spark, root, "vector_updates"))
    model = load_dense(read_table(spark, root, "ranker_params"))
    flags = cold_start_users(requests, users, ratings)
    warm_users = flags.where(~F.col("is_cold_start")).select("user_id").distinct()
    vectors = _written(V.user_vectors(store, ratings.join(warm_users, "user_id", "left_semi")), f"{job_dir(spark, 'user-vectors')}/vectors")
    user_vecs = vectors.select(F.col("id").alias("user_id"), F.lit(True).alias("_has_vec"))
    flagged = flags.join(user_vecs, "user_id", "left")
    served = flagged.where(~F.col("is_cold_start") & F.col("_has_vec").isNotNull())
    fallback = flagged.join(served.select("request_id"), "request_id", "left_anti")

    queries = (
        vectors
        .join(served.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
        .select(F.col("id").alias("qid"), V.normalize(F.col("embedding")).alias("vec"))
    )
    recalled = V.knn_search(queries, V.build_vector_index(store), recall_k).select(
        F.col("qid").alias("user_id"), "item_id", F.col("score").alias("recall_score")
    )
    ranked = K.rank_candidates(recalled, users, ratings, movies, model, k=k)
    warm = served.select("request_id", "user_id").join(ranked, "user_id").select(
        "request_id", "user_id", "rank", "item_id", "title", "genres", "recall_score", "ctr_score",
        F.concat(F.lit("Predicted click-through rate "), F.format_number(F.col("ctr_score") * 100, 2), F.lit("%")).alias("reason"),
        F.lit(False).alias("is_cold_start"),
    )
    top = most_rated_items(movies, ratings, k).join(
        movies.select("item_id", "title", split_genres(F.col("genres")).alias("genres")), "item_id", "left"
    ).select(F.col("rank").cast("int"), "item_id", "title", "genres")
    cold = attach_list(fallback.select("request_id", "user_id", "is_cold_start"), top, k).select(
        "request_id", "user_id", "rank", "item_id", "title",
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
        F.lit(0.5).alias("recall_score"), F.lit(0.5).alias("ctr_score"), F.lit(POPULAR_REASON).alias("reason"),
        "is_cold_start",
    )
    return warm.unionByName(cold)
