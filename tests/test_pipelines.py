"""Whole jobs: the vector recommender and the ingest, checked by their invariants."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank.plans import pipelines
from reelrank.plans.sql_text import reference_sql

from .helpers import duckdb_rows


def test_recommend_vector_invariants(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    recs = pipelines.recommend_vector(spark, root).cache()
    cold = duckdb_rows(reference_sql("cold_start_users"), root)
    valid = set(cold.request_id)
    served = {r.request_id for r in recs.select("request_id").distinct().collect()}
    assert served == valid
    per = recs.groupBy("request_id").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per.where("n > 10 or lo != 1 or hi != n").count() == 0
    cold_ids = set(cold[cold.is_cold_start].request_id)
    popular = duckdb_rows(reference_sql("popular_fallback"), root)
    top = list(popular[popular.request_id == sorted(cold_ids)[0]].sort_values("rank").item_id) if cold_ids else []
    for rid in list(cold_ids)[:5]:
        got = [r.item_id for r in recs.where(F.col("request_id") == rid).orderBy("rank").collect()]
        assert got == top
    warm = recs.where(~F.col("is_cold_start") & F.col("reason").startswith("Predicted"))
    assert warm.where("ctr_score <= 0 or ctr_score >= 1").count() == 0
    assert warm.count() > 0


def test_build_feature_tables_refuses_empty_catalog(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = tempfile.mkdtemp(prefix="reelrank-empty-catalog-")
    for t in ("users", "ratings"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    spark.read.parquet(os.path.join(src, "movies.parquet")).limit(0).toPandas().to_parquet(os.path.join(root, "movies.parquet"))
    with pytest.raises(ValueError):
        pipelines.build_feature_tables(spark, root, f"{root}/out")


def test_warm_requests_are_searched(spark, mid_root):
    """Every warm user with a vector or a rated item that has one gets ranked items, not the popular list."""
    from reelrank.plans import pipelines

    served = pipelines.recommend_vector(spark, mid_root).select("request_id", "is_cold_start", "reason").distinct()
    warm = served.where("not is_cold_start")
    popular = warm.where(warm.reason == pipelines.POPULAR_REASON).select("request_id").distinct().count()
    assert popular <= 0.02 * warm.select("request_id").distinct().count()


def test_compare_recommenders_against_its_lists(spark, small_root):
    from reelrank.operators import profiles as P
    from reelrank.operators.requests import most_rated_items
    from reelrank.sources.tables import read_table

    users, ratings, movies = (read_table(spark, small_root, t) for t in ("users", "ratings", "movies"))
    clean = [r for r in ratings.collect() if r.item_id is not None and r.rating is not None]
    before = {(r.user_id, r.item_id) for r in clean if r.ts < P.BACKTEST_CUTOFF}
    known = {r.user_id for r in users.collect()}
    targets = {(r.user_id, r.item_id) for r in clean if r.ts >= P.BACKTEST_CUTOFF and r.rating >= 4 and r.user_id in known} - before
    history = ratings.where(ratings.ts < P.BACKTEST_CUTOFF)
    personal = {(r.user_id, r.item_id) for r in P.genre_candidates(users, history, movies, 30).collect()}
    common = {"top_rated": P.top_rated_items(history, movies, 30), "popular": most_rated_items(movies, history, 30)}
    hits = {"genre": targets & personal}
    for name, items in common.items():
        ids = {r.item_id for r in items.collect()}
        hits[name] = {t for t in targets if t[1] in ids}
    n_users = len({u for u, _ in targets})
    want = {name: (n_users, len(targets), len(h), len(h) / len(targets), len({u for u, _ in h}) / n_users) for name, h in hits.items()}
    assert {r.recommender: tuple(r)[1:] for r in P.compare_recommenders(users, ratings, movies).collect()} == want
    (one, *_), = [P.compare_recommenders(users, ratings.limit(0), movies).select("recall").distinct().collect()]
    assert one.recall is None
