"""Vector search invariants: block layouts agree with brute force, IVF laws, export round trip."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import vectors as V
from reelrank.plans import vectors as jobs
from reelrank.sources import store as S


def _random_vectors(spark, n, dim, seed, name):
    rng = np.random.default_rng(seed)
    m = rng.normal(size=(n, dim))
    m[0] = 0.0  # a zero vector
    m[1] = m[2]  # two identical vectors give tied scores
    m /= np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-300)
    rows = [(int(i + 1), [float(x) for x in m[i]]) for i in range(n)]
    return spark.createDataFrame(rows, f"{name} long, vec array<double>"), m


def _brute(q, items, k):
    out = {}
    s = q @ items.T
    for r in range(q.shape[0]):
        order = sorted(range(items.shape[0]), key=lambda j: (-round(s[r, j], 9), j + 1))[:k]
        out[r + 1] = [j + 1 for j in order]
    return out


def test_grid_and_broadcast_search_equal_brute_force(spark):
    queries, qm = _random_vectors(spark, 40, 8, 1, "qid")
    items, im = _random_vectors(spark, 300, 8, 2, "item_id")
    want = _brute(qm, im, 25)
    for kw in ({}, {"broadcast_limit_bytes": 0, "q_block": 7, "i_block": 50}):
        got = V.knn_search(queries, items, 25, dim=8, **kw).collect()
        lists = {}
        for r in sorted(got, key=lambda r: (r.qid, r.rank)):
            lists.setdefault(r.qid, []).append(r.item_id)
        assert lists == want, kw


def test_ivf_with_one_cell_equals_exact(spark):
    queries, _ = _random_vectors(spark, 20, 8, 3, "qid")
    items, _ = _random_vectors(spark, 120, 8, 4, "item_id")
    ivf = V.assign_cells(items, [[1.0] + [0.0] * 7])
    a = {(r.qid, r.rank, r.item_id) for r in V.knn_ivf(queries, ivf, [[1.0] + [0.0] * 7], k=30).collect()}
    b = {(r.qid, r.rank, r.item_id) for r in V.knn_search(queries, items, 30, dim=8).collect()}
    assert a == b


def test_ivf_laws(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    store = jobs.embedding_store(spark, root)
    index = V.build_vector_index(store)
    cents = V.learn_centroids(index, nlist=10)
    ivf = V.assign_cells(index, cents)
    rows = ivf.collect()
    assert len(rows) == index.count() == len({r.item_id for r in rows})
    c = np.array(cents)
    vecs = {r.item_id: np.array(r.vec) for r in index.collect()}
    for r in rows:
        scores = c @ vecs[r.item_id]
        assert r.cell == int(np.argmax(scores))
        assert np.allclose(r.centroid, c[r.cell])
    # learned cells beat a random assignment to the same centroids
    rng = np.random.default_rng(0)
    learned = np.mean([c[r.cell] @ vecs[r.item_id] for r in rows])
    rand = np.mean([c[rng.integers(len(c))] @ vecs[r.item_id] for r in rows])
    assert learned >= rand


def test_export_import_round_trip(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    store = jobs.embedding_store(spark, root).select("entity", "entity_id", "embedding")
    back = S.import_features(S.export_features(store))
    assert store.exceptAll(back).count() == 0 and back.exceptAll(store).count() == 0
    keys = jobs.export_features(spark, root).select("key")
    assert keys.count() == keys.distinct().count() == store.count()


def test_upsert_reports_invalid_pushes(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    run = jobs.run_upsert(spark, root)
    raw = spark.read.parquet(f"{root}/vector_updates.parquet")
    bad = raw.where(F.col("embedding").isNull() | (F.size("embedding") != 32)).count()
    assert run.invalid == bad and run.pushes == raw.count()


def test_ivf_recall_is_a_share(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.ivf_recall(spark, root).collect()
    users = jobs.knn_exact(spark, root).select("user_id").distinct().count()
    assert len(rows) == users
    assert all(0 <= r.recall <= 1 and r.n_found <= r.n_exact for r in rows)


def test_feature_record_round_trip(spark):
    from reelrank.operators.features import user_behavior

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    read = lambda t: spark.read.parquet(f"{root}/{t}.parquet")
    users = user_behavior(read("users"), read("ratings"), read("movies"))
    records = S.export_records(users, "user", "user_id")
    assert records.where(~F.col("key").startswith("recsys:user:")).count() == 0
    value_schema = users.drop("user_id").schema
    back = S.import_records(records, "user", "user_id", value_schema)
    assert users.exceptAll(back).count() == 0 and back.exceptAll(users).count() == 0


def test_l2_search_equals_brute_force(spark):
    queries, qm = _random_vectors(spark, 15, 6, 11, "qid")
    items, im = _random_vectors(spark, 90, 6, 12, "item_id")
    im = im * np.linspace(0.5, 2.0, len(im))[:, None]  # unnormalised items
    items = spark.createDataFrame([(i + 1, [float(x) for x in im[i]]) for i in range(len(im))], "item_id long, vec array<double>")
    d2 = ((qm[:, None, :] - im[None, :, :]) ** 2).sum(axis=2)
    score = 1 / (1 + d2)
    for kw in ({}, {"broadcast_limit_bytes": 0, "q_block": 4, "i_block": 20}):
        got = {}
        for r in V.knn_search(queries, items, 10, dim=6, metric="l2", **kw).collect():
            got.setdefault(r.qid, []).append((r.rank, r.item_id, r.score))
        for q, rows in got.items():
            order = sorted(range(len(im)), key=lambda j: (-round(score[q - 1, j], 9), j + 1))[:10]
            assert [i for _, i, _ in sorted(rows)] == [j + 1 for j in order]
            assert np.allclose([s for _, _, s in sorted(rows)], [score[q - 1, j] for j in order])


@pytest.mark.parametrize("nprobe", [1, 3])
def test_ivf_probing_cells(spark, nprobe):
    queries, qm = _random_vectors(spark, 25, 8, 21, "qid")
    items, im = _random_vectors(spark, 200, 8, 22, "item_id")
    cents = V.learn_centroids(items, nlist=6)
    ivf = V.assign_cells(items, cents)
    c = np.array(cents)
    cell_of = {r.item_id: r.cell for r in ivf.collect()}
    got = {}
    for r in V.knn_ivf(queries, ivf, cents, k=20, nprobe=nprobe).collect():
        got.setdefault(r.qid, []).append((r.rank, r.item_id))
    for q in range(1, 26):
        probe = set(np.argsort(-(c @ qm[q - 1]), kind="stable")[:nprobe].tolist())
        pool = [j for j in range(200) if cell_of[j + 1] in probe]
        order = sorted(pool, key=lambda j: (-round(float(qm[q - 1] @ im[j]), 9), j + 1))[:20]
        assert [i for _, i in sorted(got.get(q, []))] == [j + 1 for j in order]


def test_ivf_probing_every_cell_equals_exact(spark):
    queries, _ = _random_vectors(spark, 20, 8, 23, "qid")
    items, _ = _random_vectors(spark, 150, 8, 24, "item_id")
    cents = V.learn_centroids(items, nlist=7)
    ivf = V.assign_cells(items, cents)
    a = {(r.qid, r.rank, r.item_id) for r in V.knn_ivf(queries, ivf, cents, k=30, nprobe=len(cents)).collect()}
    b = {(r.qid, r.rank, r.item_id) for r in V.knn_search(queries, items, 30, dim=8).collect()}
    assert a == b


def test_empty_index(spark):
    queries, _ = _random_vectors(spark, 5, 4, 31, "qid")
    items = spark.createDataFrame([], "item_id long, vec array<double>")
    assert V.knn_search(queries, items, 10, dim=4).count() == 0
    ivf, cents = V.build_ivf_index(items)
    assert cents == [] and ivf.count() == 0
    assert V.knn_ivf(queries, ivf, cents, k=10).count() == 0


def test_scores_of_many_queries_are_never_held_at_once():
    """All scores of these queries would take 250 MB in each of several arrays."""
    draw = np.random.default_rng(1)
    queries, items = draw.normal(size=(4000, 8)), draw.normal(size=(8000, 8))
    tracemalloc.start()
    ids, scores, _ = V.block_topk(queries, items, np.arange(8000), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    best = np.argsort(-(queries[::500] @ items.T), axis=1)[:, :5]
    assert (ids[::500] == best).all() and scores.shape == (4000, 5)


def test_neighbours_of_a_batch_leave_in_small_pieces():
    draw = np.random.default_rng(2)
    queries, items = draw.normal(size=(1000, 8)), draw.normal(size=(50, 8))
    batch = pd.DataFrame({"qid": range(1000), "vec": list(queries)})
    pieces = list(V._search_batches([batch, batch[:0]], np.arange(50), items, 5, 8))
    assert max(map(len, pieces)) <= 5 * V.QUERY_ROWS
    found = pd.concat(pieces)
    assert (found["item_id"].to_numpy().reshape(1000, 5) == np.argsort(-(queries @ items.T), axis=1)[:, :5]).all()
    assert (found["qid"].to_numpy() == np.repeat(np.arange(1000), 5)).all()
