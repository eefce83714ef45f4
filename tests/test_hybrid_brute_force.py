"""The Spark hybrid jobs against the plain-Python version on the medium and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.feature import StopWordsRemover

from reelrank.operators.profiles import genre_candidates
from reelrank.plans import hybrid as jobs
from reelrank.sources.tables import read_table

from . import brute_hybrid as B


def _r(x):
    return None if x is None else round(x, 6)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    return root, B.Index(root, stops)


def test_expand_queries(spark, case):
    root, _ = case
    got = {}
    for r in jobs.expand_queries(spark, root).collect():
        got.setdefault(r.request_id, ([], r.from_reply))[0].append((r.phrase_pos, r.phrase))
    got = {k: ([p for _, p in sorted(v[0])], v[1]) for k, v in got.items()}
    assert got == B.expand(root)


def test_content_candidates(spark, case):
    root, index = case
    got = {}
    for r in jobs.content_candidates(spark, root).collect():
        got.setdefault(r.request_id, []).append((r.position, r.item_id, _r(r.score)))
    got = {k: [(i, s) for _, i, s in sorted(v)] for k, v in got.items()}
    want = {k: [(i, _r(s)) for i, s in v] for k, v in B.content(root, index).items() if v}
    assert got == want


def test_merge_and_final_picks(spark, case):
    root, index = case
    users, ratings, movies = (read_table(spark, root, t) for t in ("users", "ratings", "movies"))
    valid = B.valid_requests(root)
    targets = spark.createDataFrame([(u,) for u, _ in valid.values()] or [(0,)], "user_id long")
    collab = B.collab_lists(genre_candidates(targets, ratings, movies).toPandas())
    contents = B.content(root, index)
    want_merged = {rid: B.merge(contents.get(rid, []), collab.get(uid, [])) for rid, (uid, _) in valid.items()}
    got = {}
    for r in jobs.merge_candidates(spark, root).collect():
        got.setdefault(r.request_id, []).append((r.merge_rank, r.item_id, r.source, _r(r.rating), _r(r.score)))
    got = {k: [x[1:] for x in sorted(v)] for k, v in got.items()}
    want = {k: [(m["item_id"], m["source"], _r(m["rating"]), _r(m["score"])) for m in v] for k, v in want_merged.items() if v}
    assert got == want

    titles = {int(r.item_id): r.title for r in B.load(root, "movies").itertuples(index=False)}
    picks = B.latest(root, "pick", include_null=True)
    want_final = {}
    for rid in valid:
        chosen = B.parse_picks(picks[rid][0]) if rid in picks and picks[rid][0] is not None else []
        if chosen:
            want_final[rid] = [(i, titles.get(i, ""), "model") for _, i, _ in sorted(chosen)]
        elif want_merged[rid]:
            want_final[rid] = [(m["item_id"], titles.get(m["item_id"], ""), "merge") for m in want_merged[rid][:5]]
    got_final = {}
    for r in jobs.recommend_hybrid(spark, root).collect():
        got_final.setdefault(r.request_id, []).append((r.rank, r.item_id, r.title, r.source))
    got_final = {k: [x[1:] for x in sorted(v)] for k, v in got_final.items()}
    assert got_final == want_final


def test_resolve_picks(spark, case):
    root, _ = case
    movies = {int(r.item_id): (r.title, B.clean(r.genres)) for r in B.load(root, "movies").itertuples(index=False)}
    want = []
    for r in B.load(root, "model_replies").itertuples(index=False):
        if r.stage != "pick" or B.clean(r.reply) is None:
            continue
        for pos, item, reason in B.parse_picks(r.reply):
            title, genres = movies.get(item, ("", ""))
            want.append((int(r.request_id), pos, item, title, genres, reason))
    got = [(r.request_id, r.pick_pos, r.item_id, r.title, r.genres, r.reason) for r in jobs.resolve_picks(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_payload_and_digest_agree_with_their_parts(spark, case):
    import json

    root, _ = case
    valid = B.valid_requests(root)
    ratings = B.load(root, "ratings")
    clean = ratings[ratings.item_id.notna() & ratings.rating.notna()]
    per_user = clean.groupby("user_id").size().to_dict()
    digests = {r.request_id: (r.n_lines, r.digest) for r in jobs.history_digest(spark, root).collect()}
    assert set(digests) == set(valid)
    for rid, (uid, _) in valid.items():
        n, text = digests[rid]
        assert n == min(10, per_user.get(uid, 0))
        assert (text.count("\n") + 1 == n) if n else text
    movies = {int(r.item_id): (r.title, B.clean(r.genres)) for r in B.load(root, "movies").itertuples(index=False)}
    merged = {}
    for r in jobs.merge_candidates(spark, root).collect():
        merged.setdefault(r.request_id, []).append((r.merge_rank, r.item_id, r.source, r.rating))
    payloads = {r.request_id: (r.n_candidates, json.loads(r.payload)) for r in jobs.candidate_payload(spark, root).collect()}
    assert set(payloads) == set(valid)
    for rid, (n, doc) in payloads.items():
        assert doc["profile"] == digests[rid][1] and doc["query"] == valid[rid][1]
        want = [{"movie_id": i, "title": movies.get(i, (None, None))[0], "genres": movies.get(i, (None, None))[1],
                 "source": s, "rating_hint": rt} for _, i, s, rt in sorted(merged.get(rid, []))]
        assert n == len(want) and doc["candidates"] == want
