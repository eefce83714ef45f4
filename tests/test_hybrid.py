"""Reply parsing, candidate merge and the hybrid job on built rows and the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from reelrank.functions.replies import item_id_of, phrases_from_reply, picks_from_reply
from reelrank.operators import hybrid, search
from reelrank.plans import hybrid as jobs
from reelrank.sources.tables import SCHEMAS


def test_phrases_from_reply_cases():
    # replies below are made up for the test
    assert phrases_from_reply('Sure! ["space opera", "robots"] hope it helps') == ["space opera", "robots"]
    assert phrases_from_reply("```json\n[42, null, {\"a\": 1}]\n```") == ["42", "null", '{"a":1}']
    assert phrases_from_reply('["a"] and ["b"]') is None
    assert phrases_from_reply("[]") is None
    assert phrases_from_reply('["cut') is None
    assert phrases_from_reply(None) is None
    assert phrases_from_reply("no json here") is None


def test_picks_from_reply_cases():
    reply = json.dumps({"recommendations": [
        {"movie_id": 3, "reason": "fun"}, {"movie_id": "12", "reason": "x"}, {"movie_id": " -4 "},
        {"movie_id": 2.9}, {"movie_id": "12.5"}, {"movie_id": None}, {"movie_id": "abc"}, {"reason": "none"},
    ]})
    got = picks_from_reply("Here you go: " + reply)
    assert [(p["pick_pos"], p["item_id"], p["reason"]) for p in got] == [
        (0, 3, "fun"), (1, 12, "x"), (2, -4, ""), (3, 2, "")
    ]
    assert picks_from_reply('{"recs": [{"movie_id": 1}]}') == []
    assert picks_from_reply('{"recommendations": []}') == []
    assert item_id_of(True) is None and item_id_of(-2.5) == -2


def test_merge_example(spark):
    content = spark.createDataFrame([(1, 1, 0.9, 1), (1, 2, 0.5, 2)], "request_id long, item_id long, score double, position int")
    collab = spark.createDataFrame([(1, 1, 2, 4.0), (1, 2, 3, 4.5)], "request_id long, rank int, item_id long, mean_rating double")
    rows = hybrid.merge_candidates(content, collab).orderBy("merge_rank").collect()
    assert [(r.item_id, r.source, r.rating) for r in rows] == [(3, "|collab", 4.5), (2, "|content|collab", 4.0), (1, "|content", None)]


def test_hybrid_jobs_on_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    phrases = jobs.expand_queries(spark, root)
    assert phrases.where("phrase is null").count() == 0
    content = jobs.content_candidates(spark, root)
    assert content.groupBy("request_id").agg({"position": "max"}).count() >= 1
    merged = jobs.merge_candidates(spark, root).cache()
    assert merged.groupBy("request_id").count().where("count > 40").count() == 0
    picks = jobs.recommend_hybrid(spark, root).cache()
    valid = jobs.valid_requests(spark.read.parquet(f"{root}/requests.parquet")).select("request_id")
    # every valid request with any merged candidate gets picks
    assert merged.select("request_id").distinct().join(picks, "request_id", "left_anti").count() == 0
    assert picks.join(valid, "request_id", "left_anti").count() == 0
    payload = jobs.candidate_payload(spark, root).collect()
    for row in payload[:50]:
        doc = json.loads(row.payload)
        assert len(doc["candidates"]) == row.n_candidates and set(doc) == {"profile", "query", "candidates"}
    digest = jobs.history_digest(spark, root).collect()
    assert all((r.digest.count("\n") + 1 == r.n_lines) or r.n_lines == 0 for r in digest)


def test_final_picks_prefers_latest_model_reply(spark):
    t0, t1 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)
    req = spark.createDataFrame([(1, 5, " space ", t0), (2, 0, "x", t0)], SCHEMAS["requests"])
    # replies made up for the test: an old reply, a newer one with one usable pick, one for an invalid request
    replies = spark.createDataFrame(
        [(1, "pick", '{"recommendations": [{"movie_id": 9}]}', t0),
         (1, "pick", '{"recommendations": [{"movie_id": "x"}, {"movie_id": 7, "reason": "r"}]}', t1),
         (2, "pick", '{"recommendations": [{"movie_id": 1}]}', t1)],
        SCHEMAS["model_replies"],
    )
    movies = spark.createDataFrame([(7, "Seven (1995)", "Drama")], SCHEMAS["movies"])
    merged = spark.createDataFrame([(1, 1, 100, "|collab", 4.0, None)],
                                   "request_id long, merge_rank int, item_id long, source string, rating double, score double")
    rows = hybrid.final_picks(req, replies, merged, movies).collect()
    assert [(r.request_id, r.rank, r.item_id, r.title, r.source) for r in rows] == [(1, 1, 7, "Seven (1995)", "model")]


def test_latest_null_pick_reply_falls_back_to_merge(spark):
    t0, t1 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)
    req = spark.createDataFrame([(1, 5, "space", t0)], SCHEMAS["requests"])
    # made-up replies: a usable older reply and a newer null one
    replies = spark.createDataFrame(
        [(1, "pick", '{"recommendations": [{"movie_id": 9}]}', t0), (1, "pick", None, t1)], SCHEMAS["model_replies"]
    )
    movies = spark.createDataFrame([(100, "Hundred", "Drama")], SCHEMAS["movies"])
    merged = spark.createDataFrame([(1, 1, 100, "|collab", 4.0, None)],
                                   "request_id long, merge_rank int, item_id long, source string, rating double, score double")
    rows = hybrid.final_picks(req, replies, merged, movies).collect()
    assert [(r.item_id, r.title, r.source) for r in rows] == [(100, "Hundred", "merge")]


def test_odd_replies_do_not_stop_the_job(spark):
    """Made-up replies: half an emoji escape, an endless id, very deep nesting."""
    from reelrank.functions.replies import reply_phrases, reply_picks

    deep = "[" * 100_000 + "]" * 100_000
    rows = [('["caf\\ud83d", {"a": "\\ud83d"}]',), ('{"recommendations": [{"movie_id": "' + "9" * 5000 + '"}, {"movie_id": "-007"}]}',), (deep,),
            ('{"recommendations": [{"movie_id": 5, "reason": ' + deep + "}]}",)]
    got = spark.createDataFrame(rows, "reply string").select(reply_phrases(F.col("reply")).alias("p"), reply_picks(F.col("reply")).alias("k")).collect()
    assert len(got[0].p) == 2 and got[0].p[0].startswith("caf")
    assert [k.item_id for k in got[1].k] == [-7]
    assert got[2].p is None and got[2].k == [] and got[3].k == []


def test_matches_of_common_terms_are_never_rows(spark, monkeypatch):
    """Every text matches every movie here, yet only the best of a block leave its task."""
    monkeypatch.setattr(search, "TEXT_BLOCK", 7)
    monkeypatch.setattr(search, "ITEM_BLOCK", 30)
    movies = spark.createDataFrame([(i, f"robot number{i % 10}", "Drama") for i in range(100)], SCHEMAS["movies"])
    texts = spark.createDataFrame([(f"robot number{i}",) for i in range(10)] + [("nothing alike",), (None,)], "text string")
    hits = search.search_texts(texts, search.tfidf_index(movies), 5)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[text#\d+, item_id", plan)
    assert re.search(r"hashpartitioning\(text#\d+, \d+\), REPARTITION_BY_NUM", plan)  # else few bytes of texts end up in one task
    found = {(r.text, r["rank"]): r.item_id for r in hits.collect()}
    assert found == {(f"robot number{i}", rank): i + 10 * (rank - 1) for i in range(10) for rank in range(1, 6)}
