"""Batch lookups and section upserts on built rows."""

from __future__ import annotations

import datetime as dt

from reelrank.operators.lookups import lookup_features, upsert_columns


def test_lookup_inner_and_left(spark):
    keys = spark.createDataFrame([(1,), (2,), (None,)], "user_id long")
    feats = spark.createDataFrame([(1, 10, "a")], "user_id long, total_views long, seg string")
    assert [(r.user_id, r.total_views) for r in lookup_features(keys, feats, "user_id").collect()] == [(1, 10)]
    left = {r.user_id: (r.total_views, r.seg) for r in lookup_features(
        keys, feats, "user_id", "left", {"total_views": 0, "seg": ""}).collect()}
    assert left == {1: (10, "a"), 2: (0, ""), None: (0, "")}


def test_upsert_replaces_one_section(spark):
    t0, t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    current = spark.createDataFrame(
        [(1, "F", 5, 0.1, t0), (2, "M", 7, 0.2, t0)], "user_id long, gender string, total_views long, ctr double, updated_at timestamp"
    )
    updates = spark.createDataFrame(
        [(1, 6, 0.3, t1), (1, 9, 0.4, t2), (3, 1, 0.5, t1)], "user_id long, total_views long, ctr double, updated_at timestamp"
    )
    out = {r.user_id: (r.gender, r.total_views, r.ctr, r.updated_at) for r in
           upsert_columns(current, updates, "user_id", ["total_views", "ctr"]).collect()}
    assert out == {1: ("F", 9, 0.4, t2), 2: ("M", 7, 0.2, t0), 3: (None, 1, 0.5, t1)}
