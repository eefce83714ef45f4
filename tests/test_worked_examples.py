"""Hand-checked values on tiny tables built in the test, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from reelrank.functions.parts import parts_for
from reelrank.operators import experiments, features, profiles, trajectories
from reelrank.sources.tables import SCHEMAS
from reelrank.streaming import events


def _steps(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["agent_steps"])


def test_gae_example(spark):
    rows = [(1, 7, 0, 1.0, 0.5, False), (1, 7, 1, 0.0, 0.4, True), (1, 7, 2, 2.0, 0.3, False),
            (1, 7, 2, 2.0, 0.3, False)]  # an exact repeat counts once
    out = {r.step: r.advantage for r in trajectories.trajectory_advantages(_steps(spark, rows)).collect()}
    assert out[0] == pytest.approx(0.5198, abs=1e-4)
    assert out[1] == pytest.approx(-0.4, abs=1e-9)
    assert out[2] == pytest.approx(1.7, abs=1e-9)


def test_gae_missing_step_and_null_value(spark):
    # step 1 is missing, so step 2 follows step 0 directly; a null value counts as 0
    rows = [(1, 8, 0, 1.0, None, False), (1, 8, 2, 1.0, 1.0, False)]
    out = {r.step: r.advantage for r in trajectories.trajectory_advantages(_steps(spark, rows)).collect()}
    d2 = 1.0 - 1.0
    d0 = 1.0 + 0.99 * 1.0 - 0.0
    assert out[2] == pytest.approx(d2)
    assert out[0] == pytest.approx(d0 + 0.99 * 0.95 * d2)


def test_swarm_advantages_mean_across_trajectories(spark):
    rows = [(5, 1, 0, 1.0, 0.0, False), (5, 2, 0, 3.0, 1.0, True)]
    (row,) = trajectories.swarm_advantages(_steps(spark, rows)).collect()
    assert (row.reward, row.value, row.done) == (2.0, 0.5, True)
    assert row.advantage == pytest.approx(2.0 - 0.5)


def test_shaped_reward_and_critical_steps(spark):
    rounds = spark.createDataFrame(
        [(1, 0, 1.0, 0.5, 2.0, 2, [3, 5]), (1, 1, 1.0, 0.0, 0.0, 1, []), (2, 0, 0.0, 0.0, 0.0, 4, None),
         (3, 0, 0.0, 0.0, 0.0, 1, [None, 2])],
        SCHEMAS["swarm_rounds"],
    )
    shaped = {(r.run_id, r.round_no): r for r in trajectories.shaped_reward(rounds).collect()}
    assert shaped[(1, 0)].total_reward == pytest.approx(3.5)
    assert shaped[(1, 1)].__getitem__("lambda") == pytest.approx(0.9)
    crit = {r.run_id: (r.n_rounds, r.critical_steps) for r in trajectories.critical_steps(rounds).collect()}
    assert crit == {1: (2, 8), 2: (1, 4), 3: (1, 3)}


def _ratings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ratings"])


def _movies(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["movies"])


def test_item_statistics_example(spark):
    movies = _movies(spark, [(1, "A (1999)", "Drama"), (2, "B", None)])
    ratings = _ratings(spark, [(1, 1, 2.5, 10), (2, 1, 3.0, 11), (3, 1, None, 12), (3, 9, 5.0, 13)])
    out = {r.item_id: (r.views, r.avg_rating, round(r.ctr, 6)) for r in features.item_statistics(movies, ratings).collect()}
    assert out == {1: (2, 2.75, 0.102), 2: (0, 0.0, 0.1)}


def test_list_diversity_example(spark):
    movies = _movies(spark, [(1, "A", "a|b"), (2, "B", "b|c"), (3, "C", "")])
    ratings = _ratings(spark, [(1, 1, 5.0, 1), (1, 2, 4.0, 2), (2, 3, 4.0, 1)])
    out = {r.user_id: (r.n_items, r.diversity) for r in profiles.list_diversity(ratings, movies).collect()}
    assert out == {1: (2, 0.75), 2: (1, 1.0)}


def test_reward_and_gate(spark):
    goals = spark.createDataFrame(
        [(1, "ctr", True, 0.01, {"err": 0.1}, 10.0, 100.0), (2, "lat", False, 5.0, {}, None, 0.0)],
        SCHEMAS["goals"],
    )
    t = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame(
        [
            (1, 1, 1, 0.5, {"ctr": 0.05}, {"err": 0.1, "latency_ms": 50.0}, {"budget": 1.0}, {"r": 0.2}, t),
            (2, 1, 2, 0.05, {"ctr": 0.05}, {"err": 0.3, "latency_ms": 90.0}, {"budget": 11.0}, {}, t),
            (3, 2, 1, 0.5, {}, None, {}, {}, t),
            (4, 9, 1, 0.5, {}, None, {}, {}, t),  # unknown goal
        ],
        SCHEMAS["experiment_runs"],
    )
    scored = experiments.experiment_reward(runs, goals)
    out = {r.run_id: r for r in scored.scored.collect()}
    assert out[1].total_reward == pytest.approx(0.04 - 0.2 * 1.0 - 0.5 * 0.2)
    assert out[1].violations == []
    assert out[2].violations == ["guardrail:err", "budget"]
    assert out[2].total_reward == pytest.approx(0.04 - 0.2 - 0.2 * 11.0)
    assert out[3].primary_value == 0.0 and out[3].total_reward == pytest.approx(5.0)
    assert [r.run_id for r in scored.quarantined.collect()] == [4]
    gate = {r.run_id: (r.stage, r.rollout_ratio) for r in experiments.rollout_gate(runs, goals).scored.collect()}
    assert gate == {1: ("canary", 0.1), 2: ("reject", 0.0), 3: ("canary", 0.1)}
    plan = {r.run_id: (r.action, r.best_prior_run_id) for r in experiments.plan_next_action(runs, goals).collect()}
    assert plan[1] == ("bootstrap", None) and plan[2] == ("expand", 1)


@pytest.mark.parametrize("length", [1, 300, 10**9])
def test_best_before_matches_plain_scan(spark, length):
    import random

    from pyspark.sql import functions as F

    from reelrank.functions.scans import best_before

    rnd = random.Random(7)
    # one hot group with most rows, a few small ones, tied scores
    rows = [(0 if i % 5 else rnd.randint(1, 4), i, float(rnd.randint(0, 20))) for i in range(24_000)]
    df = spark.createDataFrame(rows, "g long, pos long, score double").repartition(7)
    key = F.struct(F.col("score"), (-F.col("pos")).alias("p"))
    out = best_before(df, "g", [F.floor(F.col("pos") / length)], ["pos"], key, F.col("pos"), "best")
    got = {(r.g, r.pos): r.best for r in out.collect()}
    want = {}
    best = {}
    for g, pos, score in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(g, pos)] = best.get(g, (None, None))[1]
        cand = ((score, -pos), pos)
        if g not in best or cand[0] > best[g][0]:
            best[g] = cand
    assert got == want


def test_genre_candidates_group_no_user_item_pairs(spark):
    """Pairs are many times the users, so a task that groups them needs memory that grows with the table."""
    movies = spark.createDataFrame([(1, "A", "Drama|War"), (2, "B", "War|Drama"), (3, "C", "Drama"), (4, "D", "War")], SCHEMAS["movies"])
    ratings = spark.createDataFrame([(1, 1, 5.0, 1), (2, 2, 4.0, 2), (2, 3, 3.0, 3), (2, 4, 3.0, 4)], SCHEMAS["ratings"])
    got = profiles.genre_candidates(ratings, ratings, movies)
    assert not re.search(r"keys=\[user_id#\d+L?, item_id", got._jdf.queryExecution().executedPlan().toString())
    assert sorted((r.user_id, r["rank"], r.item_id) for r in got.collect()) == [(1, 1, 2), (1, 2, 3), (1, 3, 4), (2, 1, 1)]


@pytest.mark.parametrize("light", [0, 3, 1000])
def test_genre_candidates_exclude_seen_matches_full_scan(spark, light):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ratings = spark.read.parquet(f"{root}/ratings.parquet")
    movies = spark.read.parquet(f"{root}/movies.parquet")
    users = spark.read.parquet(f"{root}/users.parquet")
    got = {(r.user_id, r.rank, r.item_id) for r in profiles.genre_candidates(
        users, ratings, movies, k=30, exclude_seen=True, light_history=light).collect()}
    # brute force: every rated catalog item in the user's top genres minus everything the user rated
    from pyspark.sql import functions as F

    from reelrank.functions.columns import split_genres

    tg = profiles.top_genres(ratings, movies).join(users, "user_id", "left_semi").select("user_id", "genre")
    clean = ratings.where("item_id is not null and rating is not null")
    means = clean.groupBy("item_id").agg(F.avg("rating").alias("m"))
    items = movies.join(means, "item_id").select("item_id", "m", F.explode(split_genres(F.col("genres"))).alias("genre"))
    cands = tg.join(items, "genre").select("user_id", "item_id", "m").distinct()
    cands = cands.join(clean.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    want = set()
    per_user = {}
    for r in cands.collect():
        per_user.setdefault(r.user_id, []).append((-round(r.m, 9), r.item_id))
    for u, lst in per_user.items():
        for rank, (_, item) in enumerate(sorted(lst)[:30], start=1):
            want.add((u, rank, item))
    warm_users = {u for u, _, _ in want}
    assert {x for x in got if x[0] in warm_users} == want


def test_swarm_advantages_with_sums(spark):
    rows = [(5, 1, 0, 1.0, 0.0, False), (5, 2, 0, 3.0, 1.0, True)]
    (row,) = trajectories.swarm_advantages(_steps(spark, rows), reward_agg="sum", value_agg="sum").collect()
    assert (row.reward, row.value) == (4.0, 1.0) and row.advantage == pytest.approx(3.0)


@pytest.mark.parametrize("gamma, lam", [(0.99, 0.95), (1.0, 1.0), (0.9, 0.0)])
def test_long_trajectories_are_solved_in_stretches(spark, monkeypatch, gamma, lam):
    monkeypatch.setattr(trajectories, "STRETCH_STEPS", 4)
    draw = random.Random(3)
    rows = [(1, t, s, draw.random(), draw.random(), draw.random() < 0.1) for t in range(3) for s in range(60) if draw.random() < 0.8]
    want = {}
    for t in range(3):
        advantage = value = 0.0
        for _, _, s, r, v, done in reversed([x for x in rows if x[1] == t]):
            advantage = r - v + (0.0 if done else gamma * value + gamma * lam * advantage)
            want[t, s], value = advantage, v
    found = trajectories.trajectory_advantages(_steps(spark, rows), gamma, lam)
    assert "Pandas" not in found._jdf.queryExecution().toString()
    assert {(r.traj_id, r.step): r.advantage for r in found.collect()} == pytest.approx(want)


def test_visits_join_late_events_and_cross_midnight(spark):
    at = lambda h, m, s=0: dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h, minutes=m, seconds=s)
    rows = [(1, at(23, 20), "click"), (1, at(23, 50), "impression"), (1, at(24, 20), "rating"), (1, at(24, 50, 1), "click"), (2, at(1, 0), "click"), (2, at(1, 0), "click")]
    sessions = events.user_sessions(spark.createDataFrame(rows, "user_id long, event_ts timestamp, event_type string"))
    found = sorted((r.user_id, (r.session_end - r.session_start).total_seconds(), r.n_events, r.n_clicks) for r in sessions.collect())
    assert found == [(1, 0.0, 1, 1), (1, 3600.0, 3, 1), (2, 0.0, 2, 2)]
    assert {r.user_id: r.avg_session_length for r in events.session_lengths(sessions).collect()} == {1: 1800.0, 2: 0.0}


def _dealt_by(df, keys, parts):
    """Whether the plan deals rows by ``keys`` into exactly ``parts`` parts that are never joined."""
    named = ", ".join(rf"{key}#\d+L?" for key in keys)
    return re.search(rf"hashpartitioning\({named}, {parts}\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())


def test_parts_follow_the_rows(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts_for(spark.range(100)) == 1
    assert parts_for(spark.range(100 * usual), rows=10) == 10 * usual + 1
    assert parts_for(spark.range(50_000 * usual)) == usual


def test_large_tables_get_more_parts(spark, monkeypatch):
    """Memory of one task would follow the size of the table otherwise."""
    for module in (profiles, events):
        monkeypatch.setattr(module, "parts_for", lambda table: 13)
    users, ratings, movies, raw = (spark.createDataFrame([], SCHEMAS[name]) for name in ("users", "ratings", "movies", "feed_events"))
    assert _dealt_by(profiles.genre_candidates(users, ratings.where("ts > rand()"), movies), ["user_id"], 13)
    assert _dealt_by(events.normalize_events(raw.where("item_id > rand()")).events, ["event_id"], 13)
    assert _dealt_by(profiles.compare_recommenders(users, ratings.where("ts > rand()"), movies), ["user_id", "item_id"], 13)
    assert _dealt_by(events.user_sessions(raw.where("item_id > rand()"), parts=13), ["user_id", "day"], 13)


def test_genre_candidates_rank_only_ratings_of_users_to_serve_once(spark):
    """Sorting every user's ratings is most of the work, however few users are served."""
    movies = spark.createDataFrame([(i, f"M{i}", "Drama") for i in range(1, 9)], SCHEMAS["movies"])
    rows = [(1, i, 5.0 if i % 2 else 3.0, i) for i in range(1, 7)] + [(1, 1, 5.0, 9), (2, 8, 4.0, 1), (3, 7, 1.0, 1)]
    users, ratings = spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame(rows, SCHEMAS["ratings"])
    got = profiles.genre_candidates(users, ratings, movies, history_n=5)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Window \[row_number\(\) windowspecdefinition\(user_id#\d+L?, rating#", plan)) == 1
    # rows 1, 1, 3, 5 and 2 are the history; 4 and 6 were rated the same as 2 but come later
    assert [(r["rank"], r.item_id) for r in got.orderBy("rank").collect()] == [(1, 8), (2, 4), (3, 6), (4, 7)]
