"""Streams cut into several batches, stopped and restarted, equal the batch result."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank.plans.sql_text import reference_sql
from reelrank.sources.tables import stream_table
from reelrank.streaming import events as E
from reelrank.streaming import jobs as S

from .helpers import assert_same_rows, duckdb_rows


def _split(src: str, dst_dir: str, parts: int, first: int, last: int) -> None:
    """Write parts first..last-1 of the table (cut in file order) as separate files."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(first, last):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dst_dir, f"part-{i:04d}.parquet"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="reelrank-stream-test-")


def test_files_in_any_order_give_the_same_state(spark, work):
    """Daily files, days apart, delivered backwards: nothing is dropped for being old, replays count once."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pq.read_table(os.path.join(root, "feed_events.parquet"))
    days = table["ingested_at"].to_pandas().dt.floor("D")
    src = os.path.join(work, "src", "feed_events.parquet")
    os.makedirs(src)
    for i, day in enumerate(sorted(days.dropna().unique(), reverse=True)):
        part = table.filter(pa.array(days == day))
        part = part if i % 2 else pa.concat_tables([part, part.slice(0, 20)])
        path = os.path.join(src, f"part-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 60,) * 2)
    stream = stream_table(spark, os.path.join(work, "src"), "feed_events", max_files_per_trigger=4)
    run = S.run_normalize_stream(stream, os.path.join(work, "out"))
    assert_same_rows(run.events, duckdb_rows(reference_sql("normalize_events"), root))
    assert run.events.count() + run.quarantined.count() == spark.read.parquet(src).count()
    assert run.quarantined.where("reason = 'replay'").count() > 0


def test_small_recent_buffer_keeps_newest(spark, work):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    src = os.path.join(work, "src")
    _split(os.path.join(root, "feed_events.parquet"), os.path.join(src, "feed_events.parquet"), 4, 0, 4)
    run = S.run_feature_stream(stream_table(spark, src, "feed_events", max_files_per_trigger=1),
                               os.path.join(work, "out"), os.path.join(work, "ckpt"), n=3)
    sql = reference_sql("stream_recent_items").replace("back <= 1000", "back <= 3")
    assert_same_rows(E.recent_items(run.users), duckdb_rows(sql, root))


def test_event_arrival_lag_against_exact_quantiles(spark):
    from reelrank.plans import streams

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sql = """
    WITH t AS (SELECT *, lower(trim(event_type)) AS kind FROM feed_events),
    ev AS (SELECT kind, (epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 AS lag_s FROM t
      WHERE kind IN ('impression', 'click', 'rating') AND user_id IS NOT NULL AND user_id <> 0
        AND item_id IS NOT NULL AND item_id <> 0 AND NOT (kind = 'rating' AND rating IS NULL)
      QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
    SELECT kind, count(*) AS n, list(lag_s ORDER BY lag_s) AS lags, max(lag_s) AS mx,
      avg(CASE WHEN lag_s > 3600 THEN 1.0 ELSE 0.0 END) AS late FROM ev GROUP BY kind
    """
    want = {r.kind: r for r in duckdb_rows(sql, root).itertuples(index=False)}
    got = {r.event_type: r for r in streams.event_arrival_lag(spark, root).collect()}
    assert set(got) == set(want)
    for kind, g in got.items():
        w = want[kind]
        assert g.n_events == w.n and g.max_lag_s == pytest.approx(w.mx) and g.late_share == pytest.approx(w.late)
        lags = list(w.lags)
        for q, v in ((0.5, g.p50_lag_s), (0.9, g.p90_lag_s), (0.99, g.p99_lag_s)):
            # the sketch returns a value whose rank is within 1/accuracy of the requested one
            lo = lags[max(0, int(q * len(lags)) - 2 - len(lags) // 10000)]
            hi = lags[min(len(lags) - 1, int(q * len(lags)) + 2 + len(lags) // 10000)]
            assert lo <= v <= hi


def test_replays_are_hashed_after_the_shuffle(spark):
    rows = [(i % 50, kind, 1 + i % 3, 7, 4.0, None, None) for i, kind in enumerate(["click", " Rating ", "IMPRESSION", "share", None] * 20)]
    raw = spark.createDataFrame(rows, "event_id long, event_type string, user_id long, item_id long, rating double, event_ts timestamp, ingested_at timestamp")
    events = E.normalize_events(raw).events
    assert "SortAggregate" not in events._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.event_id, r.event_type) for r in events.collect()) == [
        (i, ["click", "rating", "impression"][i % 5]) for i in range(50) if i % 5 < 3]

