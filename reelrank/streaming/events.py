"""Event normalisation and the online feature handlers.

The same normalisation serves a static table and a stream.  Totals are streaming
aggregations in Spark's own state (counts add, the latest time wins, recent
impressions are ordered by event time and the newest n stay), so the final
state does not depend on how the log was cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.columns import trim_ws
from ..functions.parts import parts_for

EVENT_TYPES = ("impression", "click", "rating")
RECENT_N = 1000
NO_VIEW_CTR = 0.05
EVENT_COLUMNS = ["event_id", "event_type", "user_id", "item_id", "rating", "event_ts"]


@dataclass
class Normalized:
    events: DataFrame
    quarantined: DataFrame


def _reason() -> tuple[Column, Column]:
    kind = F.col("event_type")
    kind = F.when(kind.isin(*EVENT_TYPES), kind).otherwise(F.lower(trim_ws(kind)))  # most types need no trimming
    reason = (
        F.when(kind.isNull() | ~kind.isin(*EVENT_TYPES), F.lit("unknown_type"))
        .when(F.col("user_id").isNull() | (F.col("user_id") == 0), F.lit("missing_user"))
        .when(F.col("item_id").isNull() | (F.col("item_id") == 0), F.lit("missing_item"))
        .when((kind == "rating") & F.col("rating").isNull(), F.lit("missing_rating"))
    )
    return kind, reason


def tag_events(raw: DataFrame) -> Normalized:
    """Clean impression, click and rating events, replays included, and the rows set aside.

    Works on streams too; ``ingested_at`` stays with the events, so a sink can tell replays apart.
    """
    kind, reason = _reason()
    tagged = raw.withColumn("_kind", kind).withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).select(
        "event_id", F.col("_kind").alias("event_type"), "user_id", "item_id",
        F.when(F.col("_kind") == "rating", F.col("rating")).alias("rating"), "event_ts", "ingested_at",
    )
    quarantined = tagged.where(F.col("_reason").isNotNull()).select(*raw.columns, F.col("_reason").alias("reason"))
    return Normalized(clean, quarantined)


def normalize_events(raw: DataFrame) -> Normalized:
    """Clean events of a static table, one per event_id, and the rows set aside.

    Replays are few, so events are dealt by their id first and not searched for replays where they are read.
    The type is a number meanwhile: rows of fixed size are hashed, not sorted.
    """
    tagged = tag_events(raw)
    types = F.array(*map(F.lit, EVENT_TYPES))
    numbered = tagged.events.select(*EVENT_COLUMNS).withColumn("event_type", F.array_position(types, F.col("event_type")).cast("int"))
    once = numbered.repartition(parts_for(raw), "event_id").dropDuplicates(["event_id"])
    return Normalized(once.withColumn("event_type", F.element_at(types, F.col("event_type"))), tagged.quarantined)


USER_COLUMNS = ("user_id long, total_impressions long, total_clicks long, total_ratings long, "
                "last_event_ts timestamp, recent_items array<bigint>")
_USER_STATE = ("impressions long, clicks long, ratings long, last_event long, "
               "times array<bigint>, event_ids array<bigint>, items array<bigint>")


def user_totals(events: DataFrame, n: int = RECENT_N) -> DataFrame:
    """Running totals and the newest ``n`` impressions of every user in a stream of events, kept in Spark's keyed state.

    A late event lands at its event-time place.  A user's events arrive in pieces, so a burst is never held whole.
    """

    def update(key: tuple[int], pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *totals, last, times, event_ids, items = state.get if state.exists else (0, 0, 0, None, [], [], [])
        kept = np.array([times, event_ids, items], np.int64)
        for piece in pieces:
            totals = [total + int((piece["event_type"] == kind).sum()) for total, kind in zip(totals, EVENT_TYPES)]
            newest = int(piece["ts"].max())
            last = newest if last is None else max(last, newest)
            shown = piece[piece["event_type"] == "impression"]
            kept = np.concatenate([kept, shown[["ts", "event_id", "item_id"]].to_numpy(np.int64).T], axis=1)
            kept = kept[:, np.lexsort(kept[1::-1])[-n:]]
        state.update((*totals, last, *kept.tolist()))
        yield pd.DataFrame({"user_id": [key[0]], "total_impressions": totals[0], "total_clicks": totals[1], "total_ratings": totals[2],
                            "last_event_ts": pd.to_datetime([last], unit="us"), "recent_items": [kept[2].tolist()]})

    rows = events.select("user_id", "event_id", "event_type", "item_id", F.unix_micros("event_ts").alias("ts"))
    return rows.groupBy("user_id").applyInPandasWithState(update, USER_COLUMNS, _USER_STATE, "update", GroupStateTimeout.NoTimeout)


def item_totals(events: DataFrame, n: int = RECENT_N) -> DataFrame:
    """Running impressions and clicks per item (ratings do not count)."""
    return events.where(F.col("event_type").isin("impression", "click")).groupBy("item_id").agg(
        F.count_if(F.col("event_type") == "impression").alias("views"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
    )


def rating_totals(events: DataFrame, n: int = RECENT_N) -> DataFrame:
    """Running number of rating events and the latest one's time per user."""
    return events.where("event_type = 'rating'").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_ratings"), F.max("event_ts").alias("last_rating_ts"))


def user_features(users: DataFrame) -> DataFrame:
    """The published user feature rows."""
    return users.select("user_id", "total_impressions", "total_clicks", "total_ratings", "recent_items", "last_event_ts")


def recent_items(users: DataFrame) -> DataFrame:
    return users.where(F.col("total_impressions") > 0).select("user_id", "recent_items", F.col("total_impressions").alias("n_impressions"))


def item_ctr(items: DataFrame) -> DataFrame:
    ctr = F.when(F.col("views") > 0, F.col("clicks") / F.col("views")).otherwise(F.lit(NO_VIEW_CTR))
    return items.select("item_id", "views", "clicks", ctr.cast("double").alias("ctr"))


LATE_AFTER_SECONDS = 3600


def arrival_lag(raw: DataFrame, late_after_s: int = LATE_AFTER_SECONDS, accuracy: int = 10000) -> DataFrame:
    """Per clean event type: how long events took from event time to ingestion.

    Percentiles of ingested_at - event_ts in seconds from a mergeable quantile
    sketch (rank error about 1/``accuracy``, bounded memory however many events a
    type has), the share that arrived more than ``late_after_s`` late and the
    largest lag; replays count once.
    """
    kind, reason = _reason()
    rows = raw.withColumn("_kind", kind).withColumn("_reason", reason).where(F.col("_reason").isNull())
    rows = rows.dropDuplicates(["event_id"]).select(
        F.col("_kind").alias("event_type"),
        ((F.unix_micros("ingested_at") - F.unix_micros("event_ts")) / 1e6).alias("lag_s"),
    )
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.percentile_approx("lag_s", 0.5, accuracy).alias("p50_lag_s"),
        F.percentile_approx("lag_s", 0.9, accuracy).alias("p90_lag_s"),
        F.percentile_approx("lag_s", 0.99, accuracy).alias("p99_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg((F.col("lag_s") > late_after_s).cast("double")).alias("late_share"),
    )


def daily_engagement(raw: DataFrame) -> DataFrame:
    """Per UTC day of event time: clean impressions, clicks and ratings, active users and click-through rate.

    Replays count once; late events count on the day they happened.  The click-through
    rate is clicks / impressions of the day, null for a day without impressions.
    """
    ev = normalize_events(raw).events
    day = F.window("event_ts", "1 day")
    agg = ev.groupBy(day.alias("w")).agg(
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "rating").alias("ratings"),
        F.countDistinct("user_id").alias("active_users"),
    )
    return agg.select(
        F.to_date(F.col("w.start")).alias("day"), "impressions", "clicks", "ratings", "active_users",
        F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).alias("ctr"),
    )


SESSION_GAP_SECONDS = 1800


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, parts: int | None = None) -> DataFrame:
    """Each user's clean events grouped into visits: a longer pause than ``gap_seconds`` starts a new one.

    Events are first joined into pieces within a day, then pieces into visits, so a very active user's
    events are spread over many tasks and only their few pieces meet.  Both are dealt into ``parts`` parts,
    by default the session's shuffle partitions.
    """
    parts = parts or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pause = F.make_dt_interval(secs=F.lit(gap_seconds))
    by_time = Window.partitionBy("user_id", "day").orderBy("event_ts")
    rows = events.select("user_id", "event_ts", (F.col("event_type") == "click").cast("long").alias("clicks"), F.to_date("event_ts").alias("day")).repartition(parts, "user_id", "day")
    begins = F.coalesce(F.col("event_ts") > F.lag("event_ts").over(by_time) + pause, F.lit(True)).cast("int")
    pieces = rows.withColumn("begins", begins).withColumn("piece", F.sum("begins").over(by_time)).groupBy("user_id", "day", "piece").agg(
        F.min("event_ts").alias("start"), F.max("event_ts").alias("end"), F.count(F.lit(1)).alias("n"), F.sum("clicks").alias("clicks"))
    pieces = pieces.repartition(parts, "user_id")
    by_start = Window.partitionBy("user_id").orderBy("start")
    begins = F.coalesce(F.col("start") > F.lag("end").over(by_start) + pause, F.lit(True)).cast("int")
    return pieces.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(by_start)).groupBy("user_id", "visit").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("n_events"), F.sum("clicks").alias("n_clicks")).drop("visit")


def session_lengths(sessions: DataFrame) -> DataFrame:
    """(user_id, avg_session_length): mean seconds from a visit's first event to its last, visits of one event included."""
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return sessions.groupBy("user_id").agg(F.avg(seconds).alias("avg_session_length"))
