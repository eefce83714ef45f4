"""The hybrid recommender as table operators.

Per valid request: parse the language model's query expansions into phrases,
search each phrase in the tf-idf index (content candidates), take the user's
genre candidates (collab candidates), merge the two lists, and either take the
model's picks or the head of the merged list.  The model call itself happens
outside Spark; its replies arrive as rows of ``model_replies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round9
from ..functions.replies import reply_phrases, reply_picks
from ..functions.topk import top_k
from .profiles import genre_candidates, user_history
from .requests import valid_requests
from .search import TfidfIndex, search_texts

FALLBACK_PHRASE = "popular movies"
CONTENT_K = 15
MERGE_K = 40
FINAL_K = 5
NO_HISTORY_DIGEST = "This user has no rating history yet."


def latest_reply(replies: DataFrame, stage: str, include_null: bool = False) -> DataFrame:
    """Per request, the reply of ``stage`` with the latest replied_at (ties: smallest text).

    Null replies are skipped unless ``include_null``; then a null reply can be
    the latest one, and at equal times a text sorts before a null.
    """
    r = replies.where(F.col("stage") == stage)
    if not include_null:
        r = r.where(F.col("reply").isNotNull())
    key = F.struct(
        (-F.unix_micros("replied_at")).alias("t"), F.col("reply").isNull().alias("n"), F.col("reply").alias("r")
    )
    return r.groupBy("request_id").agg(
        F.min_by(F.struct("reply", "replied_at"), key).alias("_l")
    ).select("request_id", "_l.reply", "_l.replied_at")


def expand_queries(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Search phrases per valid request, from the latest expansion reply or the query itself."""
    v = valid_requests(requests)
    latest = latest_reply(replies, "expand").select("request_id", reply_phrases(F.col("reply")).alias("_p"))
    j = v.join(latest, "request_id", "left")
    fallback = F.array(F.when(F.col("query") == "", F.lit(FALLBACK_PHRASE)).otherwise(F.col("query")))
    from_reply = F.col("_p").isNotNull()
    phrases = F.when(from_reply, F.col("_p")).otherwise(fallback)
    return j.select("request_id", from_reply.alias("from_reply"), F.posexplode(phrases).alias("phrase_pos", "phrase")).select(
        "request_id", F.col("phrase_pos").cast("int"), "phrase", "from_reply"
    )


def content_candidates(phrases: DataFrame, index: TfidfIndex, k: int = CONTENT_K) -> DataFrame:
    """Union of the top-``k`` hits of every phrase by item.

    Each distinct phrase text is searched once.  An item keeps the score of the
    last phrase that found it and the position of its first appearance.
    """
    hits = search_texts(phrases.select(F.col("phrase").alias("text")), index, k)
    j = phrases.join(hits, phrases["phrase"] == hits["text"]).select("request_id", "phrase_pos", "rank", "item_id", "score")
    per_item = j.groupBy("request_id", "item_id").agg(
        F.max_by("score", "phrase_pos").alias("score"), F.min(F.struct("phrase_pos", "rank")).alias("_first")
    )
    w = Window.partitionBy("request_id").orderBy("_first")
    return per_item.select("request_id", "item_id", "score", F.row_number().over(w).cast("int").alias("position"))


def collab_candidates(requests: DataFrame, users: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = 30) -> DataFrame:
    """Genre candidates of each valid request's user, computed once per distinct user."""
    v = valid_requests(requests)
    per_user = genre_candidates(v.select("user_id"), ratings, movies, k=k).select("user_id", "rank", "item_id", "mean_rating")
    return v.select("request_id", "user_id").join(per_user, "user_id").select("request_id", "rank", "item_id", "mean_rating")


def merge_candidates(content: DataFrame, collab: DataFrame, k: int = MERGE_K) -> DataFrame:
    """Merge content (request_id, item_id, score, position) and collab (request_id, rank, item_id, mean_rating).

    Rated rows come first by rating, then the rest; ties keep insertion order,
    which lists content items before collab-only items.
    """
    c = content.select("request_id", "item_id", "score", "position", F.lit(True).alias("_c"))
    g = collab.select("request_id", "item_id", F.col("mean_rating").alias("rating"), F.col("rank").alias("_grank"), F.lit(True).alias("_g"))
    m = c.join(g, ["request_id", "item_id"], "full_outer")
    source = F.concat(
        F.when(F.col("_c"), F.lit("|content")).otherwise(F.lit("")), F.when(F.col("_g"), F.lit("|collab")).otherwise(F.lit(""))
    )
    insertion = F.when(F.col("_c"), F.struct(F.lit(0).alias("side"), F.col("position").alias("p"))).otherwise(
        F.struct(F.lit(1).alias("side"), F.col("_grank").alias("p"))
    )
    m = m.select("request_id", "item_id", source.alias("source"), "rating", "score", insertion.alias("_ins"))
    order = [F.col("rating").isNull().asc(), round9(F.col("rating")).desc(), F.col("_ins").asc()]
    ranked = top_k(m, ["request_id"], order, k, "merge_rank")
    return ranked.select("request_id", F.col("merge_rank").cast("int"), "item_id", "source", "rating", "score")


def resolve_picks(replies: DataFrame, movies: DataFrame) -> DataFrame:
    """Every pick reply's recommended items with reasons and catalog title and genre text."""
    p = replies.where(F.col("stage") == "pick").select(
        "request_id", "replied_at", F.explode(reply_picks(F.col("reply"))).alias("_p")
    )
    p = p.select("request_id", "replied_at", F.col("_p.pick_pos").alias("pick_pos"), F.col("_p.item_id").alias("item_id"),
                 F.col("_p.reason").alias("reason"))
    cat = movies.select("item_id", "title", "genres", F.lit(True).alias("_known"))
    j = p.join(cat, "item_id", "left")
    return j.select(
        "request_id", "replied_at", "pick_pos", "item_id",
        F.when(F.col("_known"), F.col("title")).otherwise(F.lit("")).alias("title"),
        F.when(F.col("_known"), F.col("genres")).otherwise(F.lit("")).alias("genres"),
        "reason",
    )


def _history_line(title: Column, genres: Column, rating: Column) -> Column:
    # a line break inside a title would add a line to the digest
    shown = F.regexp_replace(F.coalesce(title, F.lit("unknown")), r"[\r\n]+", " ")
    g = F.array_join(F.coalesce(genres, F.array().cast("array<string>")), ", ")
    return F.concat(shown, F.lit(" ["), g, F.lit("] rated "), F.format_number(rating, 1))


def history_digest(requests: DataFrame, ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """One text line per top-rated history item of each valid request's user."""
    v = valid_requests(requests)
    users = v.select("user_id").distinct()
    h = user_history(ratings.join(users, "user_id", "left_semi"), movies, n)
    lines = h.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("history_rank", _history_line(F.col("title"), F.col("genres"), F.col("rating")).alias("line")))).alias("_l")
    )
    j = v.join(lines, "user_id", "left")
    n_lines = F.coalesce(F.size("_l"), F.lit(0)).cast("int")
    digest = F.when(F.col("_l").isNull(), F.lit(NO_HISTORY_DIGEST)).otherwise(
        F.array_join(F.transform("_l", lambda x: x["line"]), "\n")
    )
    return j.select("request_id", n_lines.alias("n_lines"), digest.alias("digest"))


def candidate_payload(requests: DataFrame, digests: DataFrame, merged: DataFrame, movies: DataFrame) -> DataFrame:
    """One JSON document per valid request: profile digest, query and ordered merged candidates."""
    v = valid_requests(requests)
    cat = movies.select("item_id", "title", "genres")
    cands = merged.join(cat, "item_id", "left").groupBy("request_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "merge_rank",
                    F.struct(
                        F.col("item_id").alias("movie_id"), "title", "genres", "source", F.col("rating").alias("rating_hint")
                    ).alias("c"),
                )
            )
        ).alias("_c")
    )
    j = v.join(digests, "request_id", "left").join(cands, "request_id", "left")
    items = F.coalesce(F.transform("_c", lambda x: x["c"]), F.array().cast(
        "array<struct<movie_id:bigint,title:string,genres:string,source:string,rating_hint:double>>"))
    doc = F.to_json(F.struct(F.col("digest").alias("profile"), F.col("query").alias("query"), items.alias("candidates")),
                    {"ignoreNullFields": "false"})
    return j.select("request_id", F.size(items).cast("int").alias("n_candidates"), doc.alias("payload"))


def final_picks(requests: DataFrame, replies: DataFrame, merged: DataFrame, movies: DataFrame, k: int = FINAL_K) -> DataFrame:
    """Per valid request: the latest pick reply's resolved items, else the first ``k`` merged rows."""
    v = valid_requests(requests).select("request_id")
    # the latest pick reply decides, even when it is null or unparsable (then the merged list is used)
    chosen = latest_reply(replies.join(v, "request_id", "left_semi"), "pick", include_null=True).withColumn(
        "stage", F.lit("pick")
    )
    picks = resolve_picks(chosen, movies)
    model = picks.select("request_id", F.col("pick_pos").alias("_o"), "item_id", "title", F.lit("model").alias("source"))
    has_model = model.select("request_id").distinct()
    head = merged.where(F.col("merge_rank") <= k).join(has_model, "request_id", "left_anti").join(v, "request_id", "left_semi")
    cat = movies.select("item_id", F.col("title").alias("_t"))
    head = head.join(cat, "item_id", "left").select(
        "request_id", F.col("merge_rank").alias("_o"), "item_id", F.coalesce(F.col("_t"), F.lit("")).alias("title"),
        F.lit("merge").alias("source"),
    )
    both = model.unionByName(head)
    w = Window.partitionBy("request_id").orderBy("_o")
    return both.select("request_id", F.row_number().over(w).cast("int").alias("rank"), "item_id", "title", "source")
