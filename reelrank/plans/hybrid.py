"""Hybrid recommender jobs: text search, reply parsing, candidate merge and picks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hybrid as H
from ..operators.requests import validate_requests
from ..operators.search import TfidfIndex, tfidf_index as _tfidf_index, tfidf_search as _tfidf_search
from ..operators.requests import valid_requests
from ..session import job_dir
from ..sources.tables import read_table


def _index(spark: SparkSession, root: str) -> TfidfIndex:
    return _tfidf_index(read_table(spark, root, "movies"))


def tfidf_index(spark: SparkSession, root: str) -> DataFrame:
    """Tf-idf postings of the catalog over a 5,000-term unigram and bigram vocabulary."""
    return _index(spark, root).postings.select("item_id", "term", "weight", "idf")


def tfidf_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best text matches for every valid request."""
    return _tfidf_search(valid_requests(read_table(spark, root, "requests")), _index(spark, root), k=20)


def expand_queries(spark: SparkSession, root: str) -> DataFrame:
    """Search phrases per valid request."""
    return H.expand_queries(read_table(spark, root, "requests"), read_table(spark, root, "model_replies"))


def _content(spark: SparkSession, root: str) -> DataFrame:
    phrases = H.expand_queries(read_table(spark, root, "requests"), read_table(spark, root, "model_replies"))
    return H.content_candidates(phrases, _index(spark, root), k=H.CONTENT_K)


def content_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Union of the phrase searches of every valid request."""
    return _content(spark, root)


def _merged(spark: SparkSession, root: str) -> DataFrame:
    collab = H.collab_candidates(
        read_table(spark, root, "requests"), read_table(spark, root, "users"), read_table(spark, root, "ratings"),
        read_table(spark, root, "movies"),
    )
    return H.merge_candidates(_content(spark, root), collab, k=H.MERGE_K)


def merge_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The forty best merged content and genre candidates per valid request."""
    return _merged(spark, root)


def resolve_picks(spark: SparkSession, root: str) -> DataFrame:
    """Items and reasons of every pick reply."""
    return H.resolve_picks(read_table(spark, root, "model_replies"), read_table(spark, root, "movies"))


def history_digest(spark: SparkSession, root: str) -> DataFrame:
    """Text digest of each requesting user's top-rated history."""
    return H.history_digest(read_table(spark, root, "requests"), read_table(spark, root, "ratings"), read_table(spark, root, "movies"))


def candidate_payload(spark: SparkSession, root: str) -> DataFrame:
    """JSON picking-prompt payload per valid request."""
    requests = read_table(spark, root, "requests")
    digests = H.history_digest(requests, read_table(spark, root, "ratings"), read_table(spark, root, "movies"))
    return H.candidate_payload(requests, digests, _merged(spark, root), read_table(spark, root, "movies"))


@dataclass
class HybridRun:
    picks: DataFrame
    rejected: DataFrame


def run_hybrid(spark: SparkSession, root: str) -> HybridRun:
    """The whole hybrid job: its picks and the invalid requests with their reason."""
    requests = read_table(spark, root, "requests")
    picks = H.final_picks(requests, read_table(spark, root, "model_replies"), _merged(spark, root), read_table(spark, root, "movies"))
    rejected = validate_requests(requests).where(F.col("error").isNotNull())
    return HybridRun(picks, rejected)


def recommend_hybrid(spark: SparkSession, root: str) -> DataFrame:
    """Final picks per valid request: the model's picks or the head of the merged list.

    Writes the picks (one row per pick) and the rejected
    requests with their reason, and returns the written picks.
    """
    run = run_hybrid(spark, root)
    base = job_dir(spark, "hybrid")
    run.rejected.write.mode("errorifexists").parquet(f"{base}/rejected_requests")
    run.picks.write.mode("errorifexists").parquet(f"{base}/picks")
    return spark.read.parquet(f"{base}/picks")
