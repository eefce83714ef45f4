"""Embedding store and vector search jobs over the embedding pushes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import is_valid_vector, normalize
from ..operators import vectors as V
from ..operators.requests import event_pairs
from ..session import job_dir
from ..sources import store as S
from ..sources.tables import read_table

EXPIRY_AS_OF = datetime(2024, 6, 30, tzinfo=timezone.utc)


def embedding_store(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid vector per (entity, entity_id) over all pushes."""
    return S.latest_vectors(read_table(spark, root, "vector_updates"))


@dataclass
class UpsertRun:
    store: DataFrame
    snapshot: str
    pushes: int
    invalid: int


def run_upsert(spark: SparkSession, root: str, cutoff: datetime = V.INDEX_CUTOFF) -> UpsertRun:
    """Apply the pushes from ``cutoff`` on to the store as of ``cutoff`` and publish a new snapshot."""
    obs = Observation("embedding_pushes")
    updates = read_table(spark, root, "vector_updates")
    counted = updates.observe(
        obs, F.count(F.lit(1)).alias("pushes"),
        F.count_if(~is_valid_vector(F.col("embedding"), S.EMBEDDING_DIM)).alias("invalid"),
    )
    before, after = V.split_at(counted, cutoff)
    current = S.latest_vectors(before)
    merged = S.upsert_store(current, after)
    base = job_dir(spark, "embedding-store")
    path = S.write_snapshot(merged, base)
    m = obs.get
    return UpsertRun(S.read_snapshot(spark, base), path, int(m.get("pushes", 0)), int(m.get("invalid", 0)))


def upsert_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embedding store after merging the later pushes into the earlier snapshot."""
    return run_upsert(spark, root).store.select(*S.STORE_COLUMNS)


def expire_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Store records still alive one hour after their last write, as of 2024-06-30 UTC."""
    return S.expire_store(embedding_store(spark, root), EXPIRY_AS_OF, S.EMBEDDING_TTL_SECONDS).select(
        "entity", "entity_id", "embedding", "updated_at"
    )


def export_features(spark: SparkSession, root: str) -> DataFrame:
    """Key/value export of the store, also written as JSON lines."""
    records = S.export_features(embedding_store(spark, root))
    path = f"{job_dir(spark, 'feature-export')}/records"
    records.write.mode("errorifexists").json(path)
    return spark.read.schema("key string, value string").json(path)


def import_features(spark: SparkSession, root: str) -> DataFrame:
    """Typed embeddings loaded back from the key/value export."""
    return S.import_features(S.export_features(embedding_store(spark, root)))


def build_vector_index(spark: SparkSession, root: str) -> DataFrame:
    """Normalised stored item vectors, written as the flat index table."""
    index = V.build_vector_index(embedding_store(spark, root))
    path = f"{job_dir(spark, 'vector-index')}/flat"
    index.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _user_queries(store: DataFrame) -> DataFrame:
    return V.stored_vectors(store, "user").select(F.col("id").alias("qid"), normalize(F.col("embedding")).alias("vec"))


def knn_exact(spark: SparkSession, root: str) -> DataFrame:
    """The hundred nearest items of every stored user vector over the whole index."""
    return V.knn_exact(embedding_store(spark, root), k=100)


def build_ivf_index(spark: SparkSession, root: str) -> DataFrame:
    """Learned cells over the item index, written partitioned by cell."""
    index = V.build_vector_index(embedding_store(spark, root))
    ivf, _ = V.build_ivf_index(index, nlist=100)
    path = f"{job_dir(spark, 'vector-index')}/ivf"
    # rebalance on cell: few files per cell, while adaptive execution still splits a hot cell
    ivf.hint("rebalance", "cell").write.mode("errorifexists").partitionBy("cell").parquet(path)
    return spark.read.parquet(path).select("item_id", F.col("cell").cast("int"), "centroid")


def knn_ivf(spark: SparkSession, root: str) -> DataFrame:
    """Up to a hundred items per stored user vector from its nearest learned cell only."""
    store = embedding_store(spark, root)
    ivf, centroids = V.build_ivf_index(V.build_vector_index(store), nlist=100)
    out = V.knn_ivf(_user_queries(store), ivf, centroids, k=100)
    return out.select(F.col("qid").alias("user_id"), "rank", "item_id", "score")


def recall_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Each user's shown items ranked by cosine of the stored vectors, best hundred."""
    shown = event_pairs(read_table(spark, root, "feed_events"), "impression")
    return V.recall_candidates(shown, embedding_store(spark, root), k=100)


def update_vector_index(spark: SparkSession, root: str) -> DataFrame:
    """The index as of the cutoff with the later item pushes applied, published as a new version."""
    before, after = V.split_at(read_table(spark, root, "vector_updates"), V.INDEX_CUTOFF)
    updated = V.update_vector_index(V.index_from_updates(before), after.where(F.col("entity") == "item"))
    path = S.write_snapshot(updated, job_dir(spark, "vector-index-versions"))
    return spark.read.parquet(path)


def index_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Size, dimension and kind of the flat index."""
    return V.index_statistics(V.build_vector_index(embedding_store(spark, root)))


def pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Stored-vector similarities of every clicked pair."""
    clicked = event_pairs(read_table(spark, root, "feed_events"), "click")
    return V.pair_similarity(clicked, embedding_store(spark, root))


def ivf_recall(spark: SparkSession, root: str) -> DataFrame:
    """Share of each user's exact hundred nearest items that the one-cell IVF probe also returns."""
    store = embedding_store(spark, root)
    exact = V.knn_exact(store, k=100)
    ivf, centroids = V.build_ivf_index(V.build_vector_index(store), nlist=100)
    approx = V.knn_ivf(_user_queries(store), ivf, centroids, k=100).select(
        F.col("qid").alias("user_id"), "rank", "item_id", "score"
    )
    return V.ivf_recall(exact, approx)
