"""From raw documents to packed training sequences, one written table per stage.

``run(spark, folder)`` reads ``documents`` from the folder and applies the stages in order: toxic documents
go, one document of every near-duplicate group stays, sources are mixed to their target weights, and the
mix is packed into sequences.  Every stage works on what its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import jobs, mixing, packing, simhash, toxicity
from reelrank.llm.tables import word_count, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity is below the limit."""
    lexicon = jobs.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = "score" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return toxicity.score_documents(docs, lexicon, to=score).where(F.col(score) < jobs.TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their source's target weight, in the order of the mix.

    A document is taken whole where its first word falls into the mix, and twice if its source repeats;
    documents without words are not taken.  Every partition is a stretch of the schedule, so what reads the
    written rows one after the other meets the sources in their target shares all along.
    """
    placed, quotas = mixing.place_rows(docs, word_count(F.col("text")), F.col("source"), F.col("doc_id"))
    return mixing.mix_rows(placed, quotas).where("start = 0").orderBy("slot", "place").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of up to 1024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
