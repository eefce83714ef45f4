"""Jobs over the ``documents``, ``labels``, ``conversations`` and ``embeddings`` tables of a folder.

Each takes (spark, folder) and returns one row per document, piece, conversation or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import job_dir

from . import byte_pairs, chat, divergence, language_model, manifest, mixing, neighbours, packing, simhash, toxicity
from .tables import word_count, written
from .token_counts import count_tokens, learn_scores
from .token_files import read_token_files, write_token_files

TOXIC_FROM = 0.3
# the split pattern of the rank files
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def mix_shares(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    sized = written(_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    placed, quotas = mixing.place_rows(sized, F.col("size"), F.col("source"), F.col("doc_id"))
    placed = written(placed, "mix-places")
    taken = mixing.mix_rows(placed, quotas).groupBy("source_no", "place").agg(F.sum("taken").alias("taken"))
    return placed.join(taken, ["source_no", "place"], "left").select(
        "row.doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    marked = written(simhash.fingerprints(_table(spark, root, "documents")), "simhash-fingerprints")
    return simhash.near_duplicate_groups(marked).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of unigram tokens, with piece probabilities learned from all documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, learn_scores(docs, tokenizer("piece_bpe_32k.model"))).drop("text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back and digest their turns and what the loss mask covers."""
    windows = chat.format_conversations(turns)
    parts = chat.read_windows(windows)
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("windows"), F.sum("chars").alias("formatted_chars"))
    turns = F.flatten("windows.turns")
    learned = F.array_join(F.flatten("windows.learned"), "")
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.col("formatted_chars").cast("long"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies and what it holds."""
    files = write_token_files(_table(spark, root, "documents"), job_dir(spark, "tokens"), tokenizer("word_bpe_49k.json"), end_id=1)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents outside the held-out fold."""
    docs = _table(spark, root, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    scored = toxicity.score_documents(docs.select("doc_id", "text"), learn_toxicity(docs, _table(spark, root, "labels")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon from the labelled documents of three folds out of four.

    At most ``toxicity.SAMPLE_ROWS`` labels are used, few enough to send to every task, so no text is shuffled for them.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & (_fold(F.col("doc_id"), 4) != 2)).select("doc_id", "toxic")
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(toxicity.SAMPLE_ROWS)
    return toxicity.learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences and list every piece."""
    packed = packing.pack_documents(_table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0)
    pieces = packed.select("sequence_id", "ids", F.explode("segments").alias("s"))
    return pieces.select("s.doc_id", "s.start", "s.length", F.crc32(F.substring("ids", F.expr("int(s.offset * 4 + 1)"), F.expr("int(s.length * 4)"))).alias("ids_crc32"),
                         "s.doc_tokens", "sequence_id", "s.offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector id."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a language model learned from six folds of them out of seven."""
    held_out = _fold(F.col("doc_id"), 7) == 2
    scored = language_model.score_texts(_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def check_presented(docs: DataFrame, presented: Column) -> DataFrame:
    """Prove every document against the manifest of all of them, and check the leaf that its holder presents.

    ``presented`` is that leaf's digest, null if it is the document's own.
    """
    leaf = manifest.leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    proved = manifest.prove_rows(docs, F.col("lang"), F.col("doc_id"), leaf, F.struct("doc_id", presented.alias("presented")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = proved.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           manifest.fold(F.coalesce("row.presented", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, decode the ids again and digest both."""
    ranks = byte_pairs.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks, WORD_PATTERN).drop("text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_pairs.decode_ids(encoded, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                                        F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of every language are apart in their words, and which words set each source apart."""
    return divergence.audit_sources(_table(spark, root, "documents"))
