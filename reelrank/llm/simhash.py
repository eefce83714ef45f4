"""Near-duplicate groups from SimHash fingerprints, linked through shared blocks of bits.

Two 64-bit fingerprints that differ in at most 3 bits are equal in at least three of six blocks of
bits.  Each fingerprint is therefore indexed under every three of its blocks, 20 times, and linked
fingerprints share at least one entry.  Only fingerprints of one entry meet, and every meeting is
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import slices, written

SEED = 42
BLOCKS, EQUAL_BLOCKS = 6, 3
# fingerprints that one index entry may hold before it is split by further bits; after the last
# split at most 9 bits are free, so 2**9 different fingerprints can share an entry
ENTRY_LIMIT = 2048
TASK_FINGERPRINTS = 1 << 16


def simhash(text: bytes, width: int = 3) -> int:
    """The fingerprint of one text as an unsigned number: the majority bit of its shingles' hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; a text of
    fewer than ``width`` words is one shingle, a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - width + 1)
    starts, ends = starts[:last].tolist(), ends[-last:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        some = slice(at, at + (1 << 16))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[some], ends[some])], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 3, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(*keep, fingerprint long) of every row; a null text counts as empty."""
    schema = docs.select(*keep).schema.add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([simhash(t or b"", width) for t in batch.column(0).to_pylist()], np.uint64).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)], names=schema.names)

    return docs.select(F.col(text).cast("binary"), *keep).mapInArrow(run, schema)


def _block_choices(free: int) -> list[int]:
    """The bits of every three of six blocks of the ``free`` bits."""
    bits = [1 << place for place in range(64) if free >> place & 1]
    blocks = [sum(bits[len(bits) * i // BLOCKS:len(bits) * (i + 1) // BLOCKS]) for i in range(BLOCKS)]
    return [sum(some) for some in combinations(blocks, EQUAL_BLOCKS)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _entries(rows: DataFrame, choices: list[tuple[int, int]]) -> DataFrame:
    """Index (entry, fingerprint, free) rows under each choice of (free, kept) bits."""
    kept = rows.sparkSession.createDataFrame([(_signed(a), _signed(b)) for a, b in choices], "free long, kept long")
    return rows.join(F.broadcast(kept), "free").select(
        F.xxhash64("entry", "kept", F.col("fingerprint").bitwiseAND(F.col("kept"))).alias("entry"), "fingerprint",
        F.col("free").bitwiseXOR(F.col("kept")).alias("free"))


def _spanning_links(distance: int):
    """Per index entry, links that connect exactly what its pairs within ``distance`` bits connect."""

    def link(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
        label = np.arange(len(values))
        while True:
            lower = np.where(near, label[None, :], len(values)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        rest = label != np.arange(len(values))
        return values[label[rest]], values[rest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
            pairs = starts[ends - starts == 2]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            found = [(values[pairs], values[pairs + 1])]
            found += [link(values[a:b]) for a, b in zip(starts, ends) if b - a > 2]
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def fingerprint_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect the different ``fingerprint`` values as all pairs within ``distance`` bits would.

    An entry with too many fingerprints is indexed again by the bits not used so far, where the same
    argument holds, so no task ever sees more than ENTRY_LIMIT of them at once and no link is lost.
    """
    if not 0 <= distance <= BLOCKS - EQUAL_BLOCKS:
        raise ValueError("three equal blocks of six cover a distance of at most 3 bits")
    tasks = 1 + distinct.count() // TASK_FINGERPRINTS
    rows = distinct.select(F.lit(0).cast("long").alias("entry"), "fingerprint", F.lit(-1).cast("long").alias("free")).repartition(tasks)
    links, free = None, {(1 << 64) - 1}
    for last in (False, False, True):
        choices = [(bits, kept) for bits in free for kept in _block_choices(bits)]
        free = {bits ^ kept for bits, kept in choices}
        rows = _entries(rows, choices)
        sizes = rows.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = written(rows.join(sizes.hint("merge"), "entry"), "simhash-entries")
        fits = rows.where((F.col("n") <= ENTRY_LIMIT) | F.lit(last))
        found = fits.groupBy("entry").agg(F.collect_set("fingerprint").alias("values")).select("values").mapInArrow(
            _spanning_links(distance), "a long, b long")
        links = found if links is None else links.unionByName(found)
        rows = rows.where(F.col("n") > ENTRY_LIMIT).drop("n")
        if last or rows.isEmpty():
            break
    return links.distinct()


def near_duplicate_groups(marked: DataFrame, distance: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """Add ``component_id`` to (doc_id, fingerprint) rows: the smallest id reachable over links.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, those without words
    (fingerprint 0) like any other.  Null ids get a component but never name one unless alone.
    ``marked`` is read several times and should be a written table.  All joins are merge joins: the tables
    grow with the number of documents, so none is gathered in the driver to be broadcast.
    """
    distinct = written(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")), "simhash-distinct")
    roots = connected_components(fingerprint_links(distinct, distance))
    joined = distinct.join(roots.hint("merge"), distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    names = joined.join(named.hint("merge"), "root").select("fingerprint", "component_id", "root")
    return marked.join(names.hint("merge"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every near-duplicate group: that with the smallest id, nulls last.

    All columns of ``docs`` pass through.  Repeated rows of one document count as one group.
    """
    row = F.col("row")
    docs = docs.select(F.struct("*").alias("row")).select(
        "row", row[doc_id].alias("doc"), F.coalesce(row[doc_id].cast("string"), F.lit("")).alias("id"), F.xxhash64(row[text]).alias("hash"))
    marked = written(fingerprints(docs.select("doc", "id", "hash", row[text].alias("body")), width, "body", ("doc", "id", "hash")), "simhash-fingerprints")
    groups = near_duplicate_groups(marked, distance, "doc")
    best = groups.groupBy("root").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "id", "hash")).alias("best"))
    kept = docs.join(best.select("best.id", "best.hash").hint("merge"), ["id", "hash"], "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("row.*")
