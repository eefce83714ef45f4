"""How far sources differ in the words they use, from run-length encoded columns of word counts.

Within a language every source is a column of counts over the kept vocabulary, most of them zero.  The
vocabulary is sorted so that terms with the same counts in the same sources lie together, and cut
into blocks.  In a block every column becomes a few runs of equal counts; two sources are compared by
intersecting their runs, one product of difference and length for each piece.

Null texts, languages and sources count as empty strings, repeated rows count each time, and an
empty table has no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import slices, written

SCALE = 1_000_000_000
PRIOR = 5
BLOCK_TERMS = 1 << 16
HELD_TERMS = 1 << 20
# ASCII other than letters parts terms; A-Z becomes lower case
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs) with exact sums; a source without terms has one row with a null term."""
    names = ["lang", "source", "term", "count", "docs"]

    def flush(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, found_in) in held.items():
            n = len(counts) + 1
            columns = [pa.array([lang] * n), pa.array([source] * n), pa.array([None, *counts], pa.binary()).cast(pa.string()),
                       pa.array([0, *counts.values()], pa.int64()), pa.array([0, *map(found_in.__getitem__, counts)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in slices(batches):
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = Counter(text.translate(_FOLD).split())
                counts, found_in = held[lang, source]
                size -= len(counts)
                counts.update(terms)
                found_in.update(terms.keys())
                size += len(counts)
            if size > HELD_TERMS:
                yield from flush(held)
                held.clear()
                size = 0
        yield from flush(held)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(run, "lang string, source string, term string, count long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _scaled(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * count / total), three decimal digits at a time so that nothing overflows."""
    quotient = np.zeros_like(count)
    for _ in range(3):
        digit, count = np.divmod(count * 1000, total)
        quotient = quotient * 1000 + digit
    return quotient + 1


def runs_of(places: np.ndarray, values: np.ndarray, length: int, default: int) -> tuple[np.ndarray, np.ndarray]:
    """(ends, values) of a column's runs; places that are not listed hold the default."""
    column = np.full(length, default, np.int64)
    column[places] = values
    ends = np.append(np.flatnonzero(np.diff(column)) + 1, length)
    return ends, column[ends - 1]


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of absolute differences of two run-length encoded columns of equal length."""
    ends = np.union1d(a[0], b[0])
    apart = np.abs(a[1][np.searchsorted(a[0], ends)] - b[1][np.searchsorted(b[0], ends)])
    return int(apart @ np.diff(ends, prepend=0))


def _compare_block(key: tuple[pa.Scalar, ...], terms: pa.Table, sources: pa.Table) -> pa.Table:
    """(lang, source, item, value) of every two sources over the terms of one block, each pair once."""
    names, totals = sources["source"].combine_chunks(), sources["total"].to_pylist()
    lists = terms["counts"].combine_chunks() if terms.num_rows else pa.array([], terms["counts"].type)
    counts = lists.flatten()
    places = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    owner, count = pc.index_in(counts.field("source"), names).to_numpy(), counts.field("count").to_numpy()
    order = np.argsort(owner, kind="stable")
    places, owner, count = places[order], owner[order], count[order]
    columns = []
    for number, total in enumerate(totals if len(lists) else []):
        own = slice(*np.searchsorted(owner, [number, number + 1]))
        columns.append(runs_of(places[own], _scaled(count[own] + PRIOR, total), len(lists), int(_scaled(np.array([PRIOR]), total)[0])))
    a, b = np.triu_indices(len(totals), 1)
    values = [difference(columns[i], columns[j]) if len(lists) else 0 for i, j in zip(a, b)]
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": pa.array(values, pa.int64())})


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of every language by their terms found in ``min_docs`` or more of its documents.

    A term's share in a source is 1 + floor(SCALE * (count + PRIOR) / (all counts + PRIOR * terms)).
    Returns (lang, source, part, item, value, rank): part ``pair`` has the summed difference of shares to each
    other source, part ``term`` the terms whose share exceeds that in the whole language most.
    The result grows with the square of a language's sources, as every two of them are compared.
    """
    counted = written(count_terms(docs), "term-counts")
    kept = counted.where(F.col("term").isNotNull()).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"), F.sort_array(F.collect_list(F.struct("source", "count"))).alias("counts")).where(F.col("docs") >= min_docs)
    # terms with equal counts in the same sources come to lie together
    order = ["lang", "counts", "term"]
    place = F.monotonically_increasing_id()
    kept = written(kept.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("block", F.floor(place / BLOCK_TERMS)), "kept-terms")

    each = kept.select("lang", "term", "lang_count", F.explode("counts").alias("c")).select("lang", "c.source", "term", "c.count", "lang_count")
    langs = counted.select("lang").distinct().join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("n")), "lang", "left")
    langs = langs.select("lang", F.coalesce(F.col("terms") * PRIOR, F.lit(0)).alias("prior"), F.coalesce("n", F.lit(0)).alias("n"))
    sources = counted.select("lang", "source").distinct().join(each.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
    sources = written(sources.join(langs.withColumnRenamed("n", "lang_n"), "lang").select(
        "lang", "source", (F.coalesce("n", F.lit(0)) + F.col("prior")).alias("total"), (F.col("lang_n") + F.col("prior")).alias("lang_total")), "source-totals")

    # one block without terms gives every language its pairs, even if no term is kept
    blocks = kept.select("lang", "block").distinct().unionByName(sources.select("lang", F.lit(-1).cast("long").alias("block")).distinct())
    compared = written(sources.select("lang", "source", "total").join(blocks, "lang"), "compared-sources")
    pairs = kept.select("lang", "block", "counts").groupBy("lang", "block").cogroup(compared.groupBy("lang", "block")).applyInArrow(
        _compare_block, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", "value", both.alias("p")).select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    def share(count: str, total: str) -> str:
        return f"cast(cast({count} + {PRIOR} as decimal(38, 0)) * {SCALE} div {total} + 1 as long)"

    terms = each.join(sources, ["lang", "source"]).withColumn("value", F.expr(f"{share('count', 'total')} - {share('lang_count', 'lang_total')}"))
    terms = terms.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(ranked)
