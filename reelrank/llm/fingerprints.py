"""Document fingerprints: a homomorphic multiset hash over the paragraphs of a text.

A fingerprint is a vector of sums modulo 2**62.  Every paragraph adds its own vector, so the order
of paragraphs does not matter, and a paragraph is inserted or deleted by adding or subtracting its
vector without reading the rest of the text.  Two sums hash the paragraphs whole and decide
equality.  The others count the short phrases within the paragraphs and, three 20-bit counters to
a sum, how often each bit of their hashes is set; as signs these counters estimate how much two
texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEDS = ("a", "b")
MODULUS = (1 << 62) - 1
_LANE = 20
_COUNTERS = 1 | 1 << _LANE | 1 << 2 * _LANE
# up to three words of one clause; signs and blanks end a phrase or belong to none
_PHRASE = r"[^\s.,;:!?|]+(?: [^\s.,;:!?|]+){0,2}"


def _sum(values: Column, of=lambda v: v) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: (total + of(v)).bitwiseAND(F.lit(MODULUS)))


def _hashes(parts: Column, seed: str) -> Column:
    return F.transform(parts, lambda p: F.xxhash64(F.lit(seed), p).bitwiseAND(F.lit(MODULUS)))


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as an array of longs; null counts as empty.

    Texts with the same paragraphs (lines) in any order have equal fingerprints.  Column ``to`` is
    replaced if it exists, other columns pass through.
    """
    body = F.coalesce(text, F.lit(""))
    columns = [c for c in docs.columns if c != to]
    hashed = docs.select(
        F.struct(*columns).alias("row"),
        *[_hashes(F.split(body, "\n"), seed).alias(f"lines_{seed}") for seed in SEEDS],
        F.regexp_extract_all(body, F.lit(_PHRASE), F.lit(0)).alias("phrases"))
    hashed = hashed.select("row", *[f"lines_{s}" for s in SEEDS], *[_hashes(F.col("phrases"), s).alias(f"phrases_{s}") for s in SEEDS])
    counters = [
        _sum(F.col(f"phrases_{s}"), lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_COUNTERS)))
        for s in SEEDS for k in range(_LANE)]
    return hashed.select("row.*", F.array(
        *[_sum(F.col(f"lines_{s}")) for s in SEEDS], F.size(f"phrases_{SEEDS[0]}").cast("long"), *counters).alias(to))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS)))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS)))


def as_text(vector: Column) -> Column:
    """Fixed-width hexadecimal form; equal strings mean equal fingerprints."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def _signs(vector: Column) -> Column:
    """For every hash bit: phrases with the bit set minus phrases without it."""
    lane = (1 << _LANE) - 1
    counters = F.slice(vector, len(SEEDS) + 2, len(SEEDS) * _LANE)
    single = F.flatten(F.transform(counters, lambda v: F.array(*[F.shiftrightunsigned(v, k * _LANE).bitwiseAND(F.lit(lane)) for k in range(3)])))
    return F.transform(single, lambda c: (2 * c - vector[len(SEEDS)]).cast("double"))


def with_likeness(docs: DataFrame, a: str, b: str, to: str) -> DataFrame:
    """Add the estimated share of phrases that two fingerprints have in common, from 0 to 1.

    Equal fingerprints give exactly 1; a text without words is like no other.  The estimate's
    error is about 0.1; it means nothing for texts of over a million phrases.
    """
    signs = docs.withColumns({"signs_a": _signs(F.col(a)), "signs_b": _signs(F.col(b))})

    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    norm = F.sqrt(dot("signs_a", "signs_a") * dot("signs_b", "signs_b"))
    share = F.when(F.col(a) == F.col(b), 1.0).when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot("signs_a", "signs_b") / norm)))
    return signs.withColumn(to, F.coalesce(share, F.lit(0.0))).drop("signs_a", "signs_b")
