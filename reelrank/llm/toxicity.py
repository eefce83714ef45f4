"""Toxicity from a weighted lexicon, matched by Aho-Corasick in folded text and normalised by length.

Folding undoes accents, look-alike letters and digits that stand for letters.  The lexicon holds word
beginnings, so inflected forms match too.  Weights are learned from labelled documents; a phrase that
labelled clean documents use excuses the lexicon word in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices, written

# letters of other scripts that look like Latin ones
HOMOGLYPHS = {
    "а": "a", "с": "c", "е": "e", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "у": "y", "х": "x", "ԁ": "d", "һ": "h",
    "м": "m", "т": "t", "к": "k", "в": "b", "н": "h", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ʟ": "l",
}
# digits and signs written in place of letters
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s"}
# soft hyphen, zero-width signs, word joiner and byte order mark: invisible, they only split words
FORMAT_SIGNS = dict.fromkeys((0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))

SAMPLE_ROWS = 20_000
STEM = range(4, 11)
MIN_SHARE, MIN_DOCS = 0.02, 3
_LOOKALIKE = str.maketrans(HOMOGLYPHS) | FORMAT_SIGNS
_DIGITS = str.maketrans(SUBSTITUTES)
_WORD = re.compile(r"[^\W_]+(?:[@$]+[^\W_]+)*")


def fold(text: str) -> str:
    """Lower-case words, each with a blank before it; look-alikes and digits within words become letters."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_LOOKALIKE)
    words = _WORD.findall(text)
    return " " + " ".join([w if w.isalpha() or w.isdigit() else w.translate(_DIGITS) for w in words]) + " "


@dataclass
class Lexicon:
    """Weights of word beginnings, excused phrases, and the curve from weight and length to a score."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, ...] = (-4.0, 1.0, 1.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def matches(self, folded: str) -> Iterator[tuple[float, list[str]]]:
        """The weight of each word that begins like a lexicon entry, with the phrases it stands in."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._automaton.add_word(" " + stem, (len(stem) + 1, weight))
            self._automaton.make_automaton()
        if not self.weights:
            return
        best: dict[int, float] = {}
        for end, (length, weight) in self._automaton.iter(folded):
            start = end - length + 1
            best[start] = max(weight, best.get(start, 0.0))
        for start, weight in best.items():
            end = folded.index(" ", start + 1)
            before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
            phrases = [folded[before + 1:end]] if start else []
            yield weight, phrases + ([folded[start + 1:after]] if after > 0 else [])

    def features(self, text: str | None) -> tuple[float, float, float]:
        """A constant, the matched weight, and the matched weight by length."""
        folded = fold(text or "")
        total = sum(w for w, phrases in self.matches(folded) if self.exceptions.isdisjoint(phrases))
        return 1.0, float(np.log1p(total)), total / np.sqrt(folded.count(" "))

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.curve, self.features(text)), -30, 30))))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}


def _counted(sample: DataFrame, terms) -> DataFrame:
    """Labelled documents by term: (term, toxic, clean).  Counts are combined within every task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update(terms(text))
            names = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([counts[k][n] for n in names], pa.int64()) for k in (1, 0))],
                names=["term", "toxic", "clean"])

    return sample.select("text", "toxic").mapInArrow(run, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _stems(text: str) -> set[str]:
    return {word[:n] for word in set(fold(text).split()) for n in STEM if n <= len(word)}


def learn_lexicon(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn weights, exceptions and the curve from (text, toxic 0/1) rows.

    At most ``sample_rows`` different texts are used, those with the smallest hashes; rows with a null
    text or label teach nothing.  A stem needs ``MIN_SHARE`` of the toxic documents, so a few copies of
    one document cannot teach its words.  Without toxic rows the lexicon is empty and scores are low.
    """
    sample = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int"), F.xxhash64("text").alias("h"))
    sample = written(sample.dropDuplicates(["h"]).orderBy("h").limit(sample_rows), "toxicity-sample").repartition(16)
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return Lexicon({})
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    common = _counted(sample, _stems).where(F.col("toxic") >= max(MIN_DOCS, MIN_SHARE * toxic)).withColumn("weight", weight)
    # at most 1 / MIN_SHARE stems of a length can each hold that share of one document's words
    found = {r.term: r.weight for r in common.where("weight > 1.5").select("term", "weight").collect()}
    # a longer stem stays only if it says clearly more than the shorter ones
    weights = {s: w for s, w in found.items() if all(found.get(s[:n], 0.0) < w - 0.5 for n in range(STEM.start, len(s)))}
    lexicon = Lexicon(weights)
    excused = _counted(sample, lambda text: {p for _, phrases in lexicon.matches(fold(text)) for p in phrases})
    excused = excused.where((F.col("clean") >= MIN_DOCS) & (F.col("clean") * toxic > 2 * F.col("toxic") * clean))
    lexicon = Lexicon(weights, frozenset(r.term for r in excused.collect()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([lexicon.features(t) for t in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(pa.array(v) for v in values.T), batch.column(1)], names=["one", "weight", "density", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(measure, "one double, weight double, density double, toxic int").toPandas().to_numpy()
    return Lexicon(weights, lexicon.exceptions, _fit_curve(rows[:, :3], rows[:, 3]))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge."""
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def score_documents(docs: DataFrame, lexicon: Lexicon, text: str = "text", to: str = "score") -> DataFrame:
    """Add each text's score; null counts as empty.  Column ``to`` is replaced if it exists."""
    columns = [c for c in docs.columns if c != to]
    schema = docs.select([f"`{c}`" for c in columns]).schema.add(to, "double")
    # a text that stays in the rows is sent to Python only once
    sent = columns if text in columns else [*columns, text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [lexicon.score(t) for t in batch.column(sent.index(text)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], pa.array(found, pa.float64())], names=schema.names)

    return docs.select([f"`{c}`" for c in sent]).mapInArrow(run, schema)
