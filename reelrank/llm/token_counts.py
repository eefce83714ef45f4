"""Count the tokens of a unigram vocabulary without building them.

Aho-Corasick finds every vocabulary piece in a word, and a Viterbi pass carries only the best score and
its number of pieces.  Pieces never reach across the blank mark that begins a word, so a text's count is
the sum over its words, and each different word is solved once.

Scores must be log probabilities.  A byte-pair model's file holds merge ranks instead, so ``learn_scores``
estimates the probabilities of its pieces from texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
_CACHE_WORDS = 1 << 20
# a word with the blanks before it, or the blanks at the end
_WORD = re.compile(r" +[^ ]*")


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces and scores of a sentencepiece model file, by id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def learn_scores(docs: DataFrame, model_file: str, text: str = "text") -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model with their log probabilities in all texts.

    A piece counts as often as the model itself cuts it from the texts, and once more, so that pieces of
    no text keep a chance.  Control signs and single bytes, which no text is matched with, are left out.
    """
    with open(model_file, "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(proto)
        found, words = np.zeros(model.get_piece_size(), np.int64), Counter()

        def cut() -> None:
            names = list(words)
            for at in range(0, len(names), 1 << 14):
                some = names[at:at + (1 << 14)]
                ids = model.encode([w[1:] for w in some], num_threads=1)
                times = np.repeat([words[w] for w in some], [len(i) for i in ids])
                np.add.at(found, np.fromiter(chain.from_iterable(ids), np.int64, len(times)), times)
            words.clear()

        for batch in slices(batches):
            for body in batch.column(0).to_pylist():
                if body:
                    words.update(_WORD.findall(" " + body))
            if len(words) > _CACHE_WORDS:
                cut()
        cut()
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["piece", "n"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    found, model = {r.piece: r.n for r in counts.collect()}, _model(proto)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = np.log(sum(found.get(i, 0) + 1 for i in usable))
    return [(model.id_to_piece(i), float(np.log(found.get(i, 0) + 1) - total)) for i in usable]


@lru_cache(maxsize=2)
def _model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


class UnigramCounter:
    """Counts pieces as a unigram tokenizer with byte fallback makes them.

    The best segmentation has the highest sum of scores.  At equal sums the piece that begins first
    wins, as in a search that goes through the text from the left and replaces only by better ones.  A
    character without a piece costs the lowest score less ``UNKNOWN_PENALTY`` and gives one token per
    UTF-8 byte.
    """

    def __init__(self, vocabulary: Iterable[tuple[str, float]]) -> None:
        vocabulary = list(vocabulary)
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        # a blank mark inside or at the end of a piece would tie two words together
        self.joined = sorted((p for p, _ in vocabulary if BLANK in p[1:]), key=len)
        self.words: dict[str, int] = {}

    def solve(self, text: str) -> int:
        """The number of tokens of a piece of text whose blanks are already marked."""
        size = len(text)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, (length, score) in self.pieces.iter(text):
            ends[last + 1].append((length, score))
        best, count = [0.0] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            top, tokens, single = None, 0, False
            for length, score in sorted(ends[end], reverse=True):
                single |= length == 1
                if top is None or best[end - length] + score > top:
                    top, tokens = best[end - length] + score, count[end - length] + 1
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top, tokens = best[end - 1] + self.unknown, count[end - 1] + len(text[end - 1].encode("utf-8", "replace"))
            best[end], count[end] = top, tokens
        return count[size]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        text = BLANK + text.replace(" ", BLANK)
        if BLANK + BLANK in text and self.joined:
            return sum(map(self.solve, _runs(text)))
        total, known = 0, self.words
        for word in text.split(BLANK)[1:]:
            tokens = known.get(word)
            if tokens is None:
                if len(known) > _CACHE_WORDS:
                    known.clear()
                tokens = known[word] = self.solve(BLANK + word)
            total += tokens
        return total


def _runs(text: str) -> Iterator[str]:
    """Cut before every run of blank marks, which pieces of several marks may cover together."""
    start = 0
    for at in range(1, len(text)):
        if text[at] == BLANK and text[at - 1] != BLANK:
            yield text[start:at]
            start = at
    yield text[start:]


def count_tokens(docs: DataFrame, vocabulary: str | Iterable[tuple[str, float]], text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add each text's number of tokens; null counts as empty.  Column ``to`` is replaced if it exists.

    ``vocabulary`` holds pieces and their log probabilities, or is the path of a unigram model's file.
    """
    # workers keep the broadcast counter, and with it the words it has solved, from task to task
    shared = docs.sparkSession.sparkContext.broadcast(
        UnigramCounter(read_vocabulary(vocabulary) if isinstance(vocabulary, str) else vocabulary))
    columns = [c for c in docs.columns if c != to]
    schema = docs.select(*columns).schema.add(to, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in slices(batches):
            found = np.fromiter(map(counter.count, batch.column(0).to_pylist()), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)], names=schema.names)

    return docs.select(F.col(text).alias("_text"), *columns).mapInArrow(run, schema)
