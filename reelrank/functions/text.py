"""Tokenising for the tf-idf index: lower-case, word runs of 2+ characters,
stop words removed, then unigrams plus adjacent bigrams.

A token is a maximal run of two or more Unicode letters, decimal digits or
underscores, written as an explicit class so every engine reads it the same.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"


@lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def tokens(text: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    stops = english_stop_words() if stop_words is None else stop_words
    raw = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    if not stops:
        return raw
    stop_array = F.array(*[F.lit(w) for w in sorted(stops)])
    return F.filter(raw, lambda t: ~F.array_contains(stop_array, t))


def terms(toks: Column) -> Column:
    """The ``tokens`` of a text, followed by the bigrams of adjacent ones joined by one space."""
    n = F.size(toks)
    pairs = F.zip_with(
        F.slice(toks, F.lit(1), F.greatest(n - 1, F.lit(0))),
        F.slice(toks, F.lit(2), F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.concat(toks, pairs)
