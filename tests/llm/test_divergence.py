"""The audit of sources against exact arithmetic over whole vocabularies."""

import re
from collections import Counter

import numpy as np
import pytest

from reelrank.llm.divergence import audit_sources, difference, runs_of

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def audit(docs, min_docs):
    """Rows of (lang, source, part, item, value, rank) by integer arithmetic over every term."""
    counts, found = {}, {}
    for row in docs:
        lang, terms = row.lang or "", Counter(TERM.findall((row.text or "").translate(LOWER)))
        counts.setdefault(lang, {}).setdefault(row.source or "", Counter()).update(terms)
        found.setdefault(lang, Counter()).update(terms.keys())
    out = []
    for lang, sources in counts.items():
        kept = sorted(t for t, n in found[lang].items() if n >= min_docs)

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, own in p.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), name) for name, other in p.items() if name != source]
            terms = [(own[t] - q[t], t) for t in kept if sources[source][t] and own[t] > q[t]]
            for part, values in (("pair", pairs), ("term", sorted(terms, key=lambda v: (-v[0], v[1].encode()))[:50])):
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs", [1, 3, 30, 10_000])
def test_audit_equals_exact_arithmetic(odd_docs, min_docs):
    assert sorted(map(tuple, audit_sources(odd_docs, min_docs).collect())) == audit(odd_docs.collect(), min_docs)


def test_audit_of_a_table(spark, mid_root, no_docs):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    assert sorted(map(tuple, audit_sources(docs).collect())) == audit(docs.collect(), 30)
    assert audit_sources(no_docs).count() == 0


def test_runs_keep_the_difference():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 3, (2, 500))
    columns = [runs_of(np.flatnonzero(c), c[c > 0], 500, 0) for c in (a, b)]
    assert difference(*columns) == np.abs(a - b).sum()
    assert len(runs_of(np.array([4, 5]), np.array([7, 7]), 100, 0)[0]) == 3
