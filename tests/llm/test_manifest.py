"""The Merkle manifest against plain recursion over the levels of every tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelrank.llm import manifest
from reelrank.llm.jobs import check_presented


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root and every leaf's siblings, level by level."""
    nodes, below, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        nodes, below = [digest(nodes[i] for i in run) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], siblings


def leaf(row):
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
    return digest("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 63, 64, 65, 200, 513])
def test_positions_address_the_log(leaves):
    height = manifest.tree_height(leaves)
    nodes = [f"{i:064x}" for i in range(leaves)]
    log = manifest.append_nodes(nodes, height)
    for level in range(height + 1):
        assert [log[p] for p in manifest.positions(level, leaves, height)] == nodes
        nodes = [manifest.node_digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    assert len(log) == sum(-(-leaves // 8 ** level) for level in range(height + 1))


@pytest.mark.parametrize("builder_height", [1, 2, 4])
def test_proofs_equal_plain_trees(spark, builder_height):
    rows = [(i // 2 if i % 7 else None, "hot" if i % 10 else [None, "", "é", "z"][i // 10 % 4], f"text {i // 2}") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    proved = manifest.prove_rows(docs, F.col("lang"), F.col("doc_id"), manifest.leaf_digest(F.col("doc_id"), F.col("text")), F.struct("*"), builder_height)
    got = sorted(proved.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect(),
                 key=lambda r: (r.row.lang is not None, (r.row.lang or "").encode(), r.row.doc_id is not None, r.row.doc_id or 0, r.leaf))
    assert len(got) == len(rows)
    langs = sorted({r.row.lang for r in got}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: tree([r.leaf for r in got if r.row.lang == lang]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    for lang, upper in zip(langs, above):
        for row, siblings in zip([r for r in got if r.row.lang == lang], trees[lang][1]):
            assert (row.subroot, row.root, row.folded) == (trees[lang][0], root, root)
            assert "".join(step.before + step.after for step in row.path) == "".join(siblings + upper)


def test_altered_documents_are_found(odd_docs, no_docs):
    got = check_presented(odd_docs, F.when(F.col("doc_id") % 2 == 0, F.sha2(F.lit("x"), 256))).collect()
    docs = odd_docs.collect()
    assert sorted(r.leaf for r in got) == sorted(map(leaf, docs))
    assert all(r.verified == (r.doc_id is None or r.doc_id % 2 == 1) for r in got)
    assert check_presented(no_docs, F.lit(None).cast("string")).count() == 0
