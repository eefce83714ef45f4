"""The stages from raw documents to training sequences."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from reelrank.llm.mixing import reversed_bits, share_targets
from reelrank.llm.tables import written


def test_written_mix_alternates_sources_as_scheduled(spark):
    # every document fills one block of the schedule, so each slot is one document
    sources = ["a"] * 60 + ["b"] * 20 + ["c"] * 20
    docs = spark.createDataFrame([(i, "w " * 1024, s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    mixed = written(corpus_pipeline.mix_sources(spark, docs, ""), "test-mix")
    files = sorted(f.removeprefix("file://") for f in mixed.inputFiles())
    found = [s for f in files for s in pq.read_table(f, partitioning=None)["source"].to_pylist()]
    sizes = [sources.count(s) * 1024 for s in "abc"]
    blocks = [-(-round(t) // 1024) for t in share_targets(sizes, (5, 2, 1), 1.5 * sum(sizes), 2.0)]
    ends = np.cumsum(blocks)
    points = reversed_bits(np.arange(256), 8)
    assert 128 < ends[-1] <= 256
    assert found == ["abc"[np.searchsorted(ends, p, side="right")] for p in points if p < ends[-1]]


def test_near_duplicate_stage_keeps_every_column(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, text, "mongo-77", "kept", 5), (2, text, "mongo-78", "gone", 6), (3, "quite another text of a few words", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _text string, hash int")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == [rows[0], rows[2]]
