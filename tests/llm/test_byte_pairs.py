"""Byte-level BPE against the tiktoken library."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from reelrank.llm.byte_pairs import BytePairs, decode_ids, encode_texts, read_ranks
from reelrank.llm.jobs import WORD_PATTERN


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def vocabulary(request, tokenizers_dir):
    ranks = read_ranks(os.path.join(tokenizers_dir, request.param))
    tokens = {bytes.fromhex(h): i for h, i in zip(ranks["hex"].to_pylist(), ranks["id"].to_pylist())}
    return ranks, tiktoken.Encoding("test", pat_str=WORD_PATTERN, mergeable_ranks=tokens, special_tokens={})


def test_words_equal_the_library(vocabulary, odd_texts):
    ranks, library = vocabulary
    draw = random.Random(2)
    texts = ["".join(draw.choices(signs, k=draw.randint(1, 90))) for signs in ("ab", "eslt", "1209", "日本語漢字あいう", "-_=", "éè x") for _ in range(150)]
    texts += ["e" * 999, "1" * 5000, " " * 3000 + "a", "-" * 7777, "ab" * 2000, "<|endoftext|>", "it's  WE'LL\r\n\r\n x"] + [t or "" for t in odd_texts]
    coder = BytePairs(ranks)
    for _ in range(2):  # the second time from the cache
        ids = coder.encode(texts, WORD_PATTERN)
        assert ids.to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert coder.decode(ids).to_pylist() == [t.encode() for t in texts]


def test_tables_come_back(vocabulary, odd_docs, no_docs):
    ranks, library = vocabulary
    docs = odd_docs.withColumn("ids", F.lit("an old column"))
    back = decode_ids(encode_texts(docs, ranks, WORD_PATTERN), ranks)
    assert back.columns == [*odd_docs.columns, "ids", "decoded"]
    rows = back.collect()
    assert all(r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert sorted(map(str, (r[:8] for r in rows))) == sorted(map(str, map(tuple, odd_docs.collect())))
    assert decode_ids(encode_texts(no_docs, ranks, WORD_PATTERN), ranks).count() == 0
