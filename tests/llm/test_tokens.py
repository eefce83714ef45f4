"""Cached encoding, token files, packing and token counts against the tokenizer libraries."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from reelrank.llm.packing import TIERS, pack_documents
from reelrank.llm.token_counts import BLANK, UnigramCounter, count_tokens, learn_scores, read_vocabulary
from reelrank.llm.token_files import pack_ids, read_document, read_token_files, unpack_ids, write_token_files
from reelrank.llm.tokens import CachedTokenizer


def whole_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_the_library(tokenizers_dir, odd_texts, name):
    path = os.path.join(tokenizers_dir, name)
    texts = odd_texts + ["a  b", "a   b", " a", "a ", "a \nb", "a\n b", "a 　 b", "\n  x", "it's 'll  'd", "end.\nNext,&&&\r\n(so) it' 's _a_ b_ c<|endoftext|> d'\n\ns $$$ =\u0338", "ΟΔΥΣΣΕΥΣ, ÉCOLE İX The the. The"]
    for _ in range(2):  # the second time from the cache
        found = CachedTokenizer.load(path).encode_texts(texts)
        library = Tokenizer.from_file(path)
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 24, 31])
def test_packed_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    data = pack_ids(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (unpack_ids(data, bits, 1001) == ids).all()
    begin = 333 * bits
    assert (unpack_ids(data[begin // 8:], bits, 50, begin % 8) == ids[333:383]).all()


def test_token_files_hold_every_document_in_order(odd_docs, no_docs, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    files = write_token_files(odd_docs, str(tmp_path / "ids"), path, end_id=1, file_tokens=20_000)
    assert files.count() > 1
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: (i is not None, i))
    wanted = Counter((r.doc_id, np.array(whole_ids(path, r.text) + [1], "<u4").tobytes()) for r in odd_docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == wanted
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    last = files.orderBy(F.desc("file_no")).first()
    position = last.n_docs - 1
    assert (read_document(last.path, position, 1, 3) == np.frombuffer(got[-1].ids, "<u4")[1:4]).all()
    assert read_token_files(write_token_files(no_docs, str(tmp_path / "none"), path, end_id=1)).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    sequences = pack_documents(odd_docs, path, end_id=0).collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    pieces = defaultdict(list)
    for s in sequences:
        ids, at = np.frombuffer(s.ids, "<u4"), 0
        assert len(ids) == s.context <= TIERS[-1] and s.context & (s.context - 1) == 0
        for p in s.segments:
            assert p.offset == at and p.length > 0
            pieces[p.doc_id].append((p.start, ids[at:at + p.length].tolist(), p.doc_tokens))
            at += p.length
        assert at == len(ids)
    for doc_id, texts in odd_docs.groupBy("doc_id").agg(F.collect_list(F.coalesce("text", F.lit("")))).collect():
        wanted = Counter()
        for t in texts:
            wanted.update(enumerate(whole_ids(path, t) + [0]))
        assert Counter((start + i, x) for start, ids, _ in pieces[doc_id] for i, x in enumerate(ids)) == wanted
    groups = defaultdict(set)
    for s in sequences:
        groups[s.step_group].add(s.context)
    assert all(len(sizes) == 1 for sizes in groups.values())
    assert pack_documents(no_docs, path, end_id=0).count() == 0


def test_token_counts_equal_the_library(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = Tokenizer(models.Unigram(read_vocabulary(path), unk_id=0, byte_fallback=True))
    wanted = {t: len(library.encode(BLANK + t.replace(" ", BLANK), add_special_tokens=False).ids) if t else 0 for (t,) in odd_docs.select(F.coalesce("text", F.lit(""))).collect()}
    got = count_tokens(odd_docs, path, to="size").collect()
    assert len(got) == odd_docs.count()
    assert all(r["size"] == wanted[r.text or ""] for r in got)
    assert count_tokens(no_docs, path).count() == 0


def test_equal_scores_go_to_the_piece_that_begins_first():
    vocabulary = [("<unk>", 0.0), (BLANK, -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("c", -1.0), ("bc", -2.0), ("abc", -3.0)]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    for text in ("ab", "abc", "abcabc", "cab", "bcab"):
        assert UnigramCounter(vocabulary).count(text) == len(library.encode(BLANK + text).ids)


def test_learned_scores_count_nearly_like_the_model(spark, small_root, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text")
    model = SentencePieceProcessor(model_file=path)
    wanted = sum(len(model.encode(r.text or "")) for r in docs.collect())
    vocabulary = learn_scores(docs, path)
    assert sum(np.exp(score) for _, score in vocabulary) == pytest.approx(1)
    assert count_tokens(docs, vocabulary).agg(F.sum("n_tokens")).first()[0] == pytest.approx(wanted, rel=0.03)
