"""SimHash groups, source mixing, fingerprints, toxicity and chat formatting against plain versions."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import chat, fingerprints, simhash, toxicity
from reelrank.llm.components import connected_components
from reelrank.llm.mixing import mix_rows, place_rows, points_below, reversed_bits, share_targets
from reelrank.llm.tables import word_count, written

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def test_simhash_equals_the_plain_version(odd_texts):
    assert [simhash.simhash((t or "").encode()) for t in odd_texts] == [plain_simhash(t) for t in odd_texts]


@pytest.mark.parametrize("limit", [2048, 3])
def test_groups_lose_no_link(spark, monkeypatch, limit):
    """Clusters around a few centres, so that index entries are crowded; a small limit splits them again."""
    monkeypatch.setattr(simhash, "ENTRY_LIMIT", limit)
    draw = np.random.default_rng(3)
    values = {0, 1, 2**63}
    for centre in draw.integers(0, 2**63, 12).tolist():
        for _ in range(25):
            values.add(centre ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 6), replace=False)))
    values = sorted(values)
    wanted = plain_components(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)]
    marked = written(spark.createDataFrame(rows + rows[:5], "doc_id long, fingerprint long"), "test")
    got = simhash.near_duplicate_groups(marked).collect()
    assert len(got) == len(rows) + 5
    assert all(r.component_id == wanted[r.doc_id] for r in got)


def test_groups_are_found_without_broadcasts(spark):
    """The tables grow with the documents, so none may be gathered in the driver, however small it looks on disk."""
    marked = written(spark.createDataFrame([(i, i * 7) for i in range(50)], "doc_id long, fingerprint long"), "test")
    plan = simhash.near_duplicate_groups(marked)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    prints = [plain_simhash(r.text) for r in kept.collect()]
    assert all((a ^ b).bit_count() > 3 for a, b in combinations(prints, 2))
    all_prints = {plain_simhash(r.text) for r in odd_docs.collect()}
    assert len(prints) == len(set(plain_components(sorted(all_prints), lambda a, b: (a ^ b).bit_count() <= 3).values()))
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1001), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_targets_share_the_excess():
    assert share_targets([100, 100, 100], [5, 2, 1], 450, 2.0) == pytest.approx([200, 500 / 3, 250 / 3])
    assert share_targets([0, 10], [5, 1], 15, 2.0) == [0.0, 15.0]


def test_ranks_of_points():
    bits, numbers = 7, np.arange(128)
    points = reversed_bits(numbers, bits)
    assert sorted(points) == list(range(128))
    for limit in (0, 1, 37, 64, 128):
        assert points_below(numbers, np.full(128, limit), bits).tolist() == [int((points[:n] < limit).sum()) for n in numbers]


def test_mix_fills_every_target(odd_docs, no_docs):
    docs = odd_docs.where("n_chars = 1")
    placed, quotas = place_rows(docs, word_count(F.col("text")), F.col("source"), F.col("doc_id"))
    mix = mix_rows(placed, quotas, block=64).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, share_targets([sizes[s] for s in order], [5, 2, 1, 5], 1.5 * sum(sizes.values()), 2)))
    taken, slots = Counter(), defaultdict(Counter)
    for r in mix:
        taken[r.row.source] += r.taken
        slots[r.slot][r.row.source] += r.taken
        assert r.start + r.taken <= r["size"]
    assert {s: round(t) for s, t in targets.items()} == taken
    assert all(len(s) == 1 and sum(s.values()) <= 64 for s in slots.values())
    # any stretch of the schedule holds the sources in about their shares
    early = Counter()
    for slot in sorted(slots)[:len(slots) // 2]:
        early += slots[slot]
    assert all(abs(early[s] - taken[s] / 2) <= 64 * 4 for s in taken)
    placed, quotas = place_rows(no_docs, word_count(F.col("text")), F.col("source"), F.col("doc_id"))
    assert mix_rows(placed, quotas).count() == 0


def test_fingerprints_add_up(spark, odd_docs, no_docs):
    rows = [("one two three.\nfour five", "four five", "one two three."), ("a\na", "a", "a"), (None, "", "")]
    both = spark.createDataFrame(rows, "whole string, first string, second string")
    for c in ("whole", "first", "second"):
        both = fingerprints.with_fingerprint(both, c, f"{c}_print")
    both = both.select("whole", "whole_print", fingerprints.add(F.col("first_print"), F.col("second_print")).alias("sum"),
                       "first_print", fingerprints.subtract(F.col("whole_print"), F.col("second_print")).alias("rest"))
    assert all(r.whole_print == r["sum"] and r.first_print == r.rest for r in both.where("whole is not null").collect())
    marked = fingerprints.with_fingerprint(odd_docs, to="slot").select("text", fingerprints.as_text(F.col("slot")).alias("print")).collect()
    groups = defaultdict(set)
    for r in marked:
        groups[r.print].add(tuple(sorted((r.text or "").split("\n"))))
    assert len(marked) == odd_docs.count() and all(len(g) == 1 for g in groups.values())
    assert fingerprints.with_fingerprint(no_docs).count() == 0


def test_likeness_follows_the_shared_part(spark):
    words = [f"w{i}" for i in range(900)]
    rows = [(" ".join(words[:600]), " ".join(words[:600 - cut] + words[600:600 + cut]), 1 - cut / 600) for cut in (0, 150, 300, 600)]
    pairs = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(rows, "a string, b string, share double"), "a", "pa"), "b", "pb")
    got = fingerprints.with_likeness(pairs, "pa", "pb", "like").collect()
    assert all(abs(r.like - r.share) < 0.25 for r in got)
    assert [r.like for r in got if r.share == 1] == [1.0]


def test_folding_and_exceptions():
    lexicon = toxicity.Lexicon({"idiot": 3.0, "kill": 2.0}, frozenset({"killer whale"}), (-3.0, 3.0, 0.0))
    # made-up insults in disguise: digits, Cyrillic letters, a zero-width sign
    for text in ("you 1d10t", "you іdiot", "you id​iots", "YOU IDIOT!"):
        assert lexicon.score(text) > 0.5, text
    for text in (None, "", "a killer whale", "idyll", "10 101"):
        assert lexicon.score(text) < 0.1, text


def test_toxicity_is_learned(spark, odd_docs, no_docs):
    """Made-up labels: every fourth text holds one of two invented insults, one of them with endings."""
    draw = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "ame") for b in ("em", "um", "or", "ax", "et", "il")]
    rows = []
    for i in range(800):
        text = draw.choice(words, 40).tolist()
        if i % 4 == 0:
            text[draw.integers(40)] = ["grumbok", "vraznul" + str(draw.choice(["a", "ig", "eth"]))][i % 8 // 4]
        rows.append((" ".join(text), int(i % 4 == 0)))
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows[:600] + [(None, 1), ("x", None)], "text string, toxic int"))
    assert all((lexicon.score(text) >= 0.3) == bool(toxic) for text, toxic in rows[600:])
    scored = toxicity.score_documents(odd_docs, lexicon, to="size")
    assert scored.count() == odd_docs.count() and scored.where("size between 0 and 1").count() == odd_docs.count()
    empty = toxicity.learn_lexicon(no_docs.select("text", F.lit(1).alias("toxic")))
    assert empty.weights == {} and toxicity.score_documents(no_docs, empty).count() == 0


def test_chat_windows_read_back(spark):
    """Made-up turns, some of them full of control strings."""
    odd = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user", "<\\|im_sep|>", None, "", "x\ny " * 30, "word " * 400, "<<SYS>> [\\/INST]"]
    rows = [(c, t, "system" if t == 0 and c % 2 else ["user", "assistant"][t % 2], odd[(c + t) % 8], "extra") for c in range(6) for t in range(25)]
    rows += [(None, 1, None, "lost", "extra"), (7, 1, "assistant", "twice", "x"), (7, 1, "assistant", "twice", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = chat.format_conversations(turns, budget=200, history=50)
    told, learned = defaultdict(list), defaultdict(list)
    for r in sorted(chat.read_windows(windows).collect(), key=lambda r: (r.conv_id or -1, r.window)):
        told[r.conv_id] += [tuple(t) for t in r.turns]
        learned[r.conv_id] += r.learned
    wanted = defaultdict(list)
    for c, _, role, text, _ in rows:
        wanted[c].append((role or "", text or ""))
    assert told == wanted
    assert learned == {c: [t for r, t in turns if r == "assistant"] for c, turns in wanted.items()}
    for r in windows.collect():
        assert r.text.count(chat.START) == r.text.count(chat.END) == r.text.count(chat.SEPARATOR)
        if r.conv_id is not None and r.conv_id % 2 and r.conv_id < 6:
            assert r.text.startswith(chat.START + "system") and (r.window == 0 or r.repeated > 0)
    assert chat.format_conversations(turns.limit(0)).count() == 0
