"""Byte-level BPE: encode and decode whole texts by a rank file, with recursive queries in DuckDB.

A split pattern cuts every text into words.  A task keeps the words it has seen; new ones become rows
of token and position in a DuckDB table.  A recursive query joins neighbours to the table of merges
and contracts every word's leftmost pair of the lowest rank until no pair is left.  Decoding joins
ids to their bytes and concatenates them in order.

Null texts count as empty and have no tokens, repeated rows stay, and all columns pass through.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
CACHE_WORDS = 1 << 18

LONG_WORD = 64

# Every row knows its right neighbour.  ``best`` packs the lowest merge of a word with its place, so the
# minimum is the leftmost pair of the lowest rank.  A word's last step holds its tokens.
ENCODE_SHORT = """
with recursive parts(word, pos, token, after, right_token, step) as (
    select word, pos, token, lead(pos) over w, lead(token) over w, 0 from start where size <= $long window w as (partition by word order by pos)
  union all
    select word, pos, if(pos = place, merged, token), if(pos = place, behind, after),
           case when pos = place then token_behind when after = place then merged else right_token end, step + 1
    from parts join (
        select word, best // 65536 as merged, best // 256 % 256 as place, best % 256 as gone, after as behind, right_token as token_behind
        from (select word, min(merged::bigint * 65536 + pos * 256 + after) as best from parts join merges on a = token and b = right_token group by word)
        join parts using (word) where pos = best % 256
    ) using (word)
    where pos <> gone
)
select word, list(token order by pos) as ids from parts semi join (select word, max(step) as step from parts group by word) using (word, step) group by word
"""

# In a long run of equal signs one pair at a time would take thousands of rounds.  Here a round takes all
# pairs of a word's lowest rank, from the left and without overlap, but none behind one whose new token
# may at once form a pair of lower rank with a neighbour.
ENCODE_LONG = """
with recursive parts(word, pos, token) using key (word, pos) as (
    select word, pos, token from start where size > $long
  union all
    select word, pos, case when taken then merged when gone then null else token end
    from (
        select *, coalesce(lag(taken) over (partition by word order by pos), false) as gone
        from (
            select *, least and (n - max(if(least, 0, n)) over before) % 2 = 1 and coalesce(sum(stops) over earlier, 0) = 0 as taken
            from (
                select p.*, p.merged is not distinct from lowest as least,
                       if(least and (p.merged in (select a from doubling) or l.merged is not null or r.merged is not null), 1, 0) as stops
                from (
                    select p.*, m.merged, min(m.merged) over (partition by word) as lowest
                    from (
                        select *, row_number() over w as n, lag(token) over w as left_token, lead(token) over w as right_token, lead(token, 2) over w as third_token
                        from parts where token is not null window w as (partition by word order by pos)
                    ) p left join merges m on m.a = p.token and m.b = p.right_token
                ) p
                left join early l on l.a = p.left_token and l.b = p.merged
                left join early r on r.a = p.merged and r.b = p.third_token
                where lowest is not null
            )
            window before as (partition by word order by pos rows unbounded preceding),
                   earlier as (partition by word order by pos rows between unbounded preceding and 1 preceding)
        )
    )
)
select word, list(token order by pos) as ids from parts where token is not null group by word
"""

# a word that is a token itself stays whole
START = """
create or replace temp table start as
    with whole as (select word, id from words join pieces using (hex))
    select word, 0 as pos, id as token, 1 as size from whole
  union all
    select word, pos, alphabet[byte + 1], size from signs anti join whole using (word), (select list(id order by hex) as alphabet from pieces where length(hex) = 2)
"""

DECODE = """
select text, unhex(array_to_string(list(hex order by pos), '')) as bytes
from (select text, unnest(ids) as id, generate_subscripts(ids, 1) as pos from encoded) join pieces using (id) group by text
"""


def read_ranks(path: str) -> pa.Table:
    """(hex, id) of every token in a rank file: lines of base64 bytes and rank."""
    with open(path, "rb") as lines:
        tokens = [line.split() for line in lines if line.strip()]
    return pa.table({"hex": [base64.b64decode(token).hex().upper() for token, _ in tokens], "id": pa.array([int(rank) for _, rank in tokens], pa.int32())})


class BytePairs:
    """Encodes and decodes with the tables of one vocabulary in a private in-memory database."""

    def __init__(self, ranks: pa.Table) -> None:
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB"})
        self.db.register("ranks", ranks)
        self.db.execute("create table pieces as from ranks")
        self.db.execute("""create table merges as
            select a.id as a, b.id as b, p.id as merged from (select *, unnest(range(2, length(hex), 2)) as cut from pieces) p
            join pieces a on a.hex = p.hex[:cut] join pieces b on b.hex = p.hex[cut + 1:]""")
        self.db.execute("create table early as select * from merges where merged < greatest(a, b)")
        self.db.execute("create table doubling as select a from early where a = b")

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > CACHE_WORDS:
            self.older, self.known = self.known, {}
        codes = [w.encode() for w in words]
        sizes = np.fromiter(map(len, codes), np.int32, len(codes))
        number = np.arange(len(codes), dtype=np.int32)
        pos = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.db.register("words", pa.table({"word": number, "hex": [code.hex().upper() for code in codes]}))
        self.db.register("signs", pa.table({"word": np.repeat(number, sizes), "pos": pos.astype(np.int32), "byte": np.frombuffer(b"".join(codes), np.uint8), "size": np.repeat(sizes, sizes)}))
        self.db.execute(START)
        for query in (ENCODE_SHORT, ENCODE_LONG):
            found = self.db.sql(query, params={"long": LONG_WORD}).to_arrow_table()
            if found.num_rows:
                ids = found["ids"].combine_chunks()
                values, ends = ids.flatten().to_numpy().astype("<i4").tobytes(), (np.cumsum(ids.value_lengths().to_numpy()) * 4).tolist()
                self.known.update(zip(map(words.__getitem__, found["word"].to_pylist()), [values[a:b] for a, b in zip([0, *ends], ends)]))

    def encode(self, texts: list[str], pattern: str) -> pa.Array:
        """The ids of every text, each match of the pattern encoded by itself."""
        find = regex.compile(pattern).findall
        cut = [find(t) for t in texts]
        new = set().union(*cut).difference(self.known)
        self.known.update([(w, self.older[w]) for w in new if w in self.older])
        new = [w for w in new if w not in self.known]
        if new:
            known = self.known
            self._learn(new)
            if known is not self.known:  # the cache turned over: words of these texts come back
                self.known.update([(w, known[w]) for w in set().union(*cut) if w in known])
        ids = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of every list of ids, which need not be whole characters."""
        self.db.register("encoded", pa.table({"text": pa.array(range(len(ids)), pa.int32()), "ids": ids}))
        found = self.db.sql(DECODE).to_arrow_table()
        texts = np.full(len(ids), -1)
        texts[found["text"].to_numpy()] = np.arange(found.num_rows)
        return pa.array([b"" if i < 0 else found["bytes"][i].as_py() for i in texts.tolist()], pa.binary())


_coders: dict[int, BytePairs] = {}


def _coder(ranks: pa.Table) -> BytePairs:
    """One instance per vocabulary and Python process, so that the next task still knows the words."""
    key = hash((tuple(ranks["hex"].to_pylist()), tuple(ranks["id"].to_pylist())))
    if key not in _coders:
        _coders.clear()
        _coders[key] = BytePairs(ranks)
    return _coders[key]


def _chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about CHUNK_BYTES in a column, and one row at least."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.binary_length(values) if pa.types.is_string(values.type) else pc.multiply(pc.list_value_length(values), 4)
        ends, start = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)), 0
        while start < batch.num_rows:
            limit = CHUNK_BYTES + (ends[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def encode_texts(docs: DataFrame, ranks: pa.Table, pattern: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Set the column ``ids`` to the token ids of a text column, as ``array<int>``."""
    docs = docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in _chunks(batches, text):
            yield batch.append_column(ids, coder.encode([t or "" for t in batch.column(text).to_pylist()], pattern))

    return docs.mapInArrow(run, docs.withColumn(ids, F.array().cast("array<int>")).schema)


def decode_ids(docs: DataFrame, ranks: pa.Table, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Set the column ``decoded`` to the bytes that a column of token ids stands for."""
    docs = docs.drop(decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in _chunks(batches, ids):
            yield batch.append_column(decoded, coder.decode(batch.column(ids)))

    return docs.mapInArrow(run, docs.withColumn(decoded, F.lit(b"")).schema)
