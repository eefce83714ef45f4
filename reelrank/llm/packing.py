"""Pack token streams into training sequences of several context sizes, without padding in between.

Documents are routed by length to a tier, the smallest context size that holds them.  Long
documents go to the longest windows; the gap behind each is filled from the shorter tiers,
cutting the last piece to fit.  What is left of the shorter tiers fills windows of its own size.
Every task packs the rows it reads, so texts are never shuffled, and holds a bounded pool.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices
from .tokens import CachedTokenizer

TIERS = (128, 256, 512, 1024)
ROUND_TOKENS = 1 << 20
CACHE_WORDS = 1 << 19  # packing follows other stages, whose workers still hold memory
PACKED = "sequence_id long, context int, step_group long, ids binary, segments array<struct<doc_id:long,start:long,length:long,offset:long,doc_tokens:long>>"
PACKED_ARROW = pa.schema([
    ("sequence_id", pa.int64()), ("context", pa.int32()), ("step_group", pa.int64()), ("ids", pa.binary()),
    ("segments", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                                     ("offset", pa.int64()), ("doc_tokens", pa.int64())]))),
])


class Packer:
    """Packs one task's documents.  A piece is (doc_id, ids, start); windows come out as (size, pieces)."""

    def __init__(self, tiers: Sequence[int] = TIERS) -> None:
        self.tiers = sorted(tiers)
        self.pools: dict[int, deque] = {t: deque() for t in self.tiers}
        self.waiting = dict.fromkeys(self.tiers, 0)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple[int, list]]:
        """Route a document; whole windows of the longest tier leave at once."""
        longest, start = self.tiers[-1], 0
        while len(ids) - start >= longest:
            yield longest, [(doc_id, ids, start, longest)]
            start += longest
        if start < len(ids):
            self._wait((doc_id, ids, start, len(ids) - start))

    def _wait(self, piece: tuple, front: bool = False) -> None:
        tier = next(t for t in self.tiers if piece[3] <= t)
        (self.pools[tier].appendleft if front else self.pools[tier].append)(piece)
        self.waiting[tier] += piece[3]

    def _take(self, tier: int, room: int) -> tuple:
        """The next piece of a tier, cut to ``room``; the rest waits at the front of its tier."""
        doc_id, ids, start, length = self.pools[tier].popleft()
        self.waiting[tier] -= length
        if length > room:
            self._wait((doc_id, ids, start + room, length - room), front=True)
        return doc_id, ids, start, min(length, room)

    def _window(self, size: int, tiers: Sequence[int]) -> tuple[int, list]:
        pieces, room = [], size
        while room and (tier := next((t for t in tiers if self.pools[t]), None)):
            pieces.append(self._take(tier, room))
            room -= pieces[-1][3]
        return size, pieces

    def pack(self) -> Iterator[tuple[int, list]]:
        """Pack what waits into full windows; less than one window per tier stays."""
        longest = self.tiers[-1]
        while self.pools[longest] and sum(self.waiting.values()) >= longest:
            # one long document, then the shorter tiers from the largest that fits, then other long ones
            first = self._take(longest, longest)
            rest = self._window(longest - first[3], [*self.tiers[-2::-1], longest])[1]
            yield longest, [first, *rest]
        for tier in self.tiers[:-1]:
            while self.waiting[tier] >= tier:
                yield self._window(tier, [tier])

    def finish(self) -> Iterator[tuple[int, list]]:
        """Pack everything; the last tokens leave in windows whose sizes are powers of two, so none is padded."""
        yield from self.pack()
        while left := sum(self.waiting.values()):
            yield self._window(min(self.tiers[-1], 1 << (left.bit_length() - 1)), self.tiers[::-1])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, tiers: Sequence[int] = TIERS, step_tokens: int = 1 << 16) -> DataFrame:
    """Tokenise (doc_id, text) and pack every token, an end id behind each document, into sequences.

    Returns one row per sequence: ``sequence_id``, ``context`` (its size), ``ids`` (little-endian
    unsigned 32-bit), ``segments`` (which tokens of which document lie where) and ``step_group``:
    sequences of one context size that together hold ``step_tokens`` tokens, so that every group
    is the same amount of work.  Null texts count as empty, null ids and repeated rows are packed
    like others, an empty table gives no sequence.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = CachedTokenizer.load(tokenizer_file, CACHE_WORDS), Packer(tiers)
        base, made, tokens = TaskContext.get().partitionId() << 33, 0, {}
        end = np.array([end_id], "<u4").tobytes()

        def rows(windows: list[tuple[int, list]]) -> pa.RecordBatch:
            nonlocal made
            out: dict[str, list] = {name: [] for name in ("sequence_id", "context", "step_group", "ids", "segments")}
            for size, pieces in windows:
                segments, parts, offset = [], [], 0
                for doc_id, ids, start, length in pieces:
                    segments.append({"doc_id": doc_id, "start": start, "length": length, "offset": offset, "doc_tokens": len(ids)})
                    parts.append(ids[start:start + length].tobytes())
                    offset += length
                out["sequence_id"].append(base + made)
                out["context"].append(size)
                out["step_group"].append(base + (tokens.get(size, 0) // step_tokens) * 64 + size.bit_length())
                out["ids"].append(b"".join(parts))
                out["segments"].append(segments)
                tokens[size] = tokens.get(size, 0) + size
                made += 1
            return pa.RecordBatch.from_pydict(out, schema=PACKED_ARROW)

        windows: list[tuple[int, list]] = []
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode_texts(batch.column(1).to_pylist())):
                windows.extend(packer.add(doc_id, np.frombuffer(ids + end, "<u4")))
            if sum(packer.waiting.values()) >= ROUND_TOKENS:
                windows.extend(packer.pack())
            if windows:
                yield rows(windows)
                windows = []
        windows.extend(packer.finish())
        for at in range(0, len(windows), 1024):
            yield rows(windows[at:at + 1024])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PACKED)
