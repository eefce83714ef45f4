"""Token files: every id in the fewest bits its vocabulary needs, with random access to documents.

A file holds the packed ids of its documents, each beginning at a whole byte, then three arrays of
64-bit integers (document id, first byte, number of tokens) and last a footer of four: documents,
tokens, bits per id and the format's mark.  Reading tokens a to b of a document takes one seek and
one vectorised unpacking.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.folders import fs_for

from .tables import slices, written
from .tokens import CachedTokenizer

MARK = int.from_bytes(b"TOKENS01", "little")
NULL_ID = np.iinfo(np.int64).min
_READ_BYTES = 1 << 22


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``bits`` bits of every id, lowest first, filled up to a whole byte at the end."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int, first_bit: int = 0) -> np.ndarray:
    """``count`` ids from packed ``data``, beginning at ``first_bit``."""
    octets = np.frombuffer(data, np.uint8)[first_bit // 8:-(-(first_bit + count * bits) // 8)]
    out = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = octets.reshape(count, bits // 8)
    else:
        single = np.unpackbits(octets, bitorder="little")[first_bit % 8:first_bit % 8 + count * bits]
        out[:, :-(-bits // 8)] = np.packbits(single.reshape(count, bits), axis=1, bitorder="little")
    return out.view("<u4").ravel()


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> tuple[DataFrame, int]:
    """(doc_id, ids, n_tokens) with packed ids and ``end_id`` behind every text, and the bits per id."""
    bits = max(CachedTokenizer.load(tokenizer_file).tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = CachedTokenizer.load(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            found = [np.frombuffer(ids + end, "<u4") for ids in tokenizer.encode_texts(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([pack_ids(ids, bits) for ids in found], pa.binary()), pa.array(map(len, found), pa.int64())],
                names=["doc_id", "ids", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, n_tokens long"), bits


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, file_tokens: int = 1 << 25) -> DataFrame:
    """Write (doc_id, text) as token files in ascending order of doc_id, nulls first.

    Returns the written list of files (file_no, path, n_docs, n_tokens, start), where ``start`` counts
    the tokens of all files before.  Only files in the list count: a task that runs twice leaves an
    unlisted copy.  Null texts count as empty, so every row has at least its end id; repeated rows are
    written like others; an empty table gives no file.
    """
    encoded, bits = encode_documents(docs, tokenizer_file, end_id)
    encoded = written(encoded, "token-ids")
    files = -(-(encoded.agg(F.sum("n_tokens")).first()[0] or 1) // file_tokens)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, out, at, index = TaskContext.get().partitionId(), None, 0, []
        for batch in slices(batches, 4096):
            if out is None:
                path = f"{folder}/{file_no:06d}-{uuid4().hex}.tokens"
                fs, inner = fs_for(path)
                fs.create_dir(inner.rpartition("/")[0], recursive=True)
                out = fs.open_output_stream(inner)
            ids = batch.column(1)
            sizes = np.array([len(x.as_buffer()) for x in ids], np.int64)
            index.append(np.stack([batch.column(0).fill_null(NULL_ID).to_numpy(zero_copy_only=False),
                                   at + np.cumsum(sizes) - sizes, batch.column(2).to_numpy()]))
            for x in ids:
                out.write(x.as_buffer())
            at += int(sizes.sum())
        if out is None:
            return
        table = np.concatenate(index, axis=1).astype("<i8")
        n_docs, n_tokens = table.shape[1], int(table[2].sum())
        out.write(table.tobytes())
        out.write(np.array([n_docs, n_tokens, bits, MARK], "<i8").tobytes())
        out.close()
        yield pa.RecordBatch.from_pylist([{"file_no": file_no, "path": path, "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = encoded.repartitionByRange(files, "doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", "ids")
    listed = written(ordered.mapInArrow(write, "file_no long, path string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return listed.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_document(path: str, position: int, start: int = 0, count: int | None = None) -> np.ndarray:
    """Tokens ``start`` to ``start + count`` of the document at ``position`` in a file, without reading the rest."""
    fs, inner = fs_for(path)
    with fs.open_input_file(inner) as file:
        n_docs, _, bits, _ = _footer(file)
        at = file.size() - 32 - 24 * n_docs
        first, length = (int(np.frombuffer(file.read_at(8, at + 8 * (k * n_docs + position)), "<i8")[0]) for k in (1, 2))
        count = min(length - start, length if count is None else count)
        begin, end = start * bits, (start + count) * bits
        data = file.read_at(-(-end // 8) - begin // 8, first + begin // 8)
        return unpack_ids(data, bits, count, begin % 8)


def _footer(file: pa.NativeFile) -> tuple[int, int, int, int]:
    footer = np.frombuffer(file.read_at(32, file.size() - 32), "<i8").tolist()
    if footer[3] != MARK:
        raise ValueError("not a token file, or one that was not finished")
    return tuple(footer)


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ids are little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, inner = fs_for(row["path"])
                with fs.open_input_file(inner) as file:
                    yield from documents(file, row["start"])

    def documents(file: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
        n_docs, _, bits, _ = _footer(file)
        end = file.size() - 32 - 24 * n_docs
        doc_ids, first, length = np.frombuffer(file.read_at(24 * n_docs, end), "<i8").reshape(3, n_docs)
        limits = np.append(first, end)
        starts = start + np.cumsum(length) - length
        at = 0
        while at < n_docs:
            to = max(at + 1, int(np.searchsorted(limits, limits[at] + _READ_BYTES, side="right")) - 1)
            data = memoryview(file.read_at(int(limits[to] - limits[at]), int(limits[at])))
            ids = [unpack_ids(data[limits[k] - limits[at]:limits[k + 1] - limits[at]], bits, int(length[k])).tobytes() for k in range(at, to)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[at:to], mask=doc_ids[at:to] == NULL_ID), pa.array(starts[at:to]), pa.array(length[at:to]), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])
            at = to

    # a stated number of partitions, since Spark merges small ones otherwise: one task a file
    return files.repartitionByRange(max(1, files.count()), "file_no").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
