"""Token ids in compressed files: an adaptive context-mixing range coder.

Ids are cut into blocks that share nothing: every block starts with fresh statistics and has
its own checksum, so it can be read alone. Within a block, two tables guess the next id, one
from the last two ids (order 2) and one from the last id (order 1). The order that has been right
before makes the guess, and the records of both orders are mixed into the chance that it holds.
An id that was not guessed is coded by order-0 statistics of its magnitude. A range coder turns
both decisions into bits.

Numpy steps through many blocks at once, one id of each at a time; encoder and decoder run the
same steps. Segments of whole documents hold the blocks, and Spark stores the segments as rows of
a Parquet table, which works on any storage that Spark can reach.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.llm.common import running_offsets
from playrec.llm.tokens import encode_batches

BLOCK_IDS = 2048
#: A segment closes after the document that brings it to so many ids.
SEGMENT_IDS = 1 << 22
_MAGIC = b"TIDS"
_HEADER = struct.Struct("<4sIII")  # magic, documents, blocks, checksum of the directory
_SLOTS = 1024  # guesses of one order in a block
_GROUPS = 17  # magnitudes of an id below 2^16
_SCALE = 12  # bits of a probability
_LOW_HALF = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


class _RangeCoder:
    """One range coder per block. Each narrows a 64-bit interval and moves 32 bits at a time."""

    def __init__(self, blocks: int, steps: int, data: np.ndarray | None):
        self.low = np.zeros(blocks, np.uint64)
        self.range = np.full(blocks, 2**64 - 1, np.uint64)
        self.reads = data is not None
        self.data = data if self.reads else np.zeros((blocks, 2 * steps + 2), np.uint32)
        self.at = np.full(blocks, 2 * self.reads)
        if self.reads:
            self.code = data[:, 0].astype(np.uint64) << _HALF | data[:, 1]

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self.low += start
        self.range = size
        short = np.flatnonzero(size <= _LOW_HALF)
        if len(short):
            cut, at = self.low[short], self.at[short]
            # The upper half must be settled before it leaves; an interval across its edge is cut.
            kept = np.minimum(size[short], np.uint64(2**32) - (cut & _LOW_HALF))
            if self.reads:
                self.code[short] = self.code[short] << _HALF | self.data[short, at]
            else:
                self.data[short, at] = cut >> _HALF
            self.at[short] = at + 1
            self.low[short], self.range[short] = cut << _HALF, kept << _HALF

    def finish(self) -> None:
        rows = np.arange(len(self.low))
        self.data[rows, self.at] = self.low >> _HALF
        self.data[rows, self.at + 1] = self.low & _LOW_HALF
        self.at += 2


def _code(blocks: int, steps: int, ids: np.ndarray | None, data: np.ndarray | None) -> tuple[np.ndarray, _RangeCoder]:
    """Encode ``ids`` (steps x blocks), or decode them from ``data``."""
    coder = _RangeCoder(blocks, steps, data)
    rows = np.arange(blocks)
    out = np.zeros((steps, blocks), np.int64) if ids is None else ids
    if ids is not None:
        groups = np.frexp(ids + 1.0)[1].astype(np.int64) - 1
        rests = (ids + 1 - (1 << groups)).astype(np.uint64)
    # Each slot holds an order's guess and, in the last two bits, how often it has been right.
    slots = np.zeros((2, blocks * _SLOTS), np.int32)
    # The chance that the guess holds, by each order's record.
    chances = np.full((2, blocks * 4), 1 << (_SCALE - 3), np.int64)
    counts = np.ones((_GROUPS, blocks), np.int32)
    by_group = counts.reshape(-1)
    last = before = np.zeros(blocks, np.int64)
    for step in range(steps):
        places = rows * _SLOTS + ((last * 0x9E3B + before * 0x6A5D) >> 3 & _SLOTS - 1), rows * _SLOTS + (last & _SLOTS - 1)
        two, one = slots[0].take(places[0]), slots[1].take(places[1])
        records = rows * 4 + (two & 3), rows * 4 + (one & 3)
        guess = np.where(two & 3, two, one) >> 2
        chance = chances[0].take(records[0]) + chances[1].take(records[1])
        size = (coder.range >> np.uint64(_SCALE + 1)) * chance.astype(np.uint64)
        hit = out[step] == guess if ids is not None else coder.code - coder.low < size
        coder.narrow(np.where(hit, 0, size), np.where(hit, size, coder.range - size))

        ends = counts.cumsum(0, dtype=np.int32)
        unit = coder.range // ends[-1].astype(np.uint64)
        if ids is None:
            offset = coder.code - coder.low
            group = (ends <= (offset // unit).astype(np.int32)).sum(0)
        else:
            group = groups[step]
        np.minimum(group, _GROUPS - 1, out=group)
        place = group * blocks + rows
        share = by_group.take(place)
        start = unit * (ends.reshape(-1).take(place) - share).astype(np.uint64)
        one_id = unit * share.astype(np.uint64) >> group.astype(np.uint64)
        if ids is None:
            rest = (offset - start) // one_id
            out[step] = np.where(hit, guess, rest.astype(np.int64) + (1 << group) - 1)
        else:
            rest = rests[step]
        coder.narrow(np.where(hit, 0, start + one_id * rest), np.where(hit, coder.range, one_id))
        by_group[place] = share + np.where(hit, 0, 16)

        now = out[step]
        for k, slot in ((0, two), (1, one)):
            right = slot >> 2 == now
            slots[k][places[k]] = now << 2 | np.where(right, np.minimum((slot & 3) + 1, 3), 0)
            old = chances[k].take(records[k])
            chances[k][records[k]] = old + ((np.where(hit, 4000, 96) - old) >> 4)
        if step % 256 == 255:
            # Older ids count half, which also bounds the sums.
            counts += 1
            counts >>= 1
        before, last = last, now
    if ids is not None:
        coder.finish()
    return out, coder


def encode_segment(docs: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: a directory of documents and blocks, then the blocks.

    ``counts`` splits ``ids`` among ``docs``. Ids must be below 2^16 - 1.
    """
    if len(ids) and int(ids.max()) >= 2**16 - 1:
        raise ValueError("token ids must be below 65535")
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, np.int64)
    padded[: len(ids)] = ids
    steps = min(BLOCK_IDS, len(ids))
    _, coder = _code(blocks, steps, np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS)[:, :steps].T), None)
    parts = [coder.data[k, :n].astype("<u4").tobytes() for k, n in enumerate(coder.at)]
    directory = docs.astype("<i8").tobytes() + counts.astype("<u4").tobytes()
    directory += b"".join(struct.pack("<II", len(p), zlib.crc32(p)) for p in parts)
    return _HEADER.pack(_MAGIC, len(docs), blocks, zlib.crc32(directory)) + directory + b"".join(parts)


def decode_segment(data: bytes, only: range | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A segment's documents, their counts and all ids, or the ids of the blocks in ``only``.

    Raises ``ValueError`` if a part that is read does not match its checksum.
    """
    magic, n_docs, blocks, check = _HEADER.unpack_from(data)
    body = _HEADER.size + 12 * n_docs + 8 * blocks
    if magic != _MAGIC or zlib.crc32(data[_HEADER.size : body]) != check:
        raise ValueError("damaged segment directory")
    docs = np.frombuffer(data, "<i8", n_docs, _HEADER.size)
    counts = np.frombuffer(data, "<u4", n_docs, _HEADER.size + 8 * n_docs).astype(np.int64)
    sizes, checks = np.frombuffer(data, "<u4", 2 * blocks, body - 8 * blocks).reshape(-1, 2).T
    starts = body + np.cumsum(sizes, dtype=np.int64) - sizes
    chosen = range(blocks) if only is None else only
    words = np.zeros((len(chosen), int(sizes.max(initial=0)) // 4 + 2), np.uint32)
    for row, k in enumerate(chosen):
        part = data[starts[k] : starts[k] + sizes[k]]
        if zlib.crc32(part) != checks[k]:
            raise ValueError(f"damaged block {k}")
        words[row, : sizes[k] // 4] = np.frombuffer(part, "<u4")
    total = int(counts.sum())
    out, _ = _code(len(chosen), min(BLOCK_IDS, total), None, words)
    ids = out.T.reshape(-1)
    if len(chosen) and chosen[-1] == blocks - 1:
        ids = ids[: total - chosen[0] * BLOCK_IDS]
    return docs, counts, ids.astype(np.uint16)


def _segments(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, nth = TaskContext.get().partitionId(), 0
        docs, counts, parts, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            data = encode_segment(np.array(docs, np.int64), np.concatenate(counts), np.concatenate(parts))
            columns = [pa.array([file], pa.int32()), pa.array([nth], pa.int32()), pa.array([held], pa.int64())]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([data], pa.binary())], ["file", "segment", "n_ids", "data"]
            )

        for own, ids, sizes in encode_batches(batches, path):
            docs += own
            counts.append(sizes)
            parts.append(ids)
            held += len(ids)
            if held >= SEGMENT_IDS:
                yield close()
                nth += 1
                docs, counts, parts, held = [], [], [], 0
        if docs:
            yield close()

    return run


def write_token_files(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> None:
    """Encode every text and write the ids to ``folder`` in ascending id order.

    Each document ends with the closing id, so a null or empty text is one id long. Rows without
    an id are left out, as they have no place in the order; equal rows are written once each.
    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.where("id is not null").repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_segments(path), "file int, segment int, n_ids bigint, data binary").write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            docs, counts, ids = decode_segment(data.as_py())
            ends = np.cumsum(counts)
            wide = ids.astype("<u4")
            checks = [zlib.crc32(wide[e - n : e].tobytes()) for e, n in zip(ends, counts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(ends - counts + offset), pa.array(counts), pa.array(checks, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"],
            )


def describe_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Decode all files of ``folder``: every document's place, token count and checksum.

    ``start`` counts the ids of all earlier documents, ``ids_crc32`` covers the document's ids as
    little-endian 32-bit integers.
    """
    stored = spark.read.parquet(folder)
    files = running_offsets(stored.groupBy("file").agg(F.sum("n_ids").alias("n_ids")), ["file"], "n_ids")
    files = files.select("file", F.col("offset").alias("before"))
    segments = running_offsets(stored.select("file", "segment", "n_ids"), ["segment"], "n_ids", per=["file"])
    places = segments.join(files, "file").select("file", "segment", (F.col("before") + F.col("offset")).alias("offset"))
    found = stored.select("file", "segment", "data").join(places, ["file", "segment"]).select("offset", "data")
    return found.mapInArrow(
        _documents, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    ).withColumnRenamed("id", id_col)
