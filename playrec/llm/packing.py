"""Vector best-fit packing of tokenised documents into training sequences.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are placed from the longest down. Among the open sequences that can
take a piece under all three capacities, the one whose weighted residual has the smallest norm
afterwards gets it.

Pieces of one length are interchangeable, and so are sequences with the same room. So the
packing is planned on the histogram of lengths, whose size does not depend on the number of
documents, and Spark then gives every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrec.llm.common import durable, running_offsets
from playrec.llm.tokens import encode_batches

MAX_TOKENS = 4096


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each residual counts when choosing one."""

    tokens: int = MAX_TOKENS
    documents: int = MAX_TOKENS
    attention: int = MAX_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def plan_packing(histogram: dict[int, int], capacity: Capacity) -> np.ndarray:
    """Places for ``histogram[length]`` pieces of every length.

    Returns one row per run of pieces: length, first rank, number of pieces, the first piece's
    sequence and the offset there. The following pieces of a run go to the following sequences,
    at the same offset.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    scale = np.array(capacity.weights) / full
    # Groups of equal open sequences: their room, the first sequence and how many there are.
    room, first, count = np.empty((0, 3)), np.empty(0, np.int64), np.empty(0, np.int64)
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        need = np.array([length, 1, length**2], float)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacity")
        open_ = (count > 0) & (room[:, 0] > 0)
        room, first, count = room[open_], first[open_], count[open_]
        rank, left = 0, histogram[length]
        while left:
            fits = np.flatnonzero((room >= need).all(1) & (count > 0))
            if len(fits):
                group = fits[np.linalg.norm((room[fits] - need) * scale, axis=1).argmin()]
            else:
                group, new = len(count), -(-left // int((full // need).min()))
                room, first, count = np.vstack([room, full]), np.r_[first, sequences], np.r_[count, new]
                sequences += new
            used = min(left, int(count[group]))
            runs.append((length, rank, used, first[group], capacity.tokens - room[group, 0]))
            # The sequences that took a piece become a group with less room.
            room = np.vstack([room, room[group] - need])
            first, count = np.r_[first, first[group]], np.r_[count, used]
            first[group] += used
            count[group] -= used
            rank, left = rank + used, left - used
    return np.array(runs, np.int64).reshape(-1, 5)


def _cut_pieces(path: str, max_tokens: int):
    """Tokenise documents and cut those that are too long for one sequence.

    ``nth`` numbers the pieces of one length within a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for docs, tokens, counts in encode_batches(batches, path):
            rows, at = [], 0
            for doc, total in zip(docs, counts.tolist(), strict=True):
                own = tokens[at : at + total].astype("<u4")
                at += total
                for piece, start in enumerate(range(0, total, max_tokens)):
                    part = own[start : start + max_tokens]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    seen[len(part)] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    return run


def _place(runs: np.ndarray):
    """Look up each piece's sequence and offset by its length and rank."""
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    length, first_rank, _, sequence, offset = runs.T
    keys = np.rec.fromarrays([length, first_rank], names="length,rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            wanted = np.rec.fromarrays([batch.column("length").to_numpy(), rank], names="length,rank")
            row = np.searchsorted(keys, wanted, side="right") - 1
            places = [pa.array(sequence[row] + rank - first_rank[row]), pa.array(offset[row])]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + places,
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: Capacity | None = None,
) -> DataFrame:
    """Pack every document into sequences, one result row per piece.

    Columns: the id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``sequence_id`` and ``offset``,
    the place in that sequence. Only documents longer than a sequence are cut. A document is its
    token ids and one closing id, so a null or empty text is one id long. Equal rows are packed
    once each; an empty table gives no rows. ``tokenizer`` is a tokenizer file, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    capacity = capacity or Capacity()
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = durable(
        docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
            _cut_pieces(path, capacity.tokens),
            "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint",
        )
    )
    per_task = durable(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")))
    lengths = per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()
    runs = plan_packing({r["length"]: r["n"] for r in lengths}, capacity)
    earlier = running_offsets(per_task, ["task"], "n", per=["length"]).drop("n")
    ranked = pieces.join(earlier, ["task", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("offset")).alias("rank")
    )
    placed = ranked.mapInArrow(
        _place(runs),
        "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )
    return placed.withColumnRenamed("id", id_col)
