"""Nearest neighbours among factor vectors, by trees of random planes.

Each tree cuts the vectors at medians into leaves of similar size, and only vectors of one leaf are compared. Near
vectors share a leaf in most trees, so a few trees together find nearly all true neighbours, and the work
grows with the number of vectors, not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 12
#: Vectors of a leaf, and the most vectors sampled to place the planes.
LEAF = 2000
SAMPLE = 1 << 16
#: Vectors compared with their leaf at once.
BLOCK = 512
#: Equal vectors are spread by this much, so that a leaf never fills up with copies. No similarity changes by more.
JITTER = 1e-6


def _unit(features: pa.Array) -> np.ndarray:
    rows = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), -1)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class PlaneTree:
    """Planes of random direction, one direction a level, each at the median of the vectors that reach it."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, depth: int, seed: int):
        directions = np.random.default_rng(seed).normal(size=(depth, sample.shape[1]))
        self.directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        self.seed = seed
        self.medians: list[np.ndarray] = []
        at = np.zeros(len(sample), np.int64)
        for level in range(depth):
            seen = self._along(sample, ids, level)
            order = np.lexsort((seen, at))
            size = np.bincount(at, minlength=1 << level)
            middle = np.minimum(np.cumsum(size) - size + size // 2, len(sample) - 1)
            self.medians.append(seen[order][middle])
            at = 2 * at + (seen >= self.medians[level][at])

    def _along(self, vectors: np.ndarray, ids: np.ndarray, level: int) -> np.ndarray:
        mixed = (ids.astype(np.uint64) + np.uint64(self.seed * 64 + level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return vectors @ self.directions[level] + (mixed >> np.uint64(40)) * (JITTER / (1 << 24))

    def leaf(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        for level, medians in enumerate(self.medians):
            at = 2 * at + (self._along(vectors, ids, level) >= medians[at])
        return at


def nearest_by_cosine(vectors: DataFrame, k: int = 5, trees: int = TREES, leaf: int = LEAF, seed: int = 42) -> DataFrame:
    """``id, position, other_id, similarity``: the ``k`` other vectors with the highest cosine, best first.

    ``vectors`` has one row per ``id`` with an array ``features``. Vectors of zeros have no direction and are
    left out. The search is approximate; with at most ``leaf`` vectors it compares all of them.
    """
    vectors = vectors.where(F.exists("features", lambda x: x != 0)).select(F.col("id").cast("bigint").alias("id"), "features")
    total = vectors.count()
    keep = max(1, -(-total // SAMPLE))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(keep)) == 0).limit(2 * SAMPLE).toArrow().combine_chunks()
    depth = max(0, min(math.ceil(math.log2(max(total, 1) / leaf)), int(math.log2(max(sample.num_rows, 1) / 16))))
    planes = []
    if sample.num_rows:
        points, ids = _unit(sample.column("features").combine_chunks()), sample.column("id").to_numpy()
        planes = [PlaneTree(points, ids, depth, seed + t) for t in range(trees if depth else 1)]

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, ids = _unit(batch.column("features")), batch.column("id").to_numpy()
                for number, tree in enumerate(planes):
                    where = pa.array(tree.leaf(points, ids))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), number)), where, batch.column("id"), batch.column("features")],
                        ["tree", "leaf", "id", "features"],
                    )

    def compare(rows: pa.Table) -> pa.Table:
        ids, points = rows.column("id").to_numpy(), _unit(rows.column("features").combine_chunks())
        most = min(k, len(ids) - 1)
        others, similarity = np.zeros((len(ids), most), np.int64), np.zeros((len(ids), most))
        for start in range(0, len(ids) if most else 0, BLOCK):
            alike = points[start : start + BLOCK] @ points.T
            row = np.arange(len(alike))
            alike[row, start + row] = -np.inf
            best = np.argpartition(alike, -most, axis=1)[:, -most:]
            others[start : start + BLOCK], similarity[start : start + BLOCK] = ids[best], alike[row[:, None], best]
        ends = pa.array(np.arange(len(ids) + 1) * most, pa.int32())
        return pa.table(
            {
                "id": ids,
                "other_id": pa.ListArray.from_arrays(ends, others.ravel()),
                "similarity": pa.ListArray.from_arrays(ends, np.clip(similarity.ravel(), -1, 1)),
            }
        )

    filed = vectors.mapInArrow(file_vectors, "tree bigint, leaf bigint, id bigint, features array<float>")
    near = filed.groupBy("tree", "leaf").applyInArrow(compare, "id bigint, other_id array<bigint>, similarity array<double>")
    found = F.flatten(F.collect_list(F.arrays_zip("similarity", "other_id")))
    # Several trees find the same pair; the last digits of its similarity may differ, and the first is the highest.
    ranked = (
        near.groupBy("id")
        .agg(F.sort_array(found, asc=False).alias("found"))
        .select("id", "found", F.posexplode(F.slice(F.array_distinct("found.other_id"), 1, k)).alias("at", "other_id"))
    )
    similarity = F.element_at("found.similarity", F.array_position("found.other_id", F.col("other_id")).cast("int"))
    return ranked.select("id", (F.col("at") + 1).cast("int").alias("position"), "other_id", similarity.alias("similarity"))
