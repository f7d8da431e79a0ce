"""Exact similarity join of documents: Jaccard similarity of their word shingles.

Jaccard distance is a metric, so pivots and the triangle inequality can decide which
documents need comparing at all. The join works through ever smaller regions of that space:

1. **Lonely documents leave first.** A document may miss at most a share ``1 - t`` of its
   shingles in a partner. Shingles are counted over the whole corpus inside a slice of hash
   space that is larger than that share; a document with too many shingles nobody else has
   cannot have a partner.
2. **One-shingle pivots.** The set ``{s}`` is a point of the space, and only documents that
   hold ``s`` are nearer to it than distance 1. Whole documents would be useless as pivots
   here, as unrelated texts all lie at distance 1 from them. Each document belongs to the
   region of the first of its shingles, in an order that puts rare ones first, and is repeated
   in the regions of the next ones, as many as it may miss in a partner, so two linked documents
   always meet in a region.
3. **Voronoi regions of documents.** Regions that overlap form a family. Inside it, real
   documents far from each other serve as pivots: each document joins its nearest pivot's region,
   and also those of pivots at most twice the link distance further away. Documents far from all
   pivots form one more region. By the triangle inequality linked documents again share a region.
   Regions are split again until they are small or splitting saves nothing, then compared exactly,
   leaving out pairs that earlier links already connect.

Documents with equal shingle sets travel as one. A family too large for one task is cut into
blocks, and each pair of blocks is a region of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrec.llm.common import broadcast_if_small, components, durable, words

#: The leading part of hash space, as a multiple of the share of shingles that a partner may lack.
LEAD = 4
#: Shingles of a family that one task compares; larger families are cut into blocks.
BLOCK_SHINGLES = 1 << 22
#: A region of at most so many documents is compared directly.
SMALL_REGION = 256
PIVOTS = 8
#: Documents further than this from every pivot form a region of their own, with new pivots.
FAR = 0.5
WORD_CACHE = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class _WordHashes(dict):
    """64-bit hashes of words, remembered while they last in memory."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A text of fewer words than ``size`` is one shingle; a text without words has none.
    """
    found = words(text)
    if len(_HASHES) > WORD_CACHE:
        _HASHES.clear()
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    width = min(size, len(found))
    if not width:
        return hashes
    count = len(found) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + count]) * _MIX
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None]]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1), strict=True)


def _samples(size: int, slices: int):
    """Every document's set size and digest, and those of its shingles that lie in one slice of hash space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept = [], [], []
            for _, text in _texts([batch]):
                found = shingles(text.as_py(), size)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                kept.append(found[found % np.uint64(slices) == 0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(kept, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "sample"],
            )

    return run


def _full_sets(size: int):
    """Every document's shingle set and its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size).view(np.int64) for _, text in _texts([batch])]
            digests = [xxhash.xxh3_128_digest(found.tobytes()) for found in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(sets, pa.list_(pa.int64()))],
                ["id", "digest", "shingles"],
            )

    return run


class _Region:
    """Shingle sets of one region, and which of them are already connected."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        names, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.ends = np.cumsum(self.sizes)
        self.mark = np.zeros(len(names), np.int32)
        self.percent = percent
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def part(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members' shingles one after the other, and where each member's begin."""
        sizes = self.sizes[members]
        starts = np.cumsum(sizes) - sizes
        return self.flat[np.arange(sizes.sum()) + np.repeat(self.ends[members] - sizes - starts, sizes)], starts

    def common(self, pivot: int, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How many shingles each set shares with the pivot."""
        own = self.flat[self.ends[pivot] - self.sizes[pivot] : self.ends[pivot]]
        self.mark[own] = 1
        shared = np.add.reduceat(self.mark[flat], starts)
        self.mark[own] = 0
        return shared

    def compare(self, members: np.ndarray) -> None:
        """Link every pair that is similar enough, unless links already connect it.

        A partner holds at least one of any shingles that are more than a document may miss. So each document
        meets only those that share one of its rarest, and many unrelated ones may lie in a region.
        """
        flat, starts = self.part(members)
        sizes = self.sizes[members]
        # The holders of a shingle stand together, in the order of the members; documents meet later ones only.
        order = np.argsort(flat, kind="stable")
        holders = np.repeat(members, sizes)[order]
        later = np.empty(len(flat), np.int64)
        later[order] = np.arange(1, len(flat) + 1)
        ends = np.cumsum(np.bincount(flat))
        for k, pivot in enumerate(members[:-1]):
            if (self.group[members[k + 1 :]] == self.group[pivot]).all():
                continue
            first = later[starts[k] : starts[k] + sizes[k]]
            counts = ends[flat[starts[k] : starts[k] + sizes[k]]] - first
            rarest = np.argsort(counts, kind="stable")[: sizes[k] * (100 - self.percent) // 100 + 1]
            first, counts = first[rarest], counts[rarest]
            places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            others = np.unique(holders[places])
            others = others[self.group[others] != self.group[pivot]]
            if not len(others):
                continue
            shared = self.common(pivot, *self.part(others))
            either = self.sizes[others] + self.sizes[pivot] - shared
            for other in others[100 * shared >= self.percent * either]:
                if self.group[other] != self.group[pivot]:
                    self.links.append((pivot, other))
                    self.group[self.group == self.group[other]] = self.group[pivot]

    def pivots(self, members: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distances of the members to pivots, each of which is the member furthest from those before."""
        distance = np.ones((PIVOTS, len(members)))
        pivot = 0
        for k in range(PIVOTS):
            shared = self.common(members[pivot], flat, starts)
            distance[k] = 1 - shared / (self.sizes[members] + self.sizes[members[pivot]] - shared)
            pivot = distance[: k + 1].min(0).argmax()
        return distance

    def join(self) -> list[tuple[int, int]]:
        """Links that connect exactly the documents that similarity connects.

        Distances of two linked documents to any pivot differ by the link distance at most. So both
        lie in the region of the pivot nearest to one of them, widened by twice that distance, or,
        if one is far from all pivots, both lie in the region of those that are nearly as far.
        """
        regions = [np.argsort(self.sizes, kind="stable")]
        reach = 1 - self.percent / 100 + 1e-9
        while regions:
            members = regions.pop()
            if len(members) <= SMALL_REGION:
                self.compare(members)
                continue
            distance = self.pivots(members, *self.part(members))
            nearest, least = distance.argmin(0), distance.min(0)
            held = least <= FAR
            used = np.unique(nearest[held])
            parts = [members[held & (distance[k] <= least + 2 * reach)] for k in used]
            parts.append(members[least > FAR - reach])
            # Where nearly all are near each other, splitting saves no comparisons.
            if sum(len(part) ** 2 for part in parts) > 0.9 * len(members) ** 2:
                self.compare(members)
            else:
                regions += parts
        return self.links


def _region_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.asarray(s.values) for s in table["shingles"]]
        found = np.array(_Region(sets, percent).join(), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return run


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """Groups of documents whose one-shingle regions overlap: ``id``, ``component``.

    Shingles have one order for all documents: those of a leading part of hash space first, in it the
    rarest first. Two linked documents share the first of their common shingles in that order, and
    either has at most as many before it as it may miss. So a document with enough shingles in the
    leading part never needs its others, which are then neither sent nor counted.
    """
    leading = f"pmod(shingle, 100) < {LEAD * (100 - percent)}"
    held = (
        sets.withColumn("may_miss", F.expr(f"size(shingles) * {100 - percent} div 100"))
        .withColumn("lead", F.expr(f"filter(shingles, shingle -> {leading})"))
        .withColumn("whole", F.expr("size(lead) <= may_miss"))
        .withColumn("sent", F.expr("if(whole, shingles, lead)"))
        .select("id", "may_miss", "whole", F.size("sent").alias("n"), F.explode("sent").alias("shingle"))
    )
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    # Shingles without a second document come before the others of their part and need no region.
    needed = F.expr("may_miss + 1 - (n - size(found))")
    in_lead = F.expr("if(whole, size(filter(found, f -> not f.later)), 0)")
    rarest = (
        held.join(common, "shingle")
        .withColumn("later", F.expr(f"not ({leading})"))
        .groupBy("id", "may_miss", "whole", "n")
        .agg(F.sort_array(F.collect_list(F.struct("later", "documents", "shingle"))).alias("found"))
        .withColumn("take", F.greatest(needed, in_lead, F.lit(0)))
        .select("id", F.explode(F.expr("slice(found, 1, cast(take as int))")).alias("found"))
        .select("id", F.col("found.shingle").alias("shingle"))
    )
    regions = durable(rarest)
    first = regions.groupBy("shingle").agg(F.min("id").alias("b"))
    return components(regions.join(first, "shingle").select(F.col("id").alias("a"), "b"))


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per id: the id, ``n_shingles`` (its set's size) and ``component_id``, the
    smallest id reachable over links, itself included. Words are cut at ASCII white space, with
    A-Z in lower case. Texts that are null or have no words have no shingles and no links; rows
    without an id are left out. Equal rows count once; if an id has several texts, the links
    of all of them count and ``n_shingles`` is that of the largest.
    """
    named = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    named = named.where(F.col("id").isNotNull())
    # The counted slice of hash space must exceed the share a document may miss.
    slices = max(1, 100 * 10 // (16 * max(1, 100 - percent)))
    counted = durable(
        named.mapInArrow(_samples(size, slices), "id bigint, n_shingles bigint, digest binary, sample array<bigint>")
    )
    sizes = counted.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("texts"))
    alone = (
        counted.select("id", F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("holders"))
        .where("holders = 1")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    # The texts of a repeated id may differ, so its shingles cannot be set against one size.
    partnered = f"texts > 1 or 100 * (n_shingles - coalesce(alone, 0)) >= {percent} * n_shingles"
    met = durable(sizes.join(alone, "id", "left").where("n_shingles > 0").where(partnered).select("id"))
    # Of documents with equal sets, only the first is read again, so each set is made and stored once.
    texts = counted.join(broadcast_if_small(met), "id", "left_semi").select("id", "digest")
    first = durable(texts.groupBy("digest").agg(F.min("id").alias("id")))
    copies = texts.join(first.withColumnRenamed("id", "b"), "digest")
    distinct = durable(
        named.join(broadcast_if_small(first.select("id").distinct()), "id", "left_semi")
        .mapInArrow(_full_sets(size), "id bigint, digest binary, shingles array<bigint>")
    )
    if distinct.count() > first.count():
        # Ids that are repeated have brought back equal rows, or texts that others stand for.
        distinct = durable(distinct.join(first, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]))

    families = _families(distinct, percent)
    members = families.join(distinct.select("id", "shingles"), "id")
    weights = members.groupBy("component").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    regions = (
        members.join(weights, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .where("blocks = 1 or own <> other")
        .select(
            "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "id", "shingles"
        )
    )
    links = regions.groupBy("component", "x", "y").applyInArrow(_region_links(percent), "a bigint, b bigint")
    found = components(links.union(copies.select(F.col("id").alias("a"), "b")))
    return sizes.drop("texts").join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
