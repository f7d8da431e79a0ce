"""Words that are one typing error apart, and the form that each misspelt word stands for.

A word becomes a vector of letter counts. One inserted or deleted letter moves it by 1 (in L1
distance), one replaced letter by 2, so the near words of a word lie in a small box around it. K-d trees
over these vectors find them, one pair of lengths at a time, and comparing the letters in order confirms them.

Planes fitted on a bounded sample of words cut the words of each length into cells, which are searched
in parallel, each by its own tree. The planes decide only where the work is done: every word is filed in one
cell and searches all cells that its box touches, so the result is exact for any sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrec.llm.common import durable

LETTERS = "A-Za-zÀ-ÿ"
#: Words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 300_000
#: Words of one length that are searched together, and the most words sampled to place the planes.
CELL = 50_000
SAMPLE = 1 << 16
LEAF = 48
#: Comparisons that are held in memory at once.
BLOCK = 1 << 21

# --------------------------------------------------------------------------------- words


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """``word, n``: all maximal runs of ``letters`` with A-Z in lower case, and how often each occurs.

    Null and empty texts have none. Tasks count before the shuffle, so a word that fills a third
    of the corpus arrives as a few partial counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[{letters}]+")
        capitals = {c: c + 32 for c in range(65, 91)}
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    found.update(runs.findall(text.as_py()))
                if len(found) >= COUNTED_AT_ONCE:
                    yield _counts(found, capitals)
                    found.clear()
        yield _counts(found, capitals)

    partial = docs.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[str], capitals: dict[int, int]) -> pa.RecordBatch:
    words = [w.translate(capitals) if not w.islower() else w for w in found]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


# --------------------------------------------------------------------------------- vectors and trees


def letter_grid(words: list[str]) -> np.ndarray:
    """Code points of words that all have the same length, one row per word."""
    width = len(words[0])
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, width)


def letter_counts(grid: np.ndarray) -> np.ndarray:
    """Letter counts as 64-bit numbers: letter x sets bit x from its first occurrence on, and bit 32 + x from its second.

    Letters share 32 places (a-z have their own) and counts stop at 2, so the number of
    differing bits never exceeds the true L1 distance: no near word can be missed.
    """
    place = (grid & 31).astype(np.uint64)
    once = np.zeros(len(grid), np.uint64)
    twice = np.zeros(len(grid), np.uint64)
    for column in place.T:
        bit = np.uint64(1) << column
        twice |= once & bit
        once |= bit
    return once | twice << np.uint64(32)


class LetterTree:
    """A K-d tree over letter counts. Each plane asks whether a letter occurs (twice), and each node has a box.

    A box holds the bits that all of its words have and those that any has. A tree fitted on a sample
    (``whole=False``) cannot know these for words outside it, so its boxes follow from the planes alone.
    """

    def __init__(self, counts: np.ndarray, leaf: int = LEAF, whole: bool = True):
        self.order = np.arange(len(counts))
        #: Per node: start and end in ``order``, low and high child (0 for a leaf).
        self.spans: list[list[int]] = []
        self.planes: list[np.uint64] = []
        self.boxes: list[tuple[np.uint64, np.uint64]] = []
        waiting = [(0, len(counts), None, (np.uint64(0), ~np.uint64(0)))]
        while waiting:
            start, end, slot, (every, some) = waiting.pop()
            if slot:
                self.spans[slot[0]][slot[1]] = len(self.spans)
            span = self.order[start:end]
            members = counts[span]
            if whole and len(members):
                every, some = np.bitwise_and.reduce(members), np.bitwise_or.reduce(members)
            node = len(self.spans)
            self.spans.append([start, end, 0, 0])
            self.planes.append(np.uint64(0))
            self.boxes.append((every, some))
            if end - start <= leaf or (members == members[0]).all():
                continue
            shares = np.unpackbits(members.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").mean(axis=0)
            plane = np.uint64(1) << np.uint64(np.abs(shares - 0.5).argmin())
            has = (members & plane) != 0
            middle = end - int(has.sum())
            self.order[start:end] = np.concatenate([span[~has], span[has]])
            self.planes[node] = plane
            waiting.append((start, middle, (node, 2), (every, some & ~plane)))
            waiting.append((middle, end, (node, 3), (every | plane, some)))

    def home(self, counts: np.ndarray) -> np.ndarray:
        """The leaf on whose side of every plane each vector lies."""
        at = np.zeros(len(counts), np.int64)
        children = np.array(self.spans)[:, 2:]
        planes = np.array(self.planes, np.uint64)
        while (inner := children[at, 0] > 0).any():
            side = ((counts & planes[at]) != 0).astype(np.int64)
            at = np.where(inner, children[at, side], at)
        return at

    def near(self, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the vectors (by position) that are at most ``reach`` away from its box."""
        waiting = [(0, np.arange(len(counts)))]
        while waiting:
            node, who = waiting.pop()
            every, some = self.boxes[node]
            mine = counts[who]
            who = who[np.bitwise_count((mine & ~some) | (~mine & every)) <= reach]
            _, _, low, high = self.spans[node]
            if low and len(who):
                waiting += [(low, who), (high, who)]
            elif len(who):
                yield node, who


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the equal starts and equal ends of two words together cover the shorter one."""
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= short.shape[1]


def near_pairs(tree: LetterTree, filed: np.ndarray, filed_counts: np.ndarray, seeking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (seeking, filed) of words that differ by one letter. Sought words are as long, or one letter shorter."""
    same = seeking.shape[1] == filed.shape[1]
    reach, confirm = (2, _one_replaced) if same else (1, _one_inserted)
    counts = letter_counts(seeking)
    for leaf, who in tree.near(counts, reach):
        start, end = tree.spans[leaf][:2]
        step = max(1, BLOCK // len(who))
        for at in range(start, end, step):
            there = tree.order[at : min(end, at + step)]
            close = np.bitwise_count(counts[who][:, None] ^ filed_counts[there][None, :]) <= reach
            a, b = np.nonzero(close)
            a, b = who[a], there[b]
            good = confirm(seeking[a], filed[b])
            if good.any():
                yield a[good], b[good]


# --------------------------------------------------------------------------------- Spark


def find_near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: for each of the distinct ``word, n`` rows, all words one letter away, in both directions."""
    total = words.count()
    keep = max(1, -(-total // SAMPLE))
    sampled = words.where(F.pmod(F.xxhash64("word"), F.lit(keep)) == 0).select("word").limit(2 * SAMPLE)
    by_length: dict[int, list[str]] = {}
    for row in sampled.toLocalIterator():
        by_length.setdefault(len(row[0]), []).append(row[0])
    trees = {n: LetterTree(letter_counts(letter_grid(ws)), max(1, CELL // keep), whole=False) for n, ws in by_length.items() if n}
    single = LetterTree(np.zeros(0, np.uint64), whole=False)

    def file_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word once for the cell it is filed in, and once for every cell that it must search."""
        for batch in batches:
            listed = np.array(batch.column("word").to_pylist(), object)
            n = batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in listed])
            for length in np.unique(lengths[lengths > 0]):
                mine = np.nonzero(lengths == length)[0]
                counts = letter_counts(letter_grid(listed[mine].tolist()))
                tree = trees.get(int(length), single)
                yield _filed(length, tree.home(counts), False, listed[mine], n[mine])
                for other, reach in ((length, 2), (length + 1, 1)):
                    for leaf, who in trees.get(int(other), single).near(counts, reach):
                        yield _filed(other, np.full(len(who), leaf), True, listed[mine[who]], n[mine[who]])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells one after the other: first the words filed in a cell, then those that search it."""
        filed = None
        for (_, _, seeks), rows in _groups(batches):
            if not seeks:
                filed = _Cell(rows)
            elif filed and filed.key == _key(rows, 0)[:2]:
                yield from filed.search(rows)

    filed = words.select("word", "n").mapInArrow(file_words, "length int, leaf int, seeks boolean, word string, n bigint")
    cells = filed.repartition("length", "leaf").sortWithinPartitions("length", "leaf", "seeks")
    return cells.mapInArrow(search, "word string, near string, near_n bigint")


def _filed(length: int, leaf: np.ndarray, seeks: bool, words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    size = len(words)
    columns = [np.full(size, length, np.int32), leaf.astype(np.int32), np.full(size, seeks), pa.array(words, pa.string()), n]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "leaf", "seeks", "word", "n"])


def _key(rows: pa.RecordBatch | pa.Table, at: int) -> tuple[int, int, bool]:
    return tuple(rows.column(k)[at].as_py() for k in range(3))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, bool], pa.Table]]:
    """Sorted rows by length, leaf and role. Words that seek come in parts, so that no cell has to hold them all."""
    key, parts, size = None, [], 0
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            here = _key(batch, start)
            end = start + 1
            if _key(batch, batch.num_rows - 1) == here:
                end = batch.num_rows
            else:
                same = np.ones(batch.num_rows - start, bool)
                for k in range(3):
                    same &= batch.column(k).to_numpy(zero_copy_only=False)[start:] == here[k]
                end = start + int(same.argmin())
            if parts and (here != key or (here[2] and size >= CELL)):
                yield key, pa.Table.from_batches(parts)
                parts, size = [], 0
            key = here
            parts.append(batch.slice(start, end - start))
            size += end - start
            start = end
    if parts:
        yield key, pa.Table.from_batches(parts)


class _Cell:
    """The words filed in one cell, ready to be searched."""

    def __init__(self, rows: pa.Table):
        self.key = _key(rows, 0)[:2]
        self.words = rows.column("word").combine_chunks()
        self.n = rows.column("n").to_numpy()
        self.grid = letter_grid(self.words.to_pylist())
        self.counts = letter_counts(self.grid)
        self.tree = LetterTree(self.counts)

    def search(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Pairs of a word that seeks and a near one filed here; also the reverse if they differ in length."""
        sizes = pc.utf8_length(rows.column("word")).to_numpy()
        for size in np.unique(sizes):
            mine = rows.filter(pa.array(sizes == size))
            words, n = mine.column("word").combine_chunks(), mine.column("n").to_numpy()
            found = list(near_pairs(self.tree, self.grid, self.counts, letter_grid(words.to_pylist())))
            if not found:
                continue
            a, b = (np.concatenate(side) for side in zip(*found, strict=True))
            left, right = words.take(pa.array(a)), self.words.take(pa.array(b))
            yield pa.RecordBatch.from_arrays([left, right, pa.array(self.n[b])], ["word", "near", "near_n"])
            if size < self.key[0]:
                yield pa.RecordBatch.from_arrays([right, left, pa.array(n[a])], ["word", "near", "near_n"])


def group_variants(counted: DataFrame, least_letters: int = 7, least_n: int = 2, ratio: int = 10) -> DataFrame:
    """The form of every word that is long and frequent enough, from the ``word, n`` rows of a corpus.

    A word's ``form`` is the most frequent word one letter away (ties: the first in code-point
    order), if that is at least ``ratio`` times as frequent; else null. ``root`` is where following forms ends,
    the word itself if it has none. ``n_near`` counts the words one letter away; ``form_n`` is the form's ``n``.
    An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    words = durable(counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_n)).select("word", "n"))
    # The smallest of (-n, word) is the most frequent near word, and among equals the first.
    best = find_near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = durable(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = _last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word -> root`` links to their ends, doubling the steps each round.

    Frequencies grow along every link, so there are no cycles and few rounds.
    """
    links = durable(links)
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = durable(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        links = longer.select("word", "root")
        if longer.where("further is not null").isEmpty():
            return links
