"""Language of every word, and from that of every document, by a linear-chain CRF.

Text often switches language: a quote, a slogan, a menu left in another tongue. Each word gets a score per
language from its prefixes, suffixes, character n-grams and the word itself (a hashed lexicon).
Learned transitions between the languages of neighbouring words carry over to words that fit several.
Forward-backward turns both into probabilities per word; their mean over the text is the document's.

Features are computed once per distinct word of a task, and the recursion steps through many documents at
once, one word of each at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrec.llm.common import words

UNKNOWN = "und"
#: Documents per language, and characters of each, from which a model is fitted.
SAMPLE_DOCS = 300
SAMPLE_CHARS = 4000
#: Features keep 16 bits of their hashes.
FEATURES = 1 << 16
EPOCHS = 4
BATCH_DOCS = 100
#: Characters of text that a task labels at a time.
RUN_CHARS = 1 << 20
#: Letters of the words whose scores a task remembers.
CACHE_BYTES = 1 << 21
WORDS_AT_ONCE = 1 << 15


_EDGES = b".,;:!?\"'()[]{}<>|*#$%&-_"


def has_letter(word: bytes) -> bool:
    return word.isalpha() or any(map(str.isalpha, word.decode("utf-8", "replace")))


def word_features(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words, one word after the other, and how many each has.

    Every word is marked at both ends and cut into runs of three and four bytes, so those at its
    ends are its prefixes and suffixes. One more feature stands for the word itself.
    """
    plain = [word.strip(_EDGES) for word in found]
    line = np.frombuffer(b"".join(b"^" + word + b"$" for word in plain) + b"\0\0\0", np.uint8).astype(np.uint32)
    three = line[:-3] * np.uint32(0x9E3779B1) + line[1:-2] * np.uint32(0x85EBCA6B) + line[2:-1] * np.uint32(0xC2B2AE35)
    four = (three ^ np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1) + line[3:] * np.uint32(0xD3A2646D)
    whole = np.array([zlib.crc32(word) for word in plain], np.uint32)
    sizes = np.array([len(word) for word in plain], np.int64)
    starts = np.cumsum(sizes + 2) - sizes - 2
    counts = 2 * sizes + 1
    ends = np.cumsum(counts)
    features = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
    features[ends - 1] = whole >> 16
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    source, target = np.repeat(starts, sizes) + within, np.repeat(ends - counts, sizes) + 2 * within
    features[target] = three[source] >> 16
    features[target + 1] = four[source] >> 16
    return features, counts


def word_scores(weights: np.ndarray, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the words' feature weights, scaled so that long words do not outweigh short ones."""
    return np.add.reduceat(weights[features], np.cumsum(counts) - counts) / np.sqrt(counts)[:, None]


@dataclass
class CrfModel:
    """Scores per hashed feature and language, and per pair of neighbouring languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def __post_init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        """Drop the scores of words seen so far."""
        self._cached = 0
        self._places: dict[bytes, int] = {}
        self._scores = np.zeros((0, len(self.languages) + 1), np.float32)

    def scores(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Every word's score per language; a last column tells whether it has letters."""
        if self._cached > CACHE_BYTES:
            self.forget()
        known, places = len(self._places), self._places
        found = [np.fromiter((places.setdefault(w, len(places)) for w in text), np.int32, len(text)) for text in texts]
        new = list(islice(places, known, None))
        if new:
            self._cached += sum(map(len, new))
            lettered = np.array([has_letter(word) for word in new], np.float32)[:, None]
            rows = [
                word_scores(self.weights, *word_features(new[k : k + WORDS_AT_ONCE]))
                for k in range(0, len(new), WORDS_AT_ONCE)
            ]
            # A word without letters fits every language.
            rows = np.hstack([np.concatenate(rows) * lettered, lettered])
            self._scores = np.concatenate([self._scores, rows.astype(np.float32)])
        return [self._scores[place] for place in found]

    def marginals(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """Probabilities of each word's language, by forward-backward over all texts at once."""
        order = sorted(range(len(scores)), key=lambda k: -len(scores[k]))
        lengths = np.array([len(scores[k]) for k in order])
        steps, width = int(lengths[0]) if len(order) else 0, len(self.languages)
        # Texts sorted by length: step t concerns the first active[t] of them.
        active = np.searchsorted(-lengths, -np.arange(steps), side="left")
        begins = np.r_[0, np.cumsum(active)].astype(np.int64)
        emit = np.empty((begins[-1], width), np.float32)
        places = [begins[: len(scores[k])] + row for row, k in enumerate(order)]
        for place, k in zip(places, order, strict=True):
            emit[place] = scores[k][:, :width]
        emit = np.exp(emit - emit.max(1, keepdims=True, initial=-1e30))
        moves = np.exp(self.transitions - self.transitions.max()).astype(np.float32)
        forward = np.empty_like(emit)
        for t in range(steps):
            now = slice(begins[t], begins[t + 1])
            before = forward[begins[t - 1] : begins[t - 1] + active[t]] @ moves if t else 1
            forward[now] = emit[now] * before
            forward[now] /= forward[now].sum(1, keepdims=True)
        backward = np.ones((active[0] if steps else 0, width), np.float32)
        for t in range(steps - 1, -1, -1):
            now = slice(begins[t], begins[t + 1])
            after = backward[: active[t]]
            forward[now] *= after
            forward[now] /= forward[now].sum(1, keepdims=True)
            after = (emit[now] * after) @ moves.T
            backward[: active[t]] = after / after.sum(1, keepdims=True)
        result: list[np.ndarray] = [np.empty(0)] * len(scores)
        for place, k in zip(places, order, strict=True):
            result[k] = forward[place]
        return result

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each text; words without letters have no say."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        scores = self.scores([words(text) for text in texts])
        labels = []
        for own, chances in zip(scores, self.marginals(scores), strict=True):
            lettered = own[:, -1] > 0
            if not lettered.any():
                labels.append((UNKNOWN, 0.0))
                continue
            mean = chances[lettered].mean(0)
            best = int(mean.argmax())
            labels.append((self.languages[best], min(1.0, float(mean[best]))))
        return labels


def fit_crf(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> CrfModel:
    """Fit a model on a sample of labelled texts: about ``SAMPLE_DOCS`` per language, chosen by a hash of their rows.

    Every language with a text is learned. Every word takes its document's language; long texts lend their
    first ``SAMPLE_CHARS`` characters. The transitions start from how rarely texts switch and are learned along with the features, by gradient
    ascent on the likelihood of the labels. Without labelled texts, the model knows no language.
    """
    rows = labelled.select(
        F.left(F.col(f"`{text_col}`"), F.lit(SAMPLE_CHARS)).alias("text"),
        F.col(f"`{lang_col}`").alias("lang"),
        F.xxhash64(*[F.col(f"`{c}`") for c in labelled.columns]).alias("hash"),
    ).where("lang is not null and text is not null")
    known = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min_by("text", "hash").alias("text")).collect()
    languages = sorted(r["lang"] for r in known)
    samples = {r["lang"]: [r["text"]] for r in known}
    # One more pass for all languages; twice the share needed, so that it rarely finds too few.
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(2 * SAMPLE_DOCS / r["n"])) for r in known], F.lit(0.0))
    chosen = rows.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000)
    for row in chosen.orderBy("hash").select("lang", "text").collect() if known else []:
        if len(samples[row["lang"]]) < SAMPLE_DOCS:
            samples[row["lang"]].append(row["text"])
    model = CrfModel(languages, np.zeros((FEATURES, len(languages)), np.float32), np.eye(len(languages)) * 3)
    truths: list[int] = []
    texts: list[np.ndarray] = []
    places: dict[bytes, int] = {}
    for k, lang in enumerate(languages):
        for text in samples[lang]:
            found = [places.setdefault(w, len(places)) for w in words(text) if has_letter(w)]
            if found:
                truths.append(k)
                texts.append(np.array(found))
    if not texts:
        return model
    features, counts = word_features(list(places))
    scale = 1 / np.sqrt(counts)[:, None]
    squares = np.full(model.weights.shape, 1e-6)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH_DOCS)):
            scores = word_scores(model.weights, features, counts)
            chances = model.marginals([scores[texts[k]] for k in batch])
            # Seen minus expected: pairs of neighbours for the transitions, words for the features.
            slope = np.zeros(scores.shape)
            for k, own in zip(batch, chances, strict=True):
                if len(own) > 1:
                    model.transitions -= 0.05 * (own[:-1].T @ own[1:]) / (len(own) - 1)
                    model.transitions[truths[k], truths[k]] += 0.05
                seen = -own
                seen[:, truths[k]] += 1
                np.add.at(slope, texts[k], seen)
            slope = np.repeat(slope * scale, counts, axis=0)
            step = np.stack([np.bincount(features, column, FEATURES) for column in slope.T], axis=1)
            squares += step**2
            model.weights += (0.5 * step / np.sqrt(squares)).astype(np.float32)
    return model


def label_documents(docs: DataFrame, model: CrfModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text.

    Null texts and texts without letters get ``und`` and 0. Columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    source = docs.select(*[F.col(f"`{c}`") for c in names])
    schema = ", ".join([*(f"`{c}` {t}" for c, t in source.dtypes), "lang_pred string", "score double"])
    column = names.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        try:
            for batch in batches:
                start = 0
                while start < batch.num_rows:
                    texts, held = [], 0
                    while start + len(texts) < batch.num_rows and (not texts or held < RUN_CHARS):
                        texts.append(batch.column(column)[start + len(texts)].as_py())
                        held += len(texts[-1] or "")
                    labels = own.label(texts)
                    part = batch.slice(start, len(texts))
                    added = [pa.array([v[0] for v in labels], pa.string()), pa.array([v[1] for v in labels], pa.float64())]
                    yield pa.RecordBatch.from_arrays([*part.columns, *added], [*names, "lang_pred", "score"])
                    start += len(texts)
        finally:
            # The worker outlives the task, and with it the model.
            own.forget()

    return source.mapInArrow(run, schema)
