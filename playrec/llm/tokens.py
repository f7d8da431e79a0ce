"""Token ids of whole texts by the ``tokenizers`` library, at the price of distinct words.

The word tokenizer drops white space and never merges across it, so a text's ids are those of
its words in order. Each word is therefore encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Closes every document.
END_ID = 1
#: Words remembered by a worker.
WORD_CACHE = 1 << 19
#: Splits the words of one request; a special token, so it never merges with its neighbours.
_MARK = "<|startoftext|>"


class _Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


class WordTokenizer:
    """Encodes texts word by word with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id = self.tokenizer.token_to_id(_MARK)
        self._forget()

    def _forget(self) -> None:
        # The empty word stands for the end of a text.
        self.places = _Places({b"": 0})
        self.ids = np.array([END_ID], np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.starts, self.sizes = np.array([0], np.int32), np.array([1], np.int32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.ids.dtype)

    def _learn(self, new: list[bytes]) -> None:
        ids, starts, sizes = [self.ids], [self.starts], [self.sizes]
        held = len(self.ids)
        for k in range(0, len(new), 4096):
            some = self._encode(_MARK.join(word.decode("utf-8") for word in new[k : k + 4096]))
            marks = np.flatnonzero(some == self.mark_id)
            ends = np.append(marks, len(some)) - np.arange(len(marks) + 1)
            begins = np.append(0, ends[:-1])
            ids.append(np.delete(some, marks))
            starts.append((begins + held).astype(np.int32))
            sizes.append((ends - begins).astype(np.int32))
            held += len(ids[-1])
        self.ids, self.starts, self.sizes = map(np.concatenate, (ids, starts, sizes))

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, each text closed by ``END_ID``, and their counts.

        A null text is empty. A text that spells out a special token is encoded as a whole.
        """
        if len(self.places) > WORD_CACHE:
            self._forget()
        known = len(self.places)
        found: list[np.ndarray] = []
        whole: dict[int, np.ndarray] = {}
        for k, text in enumerate(texts):
            if text and "<|" in text:
                whole[k] = self._encode(text)
                text = None
            # Only A-Z change case here; the tokenizer's own lower-casing does the rest.
            words = text.encode("utf-8").lower().split() if text else []
            words.append(b"")
            found.append(np.fromiter(map(self.places.__getitem__, words), np.int32, len(words)))
        if len(self.places) > known:
            self._learn(list(islice(self.places, known, None)))
        if not found:
            return self.ids[:0], np.zeros(0, np.int64)
        place = np.concatenate(found)
        sizes = self.sizes[place]
        ends = np.cumsum(sizes, dtype=np.int64)
        moves = np.repeat(self.starts[place] - (ends - sizes), sizes)
        moves += np.arange(len(moves))
        ids = self.ids[moves]
        cuts = ends[np.cumsum([len(f) for f in found]) - 1]
        counts = np.diff(cuts, prepend=0)
        if whole:
            parts = np.split(ids, cuts[:-1])
            for k, own in whole.items():
                parts[k] = np.append(own, parts[k])
                counts[k] = len(parts[k])
            ids = np.concatenate(parts)
        return ids, counts


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, with the words it has met so far."""
    return WordTokenizer(path)


def encode_batches(
    batches: Iterator[pa.RecordBatch], path: str, max_chars: int = 1 << 20
) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Encode ``(id, text)`` batches in runs of at most ``max_chars`` characters or one text.

    Yields each run's ids, its token ids in one array and every text's token count.
    """
    tokenizer = word_tokenizer(path)
    for batch in batches:
        docs, texts, held = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            if held and held + len(text or "") > max_chars:
                yield docs, *tokenizer.encode(texts)
                docs, texts, held = [], [], 0
            docs.append(doc)
            texts.append(text)
            held += len(text or "")
        if docs:
            yield docs, *tokenizer.encode(texts)
