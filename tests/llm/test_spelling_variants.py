"""Word forms compared with a search of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np

from playrec.llm.spelling_variants import LetterTree, count_words, group_variants, letter_counts, letter_grid


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def misspelt(rng: random.Random, word: str) -> str:
    k = rng.randrange(len(word))
    return rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("aeß") + word[k:], word[:k] + "x" + word[k + 1 :]])


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randrange(6, 12))) for _ in range(60)]
    texts = [None, "", "12 345", "Aaaaaaa aaaaaaa AAAAAAA"]
    for stem in stems:
        wrong = misspelt(rng, stem)
        texts.append(" ".join([stem] * rng.choice([3, 30, 60]) + [wrong, wrong, misspelt(rng, wrong)]))
    return texts * 2


def test_forms_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    n = Counter()
    for text in texts:
        n.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {tuple(r) for r in count_words(docs).collect()} == set(n.items())

    words = [w for w, c in n.items() if c >= 2 and len(w) >= 7]
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in words}
    assert {tuple(r) for r in group_variants(count_words(docs)).collect()} == want
    assert any(form.values())


def test_forms_are_followed_to_the_last(spark):
    rows = [("abcdefgh", 2), ("abcdefgx", 20), ("abcdefyx", 200), ("abcdezyx", 2000), ("unrelated", 5)]
    found = group_variants(spark.createDataFrame(rows, "word string, n bigint"))
    assert {r["word"]: r["root"] for r in found.collect()} == {**{w: "abcdezyx" for w, _ in rows[:4]}, "unrelated": "unrelated"}


def test_tree_misses_no_word_within_reach():
    rng = random.Random(1)
    words = sorted({"".join(rng.choice("abcdefg") for _ in range(8)) for _ in range(3000)})
    counts = letter_counts(letter_grid(words))
    whole, sampled = LetterTree(counts, 20), LetterTree(counts[::7], 20, whole=False)
    home = sampled.home(counts)
    close = np.bitwise_count(counts[:, None] ^ counts[None, :]) <= 2
    reached = np.zeros_like(close)
    for leaf, who in sampled.near(counts, 2):
        reached[np.ix_(who, home == leaf)] = True
    assert not (close & ~reached).any()
    reached[:] = False
    for leaf, who in whole.near(counts, 2):
        start, end = whole.spans[leaf][:2]
        reached[np.ix_(who, whole.order[start:end])] = True
    assert not (close & ~reached).any()


def test_no_words(spark):
    assert group_variants(count_words(spark.createDataFrame([(None,)], "text string"))).count() == 0
