"""The similarity join against comparing every pair, on made-up texts."""

import random

import numpy as np
import pytest

from playrec.llm import jaccard_join
from playrec.llm.jaccard_join import link_documents


def groups_by_brute_force(sets, percent):
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def shingle_set(text, size):
    words = text.lower().split()
    width = min(size, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (3, 90), (2, 50), (1, 100)])
def test_texts_of_all_lengths_with_shared_passages(spark, size, percent):
    rng = random.Random(percent)
    notice = [f"notice{k}" for k in range(60)]
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice((1, 4, 9, 25, 80, 400)))]
        if rng.random() < 0.5:
            words += notice[: rng.choice((10, 60))]
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(words))
            for _ in range(1 + len(words) // 100):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [shingle_set(t, size) for t in texts]
    found = {r[0]: (r[1], r[2]) for r in link_documents(docs, size=size, percent=percent).collect()}
    assert found == {k: (len(sets[k]), g) for k, g in enumerate(groups_by_brute_force(sets, percent))}


def test_an_id_with_two_texts_has_the_links_of_both(spark):
    shared = " ".join(f"w{k}" for k in range(20))
    own = " ".join(f"v{k}" for k in range(300))
    docs = spark.createDataFrame([(1, shared), (2, own), (2, shared)], "doc_id bigint, text string")
    assert {tuple(r) for r in link_documents(docs).collect()} == {(1, 16, 1), (2, 296, 1)}


def test_large_regions_are_split_by_pivots(monkeypatch):
    """Thirty families that share a passage: each is compared by itself, and no link is lost."""
    rng = np.random.default_rng(3)
    sets = []
    for family in range(30):
        base = np.r_[np.arange(40), 1000 * (family + 1) + np.arange(160)]
        for _ in range(30):
            changed = base.copy()
            changed[rng.integers(40, 200, 12)] = rng.integers(10**6, 10**9, 12)
            sets.append(np.unique(changed))
    compared = []
    compare = jaccard_join._Region.compare

    def noted(region, members):
        compared.append(len(members))
        compare(region, members)

    monkeypatch.setattr(jaccard_join._Region, "compare", noted)
    links = jaccard_join._Region(sets, 90).join()
    group = list(range(len(sets)))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == groups_by_brute_force([set(s.tolist()) for s in sets], 90)
    assert len(compared) > 1 and max(compared) <= jaccard_join.SMALL_REGION


def test_unrelated_documents_of_a_region_are_not_compared(monkeypatch):
    """Documents that share common shingles only, with a near copy of every tenth."""
    rng = np.random.default_rng(5)
    sets = [np.r_[np.arange(30), 1000 * (k + 1) + np.arange(170)] for k in range(400)]
    sets += [np.r_[s[:195], rng.integers(10**6, 10**9, 5)] for s in sets[::10]]
    compared = []
    common = jaccard_join._Region.common

    def noted(region, pivot, flat, starts):
        compared.append(len(starts))
        return common(region, pivot, flat, starts)

    monkeypatch.setattr(jaccard_join._Region, "common", noted)
    region = jaccard_join._Region(sets, 90)
    region.compare(np.arange(len(sets)))
    assert sorted(region.links) == [(10 * k, 400 + k) for k in range(40)]
    assert sum(compared) == 40


def test_equal_sets_are_stored_once(spark, monkeypatch):
    stored = []
    durable = jaccard_join.durable

    def noted(df):
        found = durable(df)
        if "shingles" in df.columns:
            stored.append(found.count())
        return found

    monkeypatch.setattr(jaccard_join, "durable", noted)
    rows = [(k, f"one text of {k % 3} that several documents repeat") for k in range(30)]
    found = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4))
    assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(k, k % 3) for k in range(30)}
    assert stored == [3]
