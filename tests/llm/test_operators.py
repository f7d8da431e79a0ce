"""Operators on small tables with nulls, repeats, ties and clashing column names."""

import random

import pytest

from playrec.llm.common import components
from playrec.llm.decontamination import find_leaks
from playrec.llm.jaccard_join import link_documents, shingles
from playrec.llm.language_id import fit_crf, label_documents
from playrec.llm.quality_rules import add_measures, fit_rules
from playrec.llm.sharding import assign_shards, link_equal_texts

SCHEMA = "doc_id bigint, text string, lang string, id string, row int, score int"


def sentence(rng, n, stem="word"):
    return " ".join(f"{stem}{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies that form chains, exact copies, and odd ones."""
    rng = random.Random(5)
    found = [None, "", " \n\t", "one", "one", "two words"]
    for _ in range(12):
        words = sentence(rng, 120).split()
        for _ in range(rng.randrange(1, 6)):
            found.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    return found + found[-3:]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", "x", 1, 2) for k, t in enumerate(texts)], SCHEMA)


def test_similar_documents_equal_brute_force(docs, texts):
    sets = [set(shingles(t, 3).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r[0]: (r[1], r[2]) for r in link_documents(docs, size=3, percent=90).collect()}
    assert found == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (80, 80)], "a bigint, b bigint")
    assert dict(components(links).collect()) == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_leaks_with_changed_values(spark):
    item = "A train leaves at 7 and rides 120 km before it meets the other train, how long does it ride"
    changed = item.replace("120 km", "95 miles").replace("7", "9")
    rows = [(1, f"Intro. {item} End."), (2, changed), (3, item[:30]), (4, None), (5, "")]
    found = find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id bigint, text string"),
    )
    assert {(r["doc_id"], r["item_id"], r["changed_values"] > 0) for r in found.collect()} == {(1, 10, False), (2, 10, True)}


def test_leaks_beside_a_variant_of_the_question(spark):
    item = "A train leaves at 7 and rides 120 km before it meets the other train, how long does it ride"
    variant = item.replace("120 km", "95 miles").replace("7", "9")
    padded = item.replace("before it", "before long it")
    rows = [(1, f"{item}. {variant}."), (2, f"{variant}. Then again. {item}."), (3, f"{variant}. {padded}.")]
    found = find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([(10, item)], "item_id bigint, text string"),
    )
    assert {(r["doc_id"], r["changed_values"]) for r in found.collect() if r["doc_id"] < 3} == {(1, 0), (2, 0)}
    assert found.count() == 3


def test_a_shared_opening_is_no_leak(spark):
    item = "Please work out the sum of 17 25 31 48 52 66 79 83 14 29 35 41 58"
    rows = [
        (1, "Please work out the sum of 3 4 apples and then go home before lunch. Then 1 2 3 4 5 6 7 8 9 10 11 12."),
        (2, f"Now: {item}."),
        (3, item.replace("48", "49")),
    ]
    found = find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([(10, item)], "item_id bigint, text string"),
    )
    assert {(r["doc_id"], r["coverage"], r["changed_values"]) for r in found.collect()} == {(2, 1.0, 0), (3, 1.0, 1)}


def test_leaks_of_short_questions_and_sums(spark):
    total = "What is 17 + 25 + 31 + 48 + 52 + 66 + 79 + 83?"
    rows = [(1, f"Well. Who wrote Hamlet? {total}"), (2, "Who wrote it? " + total.replace("48", "49")), (3, None), (4, "Who")]
    found = find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([(10, "Who wrote Hamlet?"), (11, total), (12, ""), (13, None)], "item_id bigint, text string"),
    )
    assert {tuple(r)[:2] + tuple(r)[3:] for r in found.collect()} == {(1, 10, 1.0, 0), (1, 11, 1.0, 0)}


def test_shards_are_even_and_keep_equal_texts(docs, texts):
    rows = assign_shards(docs, link_equal_texts(docs), shards=4).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality_measures_and_votes(spark):
    rng = random.Random(1)
    line = sentence(rng, 8)
    good = [" ".join(f"a{w} of" for w in sentence(rng, 40, "b").split()) for _ in range(60)]
    junk = [" ".join(w + "###" for w in sentence(rng, 60).split()) for _ in range(10)]
    rows = spark.createDataFrame(list(enumerate([f"{line}\n{line}\nend", None, *good, *junk])), "n_words bigint, text string")
    measured = add_measures(rows.withColumnRenamed("n_words", "id"))
    first, empty = measured.where("id < 2").orderBy("id").collect()
    assert (first["n_words"], first["n_dup_lines"], first["n_repeat_words"]) == (17, 1, 16)
    assert set(empty[2:]) == {0}
    kept = {r["id"] for r in measured.where(fit_rules(measured).kept()).select("id").collect()}
    assert kept == set(range(2, 62))


def test_good_votes_outweigh_one_weak_accusation(spark):
    # Made-up texts: clean ones, junk, looped ones, a short one with one repeated phrase and a long clean one.
    rng = random.Random(4)
    clean = lambda n: " ".join(f"a{w} of" for w in sentence(rng, n, "b").split())
    good = [clean(40) for _ in range(60)]
    junk = [" ".join(w + "###" for w in sentence(rng, 60).split()) for _ in range(10)]
    looped = ["\n".join([clean(10)] * 4) for _ in range(30)]
    phrase = clean(4)
    long = "\n".join([clean(20) for _ in range(107)] + [phrase] * 4)
    rows = [f"{phrase} {clean(24)} {phrase}", long, *good, *junk, *looped]
    measured = add_measures(spark.createDataFrame(list(enumerate(rows)), "id bigint, text string"))
    kept = {r["id"] for r in measured.where(fit_rules(measured).kept()).select("id").collect()}
    assert kept == set(range(62))


def test_languages_of_switching_text(spark):
    rng = random.Random(2)
    rows = [(k, sentence(rng, 40, s), s) for k in range(60) for s in ("alpha", "omega")]
    model = fit_crf(spark.createDataFrame(rows, "k int, text string, lang string"))
    odd = [sentence(rng, 30, "alpha") + " " + sentence(rng, 9, "omega"), None, "12 !", sentence(rng, 5, "omega")]
    found = label_documents(spark.createDataFrame([(t, 1) for t in odd], "text string, score int"), model)
    assert [r["lang_pred"] for r in found.collect()] == ["alpha", "und", "und", "omega"]


def test_languages_of_long_equal_and_unlabelled_texts(spark):
    # Made-up texts: one language has only long texts, one repeats a single text.
    rng = random.Random(4)
    rows = [(k, sentence(rng, 2000, "alpha"), "alpha") for k in range(20)]
    rows += [(k, "omega1 omega2 omega3", "omega") for k in range(3000)]
    schema = "k int, text string, lang string"
    labelled = spark.createDataFrame(rows, schema)
    texts = spark.createDataFrame([(sentence(rng, 30, s),) for s in ("alpha", "omega")], "text string")
    assert [r["lang_pred"] for r in label_documents(texts, fit_crf(labelled)).collect()] == ["alpha", "omega"]
    assert fit_crf(labelled.drop("k")).languages == ["alpha", "omega"]
    unlabelled = fit_crf(spark.createDataFrame([(1, "alpha1", None)], schema))
    assert {tuple(r)[1:] for r in label_documents(texts, unlabelled).collect()} == {("und", 0.0)}
