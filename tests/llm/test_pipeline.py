"""Every stage of the pipeline on made-up documents with odd rows and clashing columns."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, score int, n_words int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    clean = lambda: " ".join(f"a{rng.randrange(400)}b of" for _ in range(60))
    texts = [clean() for _ in range(40)]
    texts += [texts[0], None, "", "12 34", "### $$$ " * 40]
    return [(k, t, "en" if k % 3 else None, "web", 7, 8) for k, t in enumerate(texts)]


@pytest.mark.parametrize("name,stage", pipeline.STAGES[:3])
def test_stages_keep_columns_and_clean_documents(spark, rows, name, stage):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r["doc_id"]: tuple(r) for r in kept.collect()}
    assert all(found[k] == rows[k] for k in found)
    assert set(range(40)) <= set(found)
    gone = {"language": {41, 42, 43}, "quality": {41, 42, 43, 44}, "near duplicates": {40}}[name]
    assert gone.isdisjoint(found)


def test_stages_of_an_empty_corpus(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES[:3]:
        assert stage(spark, docs, "").count() == 0


def test_unlabelled_corpus_is_kept(spark, rows):
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], SCHEMA)
    assert pipeline.keep_known_languages(spark, docs, "").count() == len(rows)
