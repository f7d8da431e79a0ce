"""Nearest neighbours and fold-in against direct numpy computations."""

import numpy as np
import pytest
from playrec.operators import evaluation as ev
from playrec.operators.similarity import nearest_by_cosine
from playrec.plans import recommend
from playrec.plans import reference_sql as ref
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark


def share_found(rows, ids, points, k=5):
    """Share of rows at least as similar as the true k-th neighbour, after checking what must always hold."""
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    place = {i: n for n, i in enumerate(ids)}
    lists = {}
    for r in rows:
        lists.setdefault(r[0], []).append(r)
    good = 0
    for i, found in lists.items():
        alike = points @ points[place[i]]
        found.sort(key=lambda r: r[1])
        assert [r[1] for r in found] == list(range(1, min(k, len(ids) - 1) + 1))
        others = [r[2] for r in found]
        assert i not in others and len(set(others)) == len(others)
        sims = [r[3] for r in found]
        assert sims == sorted(sims, reverse=True) and max(np.abs(sims)) <= 1
        assert np.allclose(sims, [alike[place[o]] for o in others], atol=1e-6)
        alike[place[i]] = -2
        good += sum(s >= np.sort(alike)[-len(found)] - 1e-5 for s in sims)
    assert set(lists) == set(ids)
    return good / len(rows)


def test_neighbours_of_spread_clustered_and_equal_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 10))
    points = np.concatenate([
        rng.normal(size=(2000, 10)), centres[rng.integers(0, 30, 2000)] + 0.1 * rng.normal(size=(2000, 10)),
        np.repeat(rng.normal(size=(1, 10)), 2000, axis=0),
    ]).astype(np.float32)
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(9999, [0.0] * 10)]
    vectors = spark.createDataFrame(rows, "id int, features array<float>").repartition(4)
    found = nearest_by_cosine(vectors, leaf=500).collect()
    assert share_found(found, range(6000), points.astype(float)) > 0.97


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors(spark, count):
    vectors = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(count)], "id int, features array<float>")
    assert nearest_by_cosine(vectors).count() == count * (count - 1)


def test_similar_artists_job(spark):
    where = data_dir("sf0.001")
    rows = [(r["item_id"], r["position"], r["similar_item_id"], r["similarity"]) for r in recommend.similar_artists(spark, where).collect()]
    played = {r[0] for r in duck(where).sql(ref.ARTIST_PLAY_TOTALS).fetchall()}
    assert {r[0] for r in rows} <= played and len(rows) > 4 * len(played)


def test_newcomers_get_the_best_items_of_their_factors(spark):
    where = data_dir("sf0.001")
    rows = recommend.recommend_new_listeners(spark, where).collect()
    newcomers = {r[0] for r in duck(where).sql("SELECT DISTINCT user_id FROM listener_requests").fetchall()}
    lists = {}
    for r in sorted(rows, key=lambda r: r["position"]):
        lists.setdefault(r["user_id"], []).append(r["score"])
    assert lists and set(lists) <= newcomers
    assert all(len(s) == 5 and s == sorted(s, reverse=True) for s in lists.values())


def test_list_quality_counts_every_user_alike(spark):
    rows = [(1, 10, "train"), (1, 11, "validation"), (1, 12, "validation"), (1, 12, "validation"), (2, 10, "train")]
    rows += [(3, 13, "validation"), (4, 10, "train"), (4, 14, "validation")]
    split = spark.createDataFrame(rows, "user_id int, item_id int, split string")
    picks = spark.createDataFrame([(1, 12), (1, 99), (3, 13)], "user_id int, item_id int")
    assert tuple(ev.list_quality(split, picks, 5).first()) == (2, 0.1, 0.25)
    assert tuple(ev.list_quality(split.where("false"), picks, 5).first()) == (0, None, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_holdout_hits_of_popular_artists(spark, folder):
    found = recommend.top5_holdout_hits(spark, data_dir(folder))
    columns = ["users", "popularity_precision", "popularity_recall"]
    assert rows_of_spark(found.select(*columns)) == rows_of_duck(duck(data_dir(folder)), ref.POPULAR_HOLDOUT_HITS, columns)
    assert all(0 <= v <= 1 for v in found.select("als_precision", "als_recall").first())
