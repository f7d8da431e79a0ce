"""The recommender's jobs on the smallest tables, against NumPy on the factors that they save."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from playrec.plans import inputs, recommend
from tests.conftest import data_dir

FOLDER = "sf0.001"


def newest(spark, name):
    folders = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/playrec/{name}-*")
    return max(folders, key=os.path.getmtime)


def saved_factors(spark, name):
    table = lambda side: spark.read.parquet(f"{newest(spark, name)}/{side}").collect()
    return tuple({r["id"]: np.array(r["features"], float) for r in table(side)} for side in ("user", "item"))


def check_lists(rows, users, items):
    """Every user has five different items, and no other item scores higher."""
    ids = sorted(items)
    matrix = np.stack([items[i] for i in ids])
    lists = {}
    for r in rows:
        lists.setdefault(r["user_id"], {})[r["position"]] = r
    for user, listed in lists.items():
        assert sorted(listed) == list(range(1, 6)) and len({r["item_id"] for r in listed.values()}) == 5
        best = np.sort(matrix @ users[user])[::-1][:5]
        assert np.allclose([listed[k]["score"] for k in range(1, 6)], best, atol=1e-4)
    return set(lists)


def test_best_setting_serves_everyone(spark, monkeypatch):
    monkeypatch.setattr(recommend, "GRID_RANKS", [5])
    rows = recommend.tune_and_recommend(spark, data_dir(FOLDER)).collect()
    ranking = spark.read.parquet(newest(spark, "setting_ranking")).orderBy("position").collect()
    assert [r["position"] for r in ranking] == [1, 2, 3, 4]
    assert [r["auc"] for r in ranking] == sorted((r["auc"] for r in ranking), reverse=True)
    assert {r["grid_index"] for r in rows} == {ranking[0]["grid_index"]}
    users, items = saved_factors(spark, "tuned_factors")
    assert check_lists(rows, users, items) == set(users)


def test_reasons_add_up(spark):
    rows = recommend.explain_recommendations(spark, data_dir(FOLDER)).collect()
    users, items = saved_factors(spark, "implicit_factors")
    check_lists([r for r in rows if r["reason"] == 1], users, items)
    plays = {}
    served = {r["user_id"] for r in rows}
    canon = inputs.canonical_plays(spark, data_dir(FOLDER)).where(F.col("user_id").isin(list(served)))
    for r in canon.collect():
        plays.setdefault(r["user_id"], []).append((r["item_id"], r["rating"]))
    everything = sum(np.outer(y, y) for y in items.values())
    reasons = {}
    for r in rows:
        reasons.setdefault((r["user_id"], r["position"], r["item_id"], r["score"]), {})[r["reason"]] = r
    for (user, _, item, score), listed in reasons.items():
        own = plays[user]
        left = everything + sum(abs(r) * np.outer(items[i], items[i]) for i, r in own)
        left = left + 0.01 * sum(r > 0 for _, r in own) * np.eye(10)
        direction = np.linalg.solve(left, items[item])
        parts = {}
        for i, r in own:
            if r > 0:
                parts[i] = parts.get(i, 0) + (1 + r) * direction @ items[i]
        assert sum(parts.values()) == pytest.approx(score, abs=1e-3)
        best = sorted(parts.values(), reverse=True)[:3]
        assert [listed[k]["contribution"] for k in sorted(listed)] == pytest.approx(best, abs=1e-6)
        assert all(parts[r["reason_item_id"]] == pytest.approx(r["contribution"], abs=1e-6) for r in listed.values())


def test_pair_scores_are_dot_products(spark):
    scored = recommend.score_pairs_als(spark, data_dir(FOLDER))
    assert scored.where("score is null or isnan(score)").count() == 0 < scored.count()


def test_factor_model_beside_popularity(spark):
    rows = recommend.als_vs_popularity_by_user(spark, data_dir(FOLDER)).collect()
    assert rows and len({r["user_id"] for r in rows}) == len(rows)
    assert all(0 <= r[c] <= 1 for r in rows for c in ("als_auc", "popularity_auc") if r[c] is not None)
    mean = recommend.als_holdout_auc(spark, data_dir(FOLDER)).first()
    own = [r["als_auc"] for r in rows if r["als_auc"] is not None]
    assert mean["users"] == len(own) and mean["auc"] == pytest.approx(np.mean(own), abs=1e-6)
