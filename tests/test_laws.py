"""Laws of registered jobs whose exact rows are open (batch boundaries, model picks)."""

import pytest

from playrec.plans import events, listening, recommend
from playrec.plans import reference_sql as ref
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_offset_ranges_cover_each_offset_once(spark, folder):
    where = data_dir(folder)
    ranges = events.batch_offset_ranges(spark, where).collect()
    assert ranges and min(r["batch_id"] for r in ranges) == 0
    by_partition = {}
    for r in ranges:
        assert r["messages"] == r["until_offset"] - r["from_offset"]
        by_partition.setdefault((r["topic"], r["partition"]), []).append(r)
    offsets = duck(where).sql('SELECT topic, "partition", "offset" FROM topic_log').fetchall()
    want = {}
    for t, p, o in offsets:
        want.setdefault((t, p), set()).add(o)
    assert set(by_partition) == set(want)
    for key, rows in by_partition.items():
        rows.sort(key=lambda r: r["batch_id"])
        covered = []
        for a, b in zip(rows, rows[1:]):
            assert a["until_offset"] <= b["from_offset"]
        for r in rows:
            covered += range(r["from_offset"], r["until_offset"])
        assert sorted(covered) == sorted(want[key])


def test_fallback_serves_popular_artists_to_unknown_listeners(spark):
    where = data_dir("odd")
    rows = recommend.recommend_with_popularity_fallback(spark, where).collect()
    popular = {(r["position"], r["item_id"], r["name"]) for r in listening.popularity_top5_named(spark, where).collect()}
    con = duck(where)
    known = {r[0] for r in con.sql(ref._with(ref._PLAYS, ref._ALIASES) + "SELECT DISTINCT user_id FROM canon").fetchall()}
    requested = {r[0] for r in con.sql("SELECT DISTINCT user_id FROM listener_requests").fetchall()}
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) <= requested
    for user, picks in by_user.items():
        sources = {p["source"] for p in picks}
        assert len(sources) == 1
        if user in known:
            assert sources == {"model"}
            assert all(1 <= p["position"] <= 5 and p["score"] is not None for p in picks)
        else:
            assert sources == {"popular"}
            assert {(p["position"], p["item_id"], p["name"]) for p in picks} == popular
    assert requested - known <= set(by_user)


def _dot(a, b):
    from pyspark.sql import functions as F

    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


@pytest.mark.parametrize("job", ["implicit", "explicit"])
def test_factor_tables_cover_the_input_with_finite_values(spark, job):
    from pyspark.sql import functions as F

    from playrec.plans import cleaning

    where = data_dir("sf0.001")
    run = recommend.train_implicit_factors if job == "implicit" else recommend.train_explicit_factors
    table = run(spark, where).persist()
    canon = cleaning.canonicalize_plays(spark, where)
    users = {r[0] for r in table.where("side = 'user'").select("id").collect()}
    items = {r[0] for r in table.where("side = 'item'").select("id").collect()}
    assert users == {r[0] for r in canon.select("user_id").distinct().collect()}
    assert items == {r[0] for r in canon.select("item_id").distinct().collect()}
    bad = table.where(
        (F.size("features") != 10) | F.exists("features", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    )
    assert bad.count() == 0
    if job == "explicit":
        u = table.where("side = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
        i = table.where("side = 'item'").select(F.col("id").alias("item_id"), F.col("features").alias("vf"))
        pred = canon.join(u, "user_id").join(i, "item_id").withColumn("p", _dot("uf", "vf"))
        mean = canon.agg(F.avg("rating")).first()[0]
        rmse = pred.agg(F.sqrt(F.avg((F.col("p") - F.col("rating")) ** 2))).first()[0]
        base = canon.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
        assert rmse < base
