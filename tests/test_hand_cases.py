"""Small hand-built inputs with known answers, odd rows included."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from playrec.operators import aliases as alias_ops
from playrec.operators import cleaning, evaluation, listening


def lines(spark, values, with_line_no=False):
    if with_line_no:
        return spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_play_lines(spark):
    # Made-up log lines for the test, many deliberately malformed.
    good = ["1 10 3", "1 10 3  ", "1 10 0", "1 10 -2", "+1 010 7"]
    bad = {
        "1  10 3": "field_count",
        " 1 10 3": "field_count",
        "1 10": "field_count",
        "1 10 3 4": "field_count",
        "1\t10\t3": "field_count",
        "1 10 2.5": "not_integer",
        "1 10 3\r": "not_integer",
        "1 x 3": "not_integer",
        "1 2147483648 3": "out_of_range",
        "": "empty",
    }
    tagged = cleaning.tag_play_lines(lines(spark, good + list(bad)))
    plays = sorted(tuple(r) for r in cleaning.valid_rows(tagged, cleaning.PLAY_COLUMNS).collect())
    assert plays == sorted([(1, 10, 3.0), (1, 10, 3.0), (1, 10, 0.0), (1, 10, -2.0), (1, 10, 7.0)])
    got = {r["line"]: r["reason"] for r in cleaning.rejected_rows(tagged).collect()}
    assert got == bad


def test_catalog_lines(spark):
    # Made-up catalogue lines for the test, several deliberately malformed.
    values = [
        "10\t  Glass Harbour ",
        "11\tSide\tProject",
        "12\t",
        "+13\t夜航",
        "14",
        "x\tName",
        "\tName",
        " 15\tName",
        "2147483648\tName",
        "",
        "16\tA",
        "16\tB",
        "17\tNo-break ",
    ]
    got = sorted(
        (r["item_id"], r["name"]) for r in cleaning.clean_catalog(lines(spark, values, True)).collect()
    )
    assert got == sorted([
        (10, "Glass Harbour"),
        (11, "Side\tProject"),
        (12, ""),
        (13, "夜航"),
        (16, "A"),
        (16, "B"),
        (17, "No-break "),
    ])


def test_alias_lines_and_map(spark):
    # Made-up alias lines for the test, several deliberately malformed.
    values = ["9\t8", "9\t8\textra", "\t8", "", "9", "9\t", "x\t8", "\t", "5\t2", "5\t1", "7\t6 "]
    tagged = cleaning.tag_alias_lines(lines(spark, values, True))
    good = sorted((r["alias_id"], r["canonical_id"]) for r in cleaning.parse_aliases(lines(spark, values, True)).collect())
    assert good == [(5, 1), (5, 2), (9, 8), (9, 8)]
    rejected = {r["line"]: r["reason"] for r in cleaning.rejected_rows(tagged).collect()}
    assert rejected == {"9": "field_count", "9\t": "field_count", "x\t8": "not_integer", "7\t6 ": "not_integer"}
    mapping = {r["alias_id"]: r["canonical_id"] for r in cleaning.alias_map(cleaning.parse_aliases(lines(spark, values, True))).collect()}
    assert mapping == {9: 8, 5: 1}


def test_one_hop_no_merge_and_popularity(spark):
    plays = spark.createDataFrame([(1, 9, 2.0), (1, 8, 3.0), (1, 7, 4.0)], "user_id int, item_id int, rating double")
    mapping = spark.createDataFrame([(9, 8), (8, 7)], "alias_id int, canonical_id int")
    canon = cleaning.canonicalize(plays, mapping)
    assert sorted((r["user_id"], r["item_id"], r["rating"]) for r in canon.collect()) == [
        (1, 7, 3.0), (1, 7, 4.0), (1, 8, 2.0)
    ]
    pairs = spark.createDataFrame([(1, 7, 1), (1, 8, 1), (1, 99, 0)], "user_id int, item_id int, label int")
    scored = evaluation.popularity_scorer(canon)(pairs)
    assert {r["item_id"]: r["score"] for r in scored.collect()} == {7: 7.0, 8: 2.0, 99: 0.0}


def brute_chains(mapping):
    out = {}
    for a in mapping:
        visited, cur, hops = {a}, mapping[a], 1
        while cur in mapping and cur not in visited:
            visited.add(cur)
            cur, hops = mapping[cur], hops + 1
        cyclic = cur in visited
        out[a] = (None if cyclic else cur, hops, cyclic)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_alias_chains_match_brute_force(spark, seed):
    import random

    rnd = random.Random(seed)
    mapping = {a: rnd.randrange(0, 60) for a in rnd.sample(range(60), 40)}
    mapping[100] = 100  # a self-loop
    mapping[101], mapping[102] = 102, 101  # a two-id cycle
    mapping[103] = 101  # a tail into that cycle
    df = spark.createDataFrame(list(mapping.items()), "alias_id int, canonical_id int")
    got = {r["alias_id"]: (r["final_id"], r["hops"], r["cyclic"]) for r in alias_ops.resolve_chains(spark, df).collect()}
    assert got == brute_chains(mapping)


def test_auc_hand_case(spark):
    rows = [
        (1, 1, 0.9), (1, 1, 0.5), (1, 0, 0.5), (1, 0, 0.1),
        (2, 1, 0.2), (2, 0, 0.2),
        (3, 1, 0.7),
        (4, 0, 0.3),
    ]
    scored = spark.createDataFrame(rows, "user_id int, label int, score double")
    per_user = {r["user_id"]: r["auc"] for r in evaluation.auc_per_user(scored).collect()}
    assert per_user == {1: 0.75, 2: 0.0}
    mean = evaluation.mean_auc(evaluation.auc_per_user(scored)).first()
    assert mean["auc"] == pytest.approx(0.375) and mean["users"] == 2
    empty = evaluation.mean_auc(evaluation.auc_per_user(scored.where("user_id > 2"))).first()
    assert empty["auc"] is None and empty["users"] == 0


def test_nan_scores_never_count(spark):
    scored = spark.createDataFrame(
        [(1, 1, float("nan")), (1, 1, 0.4), (1, 0, 0.5), (1, 0, None)], "user_id int, label int, score double"
    )
    r = evaluation.auc_per_user(scored).first()
    assert (r["auc"], r["positives"], r["negatives"]) == (0.0, 1, 1)


def test_grid_ties_rank_higher_index_first(spark):
    results = spark.createDataFrame([(0, 0.7), (1, 0.9), (2, 0.9)], "grid_index int, auc double")
    order = [r["grid_index"] for r in evaluation.rank_models(results).orderBy("position").collect()]
    assert order == [2, 1, 0]


def h(*parts):
    return int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:8], 16)


def brute_negatives(positives_by_user, n_items, seed=42):
    out = {}
    for u, pos in positives_by_user.items():
        got = []
        for d in range(n_items):
            if len(got) >= len(pos):
                break
            item = h("neg", seed, u, d) % n_items
            if item not in pos:
                got.append((d, item))
        out[u] = got
    return out


@pytest.mark.parametrize("n_items,p,factor,slack", [(200, 120, 2, 16), (1000, 400, 1, 0), (50, 50, 2, 16)])
def test_sampler_matches_one_draw_at_a_time(spark, n_items, p, factor, slack):
    # Item ids equal their index; user 7 holds p distinct held-out items, user 8 just one.
    positives_by_user = {7: set(range(0, 2 * p, 2)) & set(range(n_items)), 8: {3}}
    rows = [(u, i, 1.0, "validation") for u, items in positives_by_user.items() for i in items]
    rows += [(9, i, 1.0, "train") for i in range(n_items)]
    split = spark.createDataFrame(rows, "user_id int, item_id int, rating double, split string")
    universe = evaluation.item_universe(split)
    assert universe.count() == n_items
    neg = evaluation.sample_negatives(
        spark, split, universe, seed=42, chunk=64, budget_factor=factor, budget_slack=slack
    )
    got = {}
    for r in neg.orderBy("user_id", "draw").collect():
        got.setdefault(r["user_id"], []).append((r["draw"], r["item_id"]))
    want = {u: v for u, v in brute_negatives(positives_by_user, n_items).items() if v}
    assert got == want


def test_seeded_hash_value(spark):
    from playrec.functions.hashing import seeded_hash

    v = spark.range(1).select(seeded_hash(42, 1, 2).alias("h")).first()["h"]
    assert v == h(42, 1, 2) == 251622353


def test_item_index_is_dense_across_buckets(spark):
    ids = [-70000, -1, 0, 5, 65535, 65536, 131072, 2147483647]
    split = spark.createDataFrame([(1, i, 1.0, "train") for i in ids], "user_id int, item_id int, rating double, split string")
    got = sorted((r["item_id"], r["item_index"]) for r in evaluation.item_universe(split).collect())
    assert got == [(i, k) for k, i in enumerate(sorted(ids))]


def test_power_of_two_buckets(spark):
    df = spark.createDataFrame([(float(x),) for x in [-3, 0, 1, 2, 3, 4, 7, 8, 1023, 1024, 2**31 - 1]], "rating double")
    got = [r["b"] for r in df.select(listening.power_of_two_bucket(F.col("rating")).alias("b")).collect()]
    assert got == [-1, -1, 0, 1, 1, 2, 2, 3, 9, 10, 30]


def test_encode_then_decode_round_trip(spark):
    import datetime as dt

    from playrec.operators import events

    utc = dt.timezone.utc
    # Made-up queued clicks: nulls, a NaN count, a pre-1970 time and a duplicate record.
    rows = [
        (1, "user", "aa11", "IOS", 3.0, dt.datetime(2026, 5, 4, 0, 0, 7, 999999, tzinfo=utc)),
        (2, "user", "aa11", "IOS", 3.0, dt.datetime(2026, 5, 4, 0, 0, 7, 999999, tzinfo=utc)),
        (3, "user", None, "IOS", 1.0, dt.datetime(2026, 5, 4, tzinfo=utc)),
        (4, "user", "bb22", "Andorid", 2.5, dt.datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=utc)),
        (5, "business", None, "LINUX", 4.0, dt.datetime(2026, 5, 4, 13, 5, 9, 123, tzinfo=utc)),
        (6, "business", None, "LINUX", None, dt.datetime(2026, 5, 4, tzinfo=utc)),
        (7, "user", "cc33", "IOS", float("nan"), dt.datetime(2026, 5, 4, tzinfo=utc)),
    ]
    outbox = spark.createDataFrame(
        rows, "event_id bigint, kind string, uid string, os_type string, click_count double, event_ts timestamp"
    )
    tagged = events.tag_outbox_all(outbox)
    reasons = {r["event_id"]: r["reason"] for r in tagged.collect()}
    assert reasons == {1: None, 2: None, 3: "null_uid", 4: None, 5: None, 6: "null_click_count", 7: "bad_click_count"}
    accepted = tagged.where("reason IS NULL").select(
        "event_id", "topic", F.lit(0).alias("partition"), F.col("event_id").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"),
    )
    decoded = {r["offset"]: r for r in events.tag_all(accepted).collect()}
    assert all(r["reason"] is None for r in decoded.values())
    assert decoded[1]["event_time"] == "1777852807999" == decoded[2]["event_time"]
    assert decoded[4]["event_time"] == "-1" and decoded[4]["click_count"] == 2.5
    assert decoded[5]["event_time"] == "Mon May 04 13:05:09 UTC 2026" and decoded[5]["uid"] is None


def test_auc_over_many_score_ranges_equals_pair_counting(spark):
    rng = random.Random(9)
    scores = [0.0, -0.0, 1e-9, -1e-9, 0.5, -0.5, 3.0, 1e6, -1e6, math.inf]
    rows = [(u, rng.choice(scores + [rng.gauss(0, 10)]), rng.randrange(2)) for u in (1, 2, 3) for _ in range(200)]
    found = evaluation.auc_per_user(spark.createDataFrame(rows, "user_id int, score double, label int")).collect()
    for r in found:
        pos = [s for u, s, label in rows if u == r["user_id"] and label]
        neg = [s for u, s, label in rows if u == r["user_id"] and not label]
        assert abs(r["auc"] - sum(p > n for p in pos for n in neg) / (len(pos) * len(neg))) < 1e-12
    assert len(found) == 3


def test_draws_numbered_in_small_chunks(spark):
    rows = [(u, i, 1.0, "validation") for u in (1, 2) for i in range(60 * u)] + [(3, i, 1.0, "train") for i in range(400)]
    split = spark.createDataFrame(rows, "user_id int, item_id int, rating double, split string")
    universe = evaluation.item_universe(split)
    whole = evaluation.sample_negatives(spark, split, universe)
    small = evaluation.sample_negatives(spark, split, universe, chunk=7)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, small.collect()))
    assert whole.where("user_id = 1").count() == 60
