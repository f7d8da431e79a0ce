"""Approximate jobs stay within their stated error of the exact answers."""

import bisect

import pytest

from playrec.plans import events, listening
from playrec.plans import reference_sql as ref
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listeners_per_artist_within_two_percent(spark, folder):
    where = data_dir(folder)
    got = {r["item_id"]: r for r in listening.approx_listeners_per_artist(spark, where).collect()}
    exact = {r[0]: (r[1], r[3]) for r in duck(where).sql(ref.ARTIST_LISTENER_COUNTS).fetchall()}
    assert set(got) == set(exact)
    for item, (listeners, plays) in exact.items():
        assert abs(got[item]["estimated_listeners"] - listeners) <= 0.02 * listeners
        assert got[item]["total_plays"] == pytest.approx(plays)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_uids_within_two_percent(spark, folder):
    where = data_dir(folder)
    got = {r["day"]: r["estimated_uids"] for r in events.approx_daily_active_uids(spark, where).collect()}
    sql = ref._with(ref._USER_MESSAGES) + """
        SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT uid) FROM user_docs GROUP BY 1"""
    exact = dict(duck(where).sql(sql).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_play_quantiles_within_one_percent_rank(spark, folder):
    where = data_dir(folder)
    row = listening.approx_user_play_quantiles(spark, where).first()
    sql = ref._with(ref._PLAYS, ref._ALIASES) + "SELECT sum(rating) FROM canon GROUP BY user_id"
    totals = sorted(r[0] for r in duck(where).sql(sql).fetchall())
    n = len(totals)
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
        value = row[name]
        assert value in totals
        lo = bisect.bisect_left(totals, value) + 1
        hi = bisect.bisect_right(totals, value)
        # Some rank held by this value lies within 0.01 n of q n.
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
