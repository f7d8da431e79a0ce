"""Misspelt names and artists heard together, on small made-up tables."""

import threading

import duckdb

from playrec.operators.aliases import misspelt_names
from playrec.operators.listening import heard_together
from playrec.plans.reference_sql import MISSPELT_ARTIST_NAMES

NAMES = {
    1: "Sigur Ros", 2: "sigur  rós", 3: "Sigru Ros", 4: "Sigur Rosa", 5: "igur Ros", 6: "Sigur Ros ", 7: "abc", 8: "abd",
    9: "aaaa", 10: "aaaaa", 11: "Sigrus Ro", 12: "\U0001d11e\U0001d122xy", 13: "\U0001d122\U0001d11exy", 14: "", 15: "aaab",
}


def test_one_typing_error_apart(spark):
    names = spark.createDataFrame(list(NAMES.items()), "item_id int, name string")
    mapping = spark.createDataFrame([(15, 9)], "alias_id int, canonical_id int")
    totals = spark.createDataFrame([(1, 5.0), (6, 9.0), (3, 9.0), (10, 1.0)], "item_id int, total_plays double")
    found = misspelt_names(names, mapping, totals)
    # Id 6 has the name of id 1 and more plays; id 3 has as many plays as id 6 but a smaller id.
    assert {(r["alias_id"], r["canonical_id"]) for r in found.collect()} == {
        (2, 6), (6, 3), (4, 6), (5, 6), (9, 10), (13, 12)
    }
    assert {(r["alias_name"], r["alias_plays"]) for r in found.where("alias_id = 9").collect()} == {("aaaa", 0.0)}
    assert misspelt_names(names.limit(0), mapping, totals).count() == 0


def test_pairs_need_two_listeners_and_the_given_share(spark):
    rows = [(u, i) for u in range(10) for i in (1, 2)] + [(0, 3), (1, 3), (2, 4), (10, 1)]
    heard = spark.createDataFrame(rows, "user_id int, item_id int")
    names = spark.createDataFrame([(1, "one"), (3, "three")], "item_id int, name string")
    found = {(r[0], r[1]): tuple(r[2:]) for r in heard_together(heard, names).collect()}
    assert set(found) == {(1, 2), (2, 1), (1, 3), (3, 1), (2, 3), (3, 2)}
    assert found[1, 2] == ("one", None, 11, 10, 10 / 11, 10 * 11 / 110)
    assert found[1, 3][-1] == found[3, 1][-1]
    assert {(r[0], r[1]) for r in heard_together(heard, names, percent=50).collect()} == {(1, 2), (2, 1)}
    assert heard_together(heard.limit(0), names).count() == 0


def test_reference_sql_does_not_compare_all_names():
    con = duckdb.connect()
    con.execute("CREATE TABLE play_lines AS SELECT '1 1 5' AS value")
    con.execute("CREATE TABLE alias_lines AS SELECT 0 AS line_no, '999999\t1' AS value")
    # Hashes as made-up names, and one of them misspelt.
    con.execute(
        "CREATE TABLE artist_lines AS SELECT i AS line_no, i || chr(9) || md5(CAST(i AS VARCHAR)) AS value FROM range(40000) t(i)"
        " UNION ALL SELECT 50000, '50000' || chr(9) || substr(md5('1'), 2)"
    )
    late = threading.Timer(60, con.interrupt)
    late.start()
    try:
        found = con.sql(MISSPELT_ARTIST_NAMES).fetchall()
    finally:
        late.cancel()
    assert [row[:2] for row in found] == [(50000, 1)]
