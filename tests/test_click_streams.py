"""Sessions and resends do not depend on the order in which messages arrive. All messages are made up for the test."""

import datetime as dt
import json
import random
import tempfile

import pytest

from playrec.sources.topics import ENVELOPE_SCHEMA, stream_topic_log
from playrec.streaming import aggregates, ingestion

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
MINUTE = 60_000


def click(offset, uid, event_time, seconds=0, count=1):
    value = json.dumps({"uid": uid, "event_time": str(event_time), "os_type": "IOS", "click_count": count})
    return ("user-clicks", 0, offset, START + dt.timedelta(seconds=seconds), None, bytearray(value.encode()))


def sessions_of(rows, gap=30 * MINUTE):
    found = []
    for uid in {r[0] for r in rows}:
        times = sorted((ms, n) for u, ms, n in rows if u == uid)
        open_at = 0
        for k in range(1, len(times) + 1):
            if k == len(times) or times[k][0] - times[k - 1][0] > gap:
                part = times[open_at:k]
                found.append((uid, part[0][0], part[-1][0], len(part), float(sum(n for _, n in part))))
                open_at = k
    return sorted(found)


def test_late_events_join_sessions_across_restarts(spark):
    rng = random.Random(7)
    far = 2**63 - 1
    rows = [("a", 0, 1), ("a", 60 * MINUTE, 2), ("a", 30 * MINUTE, 3)]  # the last one joins the first two
    rows += [("b", 0, 1), ("b", 30 * MINUTE + 1, 1), ("c", -far - 1, 1), ("c", far, 2), ("c", -1, 1), ("c", 1, 1)]
    rows += [(rng.choice("dD"), rng.randrange(-500, 500) * 7 * MINUTE, rng.randrange(9)) for _ in range(150)]
    root = tempfile.mkdtemp(prefix="playrec-sessions-")
    table = aggregates.session_table(spark, root + "/table")
    messages = [click(k, *row[:2], count=row[2]) for k, row in enumerate(rows)]
    messages += [click(900, "e", "soon"), click(901, "e", far + 1)]
    for start in (0, 2, 9, 100):
        end = {0: 2, 2: 9, 9: 100, 100: None}[start]
        spark.createDataFrame(messages[start:end], ENVELOPE_SCHEMA).write.mode("append").parquet(root + "/log")
        clicks = aggregates.valid_user_clicks(stream_topic_log(spark, root + "/log"))
        query = aggregates.start_keyed_update(aggregates.session_slots(clicks), table, root + "/state", available_now=True)
        ingestion.run_until_drained(query)
        assert sorted(tuple(r) for r in aggregates.read_sessions(table).collect()) == sessions_of(rows[:end])


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [2, 0, 3, 1]])
def test_resends_are_found_in_any_order(spark, order):
    # Offset 1 repeats 0; offset 2 comes too late after both; offset 3 repeats 2.
    arrivals = [click(0, "a", 5), click(1, "a", 5, 50), click(2, "a", 5, 3590), click(3, "a", 5, 3610)]
    root = tempfile.mkdtemp(prefix="playrec-resends-")
    for k in order:
        spark.createDataFrame([arrivals[k]], ENVELOPE_SCHEMA).write.mode("append").parquet(root + "/log")
        query = ingestion.start_ingestion(
            stream_topic_log(spark, root + "/log"), root + "/ingest", available_now=True, dedupe=True
        )
        ingestion.run_until_drained(query)
    kept = ingestion.read_documents(spark, root + "/ingest", without_resends=True)
    assert sorted(r["offset"] for r in kept.collect()) == [0, 2]


@pytest.mark.parametrize("fmt", ["json", "parquet", "orc"])
def test_exported_documents_come_back_exactly(spark, fmt):
    texts = [None, "", " ", "a\r\nb\n", '"q", \\ {', "é 😀\u2028", "null"]
    rows = [("user", 0, k, t, t, t, n) for k, (t, n) in enumerate(zip(texts, [0.1, 1e300, -0.0, 3.0, None, 2.5, 1e-9]))]
    rows += [("business", 1, 0, None, "x", "", 1.0)] * 2
    docs = spark.createDataFrame(
        rows,
        "collection string, partition int, offset bigint, uid string, event_time string, os_type string, click_count double",
    )
    path = tempfile.mkdtemp(prefix="playrec-export-") + "/out"
    ingestion.export_documents(docs, path, fmt)
    restored = ingestion.restore_documents(spark, path, fmt)
    assert restored.columns == docs.columns
    assert sorted(map(repr, restored.collect())) == sorted(map(repr, docs.collect()))
