"""Streaming jobs stopped and restarted on their checkpoints equal one batch computation."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from playrec.operators import events
from playrec.sources.topics import ENVELOPE_SCHEMA, stream_topic_log
from playrec.streaming import aggregates, ingestion


def message_rows(start_offset, count):
    """Made-up click messages for the test, with some invalid and repeated payloads."""
    rows = []
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    for k in range(start_offset, start_offset + count):
        ts = base + dt.timedelta(minutes=7 * k)
        uid = ["aa11", "AA11", "bb22"][k % 3]
        doc = {"uid": uid, "event_time": str(int(ts.timestamp() * 1000) - 3600_000 * (k % 5)),
               "os_type": ["IOS", "ios", "LINUX"][k % 3], "click_count": k % 10}
        value = json.dumps(doc)
        if k % 11 == 0:
            value = value[:-5]  # truncated payload
        if k % 13 == 0:
            doc["click_count"] = "many"
            value = json.dumps(doc)
        rows.append(("user-clicks", k % 2, k // 2, ts, None, bytearray(value.encode())))
        biz = {"os_type": "IOS", "click_count": str(k % 4), "event_time": "Mon May 04 00:00:07 UTC 2026"}
        rows.append(("business-clicks", 0, k, ts, None, bytearray(json.dumps(biz).encode())))
    return rows


def test_ingestion_and_totals_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="playrec-stream-")
    src = os.path.join(root, "log")
    first = spark.createDataFrame(message_rows(0, 40), ENVELOPE_SCHEMA)
    second = spark.createDataFrame(message_rows(40, 30), ENVELOPE_SCHEMA)
    first.write.parquet(src)

    def run_once():
        q1 = ingestion.start_ingestion(stream_topic_log(spark, src), root + "/ingest", trigger="1 second")
        ingestion.run_until_drained(q1)
        clicks = aggregates.valid_user_clicks(stream_topic_log(spark, src))
        table = aggregates.uid_table(spark, root + "/uids")
        q2 = aggregates.start_keyed_update(
            aggregates.uid_totals(clicks), table, root + "/uids_ckpt", trigger="1 second"
        )
        ingestion.run_until_drained(q2)
        return table

    run_once()
    second.write.mode("append").parquet(src)
    table = run_once()
    run_once()  # a restart with no new input changes nothing

    everything = first.unionByName(second)
    docs = ingestion.read_documents(spark, root + "/ingest")
    want = events.tag_all(everything).where("reason IS NULL").select(
        "collection", "partition", "offset", *events.DOCUMENT_COLUMNS
    )
    assert docs.count() == want.count()
    assert docs.exceptAll(want).count() == 0 and want.exceptAll(docs).count() == 0

    rejects = ingestion.read_rejects(spark, root + "/ingest")
    assert rejects.count() == events.tag_all(everything).where("reason IS NOT NULL").count()
    assert rejects.select("topic", "partition", "offset").distinct().count() == rejects.count()

    offsets = ingestion.read_offsets(spark, root + "/ingest")
    covered = offsets.groupBy("topic", "partition").agg(F.sum("messages").alias("n"))
    actual = everything.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(covered.collect()) == sorted(actual.collect())

    got = aggregates.finish_uid_totals(
        table.read(
            "uid string, events bigint, clicks double, first_event_ms bigint, "
            "last_event_ms bigint, os_type_set array<string>, batch_id bigint"
        )
    )
    batch = aggregates.finish_uid_totals(aggregates.uid_totals(aggregates.valid_user_clicks(everything)))
    assert sorted(got.collect()) == sorted(batch.collect())


def test_resends_found_across_micro_batches(spark):
    root = tempfile.mkdtemp(prefix="playrec-resend-")
    src = os.path.join(root, "log")
    t0 = dt.datetime(2026, 5, 4, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up payloads: the same bytes sent again after 30 s (a resend), after 200 s (kept),
    # and 10 s after that (a resend of the kept copy); another partition is unaffected.
    same = bytearray(json.dumps({"uid": "aa11", "event_time": "1", "os_type": "IOS", "click_count": 1}).encode())
    other = bytearray(json.dumps({"uid": "bb22", "event_time": "2", "os_type": "IOS", "click_count": 2}).encode())

    def at(seconds):
        return t0 + dt.timedelta(seconds=seconds)

    first = [("user-clicks", 0, 0, at(0), None, same), ("user-clicks", 1, 0, at(5), None, same)]
    second = [
        ("user-clicks", 0, 1, at(30), None, same),
        ("user-clicks", 0, 2, at(230), None, same),
        ("user-clicks", 0, 3, at(240), None, same),
        ("user-clicks", 0, 4, at(241), None, other),
        ("user-clicks", 1, 1, at(400), None, same),
    ]
    spark.createDataFrame(first, ENVELOPE_SCHEMA).write.parquet(src)

    def run():
        q = ingestion.start_ingestion(stream_topic_log(spark, src), root + "/ingest", dedupe=True, trigger="1 second")
        ingestion.run_until_drained(q)

    run()
    spark.createDataFrame(second, ENVELOPE_SCHEMA).write.mode("append").parquet(src)
    run()
    kept = sorted((r["partition"], r["offset"]) for r in ingestion.read_documents(spark, root + "/ingest", True).collect())
    assert kept == [(0, 0), (0, 2), (0, 4), (1, 0), (1, 1)]
    assert ingestion.read_documents(spark, root + "/ingest").count() == 7
