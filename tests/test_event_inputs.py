"""Topic logs stored as folders, strict JSON messages and far-off event times."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playrec.functions.events import json_fields
from playrec.plans import events
from playrec.sources.topics import ENVELOPE_SCHEMA
from tests.conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("job", ["run_click_ingestion", "dedupe_resent_clicks", "uid_click_totals"])
def test_streams_read_a_log_of_several_files(spark, job):
    single = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="playrec-parts-")
    log = spark.read.parquet(os.path.join(single, "topic_log.parquet"))
    log.repartition(3).write.parquet(os.path.join(folder, "topic_log.parquet"))
    run = getattr(events, job)
    whole = run(spark, single)
    columns = [c for c in whole.columns if "batch" not in c]
    found = rows_of_spark(run(spark, folder).select(columns))
    assert found and found == rows_of_spark(whole.select(columns))


def test_a_message_is_exactly_one_object(spark):
    # Made-up payloads, some of them broken on purpose.
    good = ['{"a":1}', ' {"a":[1,2]} ', "{}", '{"a":"]"}', '{"a":{"b":[{}]}}']
    bad = ['{"a":1}{"x":1}', '{"a":1} junk }', '{"a":1}],[{}', '{"a":1},{"b":2}', "[{}]", '{"a":1', "", "3"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = {r[0]: r[1] for r in rows.select("t", json_fields(F.col("t")).isNotNull()).collect()}
    assert found == {t: True for t in good} | {t: False for t in bad}


def test_event_times_beyond_timestamps_still_count(spark):
    # Made-up clicks, one of them with an event time no timestamp can hold.
    folder = tempfile.mkdtemp(prefix="playrec-times-")
    uid = "ab" * 16
    messages = [
        '{"uid":"%s","event_time":"%s","os_type":"IOS","click_count":1}' % (uid, ms) for ms in ("5", "9999999999999999")
    ]
    rows = spark.createDataFrame([(k, m) for k, m in enumerate(messages)], "k bigint, m string").selectExpr(
        "'user-clicks' as topic", "0 as partition", "k as offset", "timestamp'2026-05-04 00:00:00' as timestamp",
        "cast(null as binary) as key", "cast(m as binary) as value",
    )
    rows.to(spark.createDataFrame([], ENVELOPE_SCHEMA).schema).write.parquet(f"{folder}/topic_log.parquet")
    total = events.uid_click_totals(spark, folder).first()
    assert (total["first_event_ms"], total["last_event_ms"]) == (5, 9999999999999999)
    late = events.late_click_report(spark, folder).first()
    assert (late["messages"], late["late"]) == (2, 1)
