"""Encoded and published messages against the queued records they come from."""

import json

import pytest

from playrec.plans import events
from playrec.plans import reference_sql as ref
from playrec.sources.topics import append_to_topic_log
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("kind", "job"), [("user", events.encode_user_clicks), ("business", events.encode_business_clicks)])
def test_messages_hold_the_fields_of_their_records(spark, folder, kind, job):
    queued = duck(data_dir(folder)).execute(
        f"SELECT event_id, uid, event_time, os_type, click_count FROM ({ref.OUTBOX_ROUND_TRIP}) WHERE collection = '{kind}'"
    )
    found = []
    for row in job(spark, data_dir(folder)).collect():
        fields = json.loads(row["value"])
        assert set(fields) == {"event_time", "os_type", "click_count"} | ({"uid"} if kind == "user" else set())
        when = str(fields["event_time"])
        found.append((row["event_id"], fields.get("uid"), when, fields["os_type"], fields["click_count"]))
    assert sorted(found) == sorted(queued.fetchall())


def test_published_messages_are_the_encoded_ones(spark):
    folder = data_dir("sf0.001")
    published = {tuple(r) for r in events.publish_click_events(spark, folder).select("event_id", "topic", "value").collect()}
    users = {(r["event_id"], "user-clicks", r["value"]) for r in events.encode_user_clicks(spark, folder).collect()}
    business = {(r["event_id"], "business-clicks", r["value"]) for r in events.encode_business_clicks(spark, folder).collect()}
    assert published == users | business


def test_many_tasks_number_one_partition_without_gaps(spark, tmp_path):
    messages = spark.range(500).repartition(7).selectExpr("id as event_id", "'t' as topic", "'same' as value")
    receipts = append_to_topic_log(spark, messages, f"{tmp_path}/log", f"{tmp_path}/receipts", partitions=1)
    assert sorted(r["offset"] for r in receipts.collect()) == list(range(500))
