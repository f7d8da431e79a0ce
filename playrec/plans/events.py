"""Jobs over click events: encoding, publishing, decoding, ingestion and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.functions.events import EPOCH_MS_TEXT
from playrec.operators import events
from playrec.operators.listening import approx_distinct
from playrec.session import configure, work_path
from playrec.sources.tables import read_table, table_path
from playrec.sources.topics import append_to_topic_log, read_topic_log, stream_topic_log
from playrec.streaming import aggregates, ingestion

TOPIC_LOG = "topic_log"


def topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_topic_log(spark, table_path(data_dir, TOPIC_LOG))


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic log table of ``data_dir``, one file or a folder of part files, as a file stream."""
    configure(spark)
    # As a pattern, the path may name a single file, which a plain streaming path may not.
    return stream_topic_log(spark, table_path(data_dir, f"[{TOPIC_LOG[0]}]{TOPIC_LOG[1:]}"))


def outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "click_outbox")


# ----------------------------------------------------------------------------- encoding


def _encode_quarantined(spark: SparkSession, data_dir: str, kind: events.EventKind) -> DataFrame:
    """Encode one kind in a single pass into a staged table of messages and rejects."""
    tagged = events.tag_outbox(outbox(spark, data_dir), kind)
    status = F.when(F.col("reason").isNull(), "ok").otherwise("rejected")
    path = work_path(spark, f"encoded_{kind.name}")
    tagged.withColumn("status", status).write.partitionBy("status").parquet(path)
    staged = spark.read.schema(
        "event_id bigint, topic string, value string, reason string, status string"
    ).parquet(path)
    return staged.where(F.col("status") == "ok").select("event_id", "value")


def encode_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON messages for queued user clicks; records with NULL fields go to rejects."""
    return _encode_quarantined(spark, data_dir, events.USER)


def encode_business_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON messages for queued business clicks; records with NULL fields go to rejects."""
    return _encode_quarantined(spark, data_dir, events.BUSINESS)


def publish_outbox(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Encode the outbox and append each accepted message to its topic's log.

    Rejected records go to ``<root>/rejects``; the log is ``<root>/topic_log``. Returns
    the receipts: ``event_id, topic, partition, offset, timestamp, key, value``.
    """
    tagged = events.tag_outbox_all(outbox(spark, data_dir))
    tagged.where(F.col("reason").isNotNull()).select("event_id", "topic", "reason").write.parquet(
        root + "/rejects"
    )
    accepted = tagged.where(F.col("reason").isNull()).select("event_id", "topic", "value")
    return append_to_topic_log(spark, accepted, root + "/topic_log", root + "/receipts")


def publish_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to the two click topics; one row per published message."""
    receipts = publish_outbox(spark, data_dir, work_path(spark, "published"))
    return receipts.select("event_id", "topic", F.col("value").cast("string").alias("value"))


def outbox_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, ingest the published topics, and match documents to records."""
    root = work_path(spark, "round_trip")
    receipts = publish_outbox(spark, data_dir, root)
    query = ingestion.start_ingestion(
        stream_topic_log(spark, root + "/topic_log"), root + "/ingest"
    )
    ingestion.run_until_drained(query)
    docs = ingestion.read_documents(spark, root + "/ingest")
    topic_of = F.when(F.col("collection") == "user", events.USER_TOPIC).otherwise(events.BUSINESS_TOPIC)
    keyed = docs.withColumn("topic", topic_of)
    return keyed.join(
        receipts.select("event_id", "topic", "partition", "offset"), ["topic", "partition", "offset"]
    ).select("event_id", "collection", "uid", "event_time", "os_type", "click_count")


# ----------------------------------------------------------------------------- decoding


def _decode_quarantined(spark: SparkSession, data_dir: str, kind: events.EventKind) -> DataFrame:
    tagged = events.tag_messages(topic_log(spark, data_dir), kind)
    path = work_path(spark, f"decoded_{kind.name}")
    status = F.when(F.col("reason").isNull(), "ok").otherwise("rejected")
    tagged.withColumn("status", status).write.partitionBy("status").parquet(path)
    staged = spark.read.parquet(path)
    return events.documents(staged.where(F.col("status") == "ok"), kind)


def decode_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user-click messages as typed documents; invalid ones go to a rejects table."""
    return _decode_quarantined(spark, data_dir, events.USER)


def decode_business_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid business-click messages as typed documents; invalid ones to rejects."""
    return _decode_quarantined(spark, data_dir, events.BUSINESS)


def click_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic and reason, with the first position of each."""
    return events.reject_report(events.tag_all(topic_log(spark, data_dir)))


# ----------------------------------------------------------------------------- reports


def _user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = events.tag_messages(topic_log(spark, data_dir), events.USER)
    return tagged.where(F.col("reason").isNull())


def approx_daily_active_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct uids per UTC day of the user-click topic."""
    docs = _user_docs(spark, data_dir)
    return docs.groupBy(F.to_date("timestamp").alias("day")).agg(
        approx_distinct("uid").alias("estimated_uids")
    )


def late_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write day: valid user clicks, those over an hour late, and the largest lag."""
    docs = _user_docs(spark, data_dir)
    # As decimals, because far-off event times exceed a bigint.
    ms = F.when(F.col("event_time").rlike(EPOCH_MS_TEXT), F.col("event_time").try_cast("decimal(30,0)"))
    lag_us = F.unix_micros("timestamp").cast("decimal(20,0)") - ms * 1000
    return (
        docs.select(F.to_date("timestamp").alias("day"), lag_us.alias("lag_us"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("lag_us") > F.lit(3600 * 1_000_000), 1)).alias("late"),
            (F.max("lag_us").cast("double") / F.lit(1e6)).alias("max_lag_seconds"),
        )
    )


def topic_partition_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and distinct payloads per topic, partition and write hour."""
    log = topic_log(spark, data_dir)
    return log.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.octet_length("value")).cast("bigint").alias("bytes"),
        F.count_distinct("value").alias("distinct_values"),
    )


def business_clicks_by_os_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business click totals per os_type and UTC hour parsed from the date text."""
    tagged = events.tag_messages(topic_log(spark, data_dir), events.BUSINESS)
    docs = events.business_hour(tagged.where(F.col("reason").isNull()))
    return docs.groupBy("os_type", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.sum("click_count").alias("clicks")
    )


# ----------------------------------------------------------------------------- ingestion


def _ingest(spark: SparkSession, data_dir: str, kinds, name: str) -> str:
    root = work_path(spark, name)
    query = ingestion.start_ingestion(topic_stream(spark, data_dir), root, kinds=kinds)
    ingestion.run_until_drained(query)
    return root


def run_click_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into their collections in 5-second micro-batches."""
    root = _ingest(spark, data_dir, events.KINDS, "ingestion")
    return ingestion.read_documents(spark, root)


def ingest_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user-clicks topic into the user collection."""
    root = _ingest(spark, data_dir, (events.USER,), "ingest_user")
    docs = ingestion.read_documents(spark, root).where(F.col("collection") == "user")
    return docs.select("partition", "offset", "uid", "event_time", "os_type", "click_count")


def ingest_business_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the business-clicks topic into the business collection."""
    root = _ingest(spark, data_dir, (events.BUSINESS,), "ingest_business")
    docs = ingestion.read_documents(spark, root).where(F.col("collection") == "business")
    return docs.select("partition", "offset", "os_type", "click_count", "event_time")


def read_click_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document of both collections, after ingesting the whole topic log."""
    root = _ingest(spark, data_dir, events.KINDS, "collections")
    docs = ingestion.read_documents(spark, root)
    return docs.select("collection", "uid", "event_time", "os_type", "click_count")


def export_restore_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both collections as JSON lines and read every document back from these files."""
    root = _ingest(spark, data_dir, events.KINDS, "collections")
    ingestion.export_documents(ingestion.read_documents(spark, root), root + "/export")
    return ingestion.restore_documents(spark, root + "/export")


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch's half-open offset range per topic partition."""
    root = _ingest(spark, data_dir, events.KINDS, "offsets")
    return ingestion.read_offsets(spark, root)


def dedupe_resent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents minus producer resends (same bytes, same partition, <= 60 s).

    The ingestion stream records resends batch by batch against an index of recent
    messages, so the de-duplicated collections are final as soon as the stream is.
    """
    root = work_path(spark, "dedupe")
    query = ingestion.start_ingestion(topic_stream(spark, data_dir), root, dedupe=True)
    ingestion.run_until_drained(query)
    return ingestion.read_documents(spark, root, without_resends=True)


# ----------------------------------------------------------------------------- stateful


def user_clicks_by_os_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming 5-minute event-time totals per os_type; late events still count."""
    root = work_path(spark, "os_windows")
    clicks = aggregates.valid_user_clicks(topic_stream(spark, data_dir))
    table = aggregates.os_window_table(spark, root + "/table")
    query = aggregates.start_keyed_update(
        aggregates.os_window_totals(clicks), table, root + "/_checkpoint", available_now=True
    )
    ingestion.run_until_drained(query)
    return aggregates.finish_os_windows(
        table.read("os_type string, start_ms bigint, events bigint, clicks double, batch_id bigint")
    )


def uid_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-uid running click totals kept in streaming state, read at the end."""
    root = work_path(spark, "uid_totals")
    clicks = aggregates.valid_user_clicks(topic_stream(spark, data_dir))
    table = aggregates.uid_table(spark, root + "/table")
    query = aggregates.start_keyed_update(
        aggregates.uid_totals(clicks), table, root + "/_checkpoint", available_now=True
    )
    ingestion.run_until_drained(query)
    return aggregates.finish_uid_totals(
        table.read(
            "uid string, events bigint, clicks double, first_event_ms bigint, "
            "last_event_ms bigint, os_type_set array<string>, batch_id bigint"
        )
    )


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits: clicks with pauses of at most 30 minutes, in whatever order they arrive."""
    root = work_path(spark, "sessions")
    clicks = aggregates.valid_user_clicks(topic_stream(spark, data_dir))
    table = aggregates.session_table(spark, root + "/table")
    query = aggregates.start_keyed_update(
        aggregates.session_slots(clicks), table, root + "/_checkpoint", available_now=True
    )
    ingestion.run_until_drained(query)
    return aggregates.read_sessions(table)
