"""Click events: encoding queued records as JSON messages and decoding messages back.

Decoding works on the topic *envelope* (``topic, partition, offset, timestamp, key,
value``) of batch and streaming frames alike. Every message gets either typed document
fields or the first reason it is invalid, in this order: ``not_json`` (not UTF-8 text
holding one JSON object), ``missing_field``, ``null_field``, ``bad_click_count``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrec.functions.events import (
    date_text,
    floor_epoch_ms,
    json_fields,
    number_or_null,
    parse_date_text_utc,
)

USER_TOPIC = "user-clicks"
BUSINESS_TOPIC = "business-clicks"


@dataclass(frozen=True)
class EventKind:
    """One kind of click event: its topic, collection and required JSON fields."""

    name: str
    topic: str
    fields: tuple[str, ...]


USER = EventKind("user", USER_TOPIC, ("uid", "event_time", "os_type", "click_count"))
BUSINESS = EventKind("business", BUSINESS_TOPIC, ("os_type", "click_count", "event_time"))
KINDS = (USER, BUSINESS)

DOCUMENT_COLUMNS = ["uid", "event_time", "os_type", "click_count"]


def _reason(m: Column, fields: tuple[str, ...]) -> Column:
    missing = F.lit(False)
    nulls = F.lit(False)
    for f in fields:
        missing = missing | ~F.map_contains_key(m, F.lit(f))
        nulls = nulls | m[f].isNull()
    return (
        F.when(m.isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(nulls, F.lit("null_field"))
        .when(number_or_null(m["click_count"]).isNull(), F.lit("bad_click_count"))
    )


def tag_messages(envelope: DataFrame, kind: EventKind) -> DataFrame:
    """Decode the messages of one topic into document fields plus ``reason``.

    Output: ``topic, partition, offset, timestamp, value, uid, event_time, os_type,
    click_count, reason``; document fields are NULL on rejected rows, and ``uid`` is NULL
    for kinds without it.
    """
    text = F.col("value").cast("string")
    m = F.when(F.is_valid_utf8(text), json_fields(text))
    # The map is produced by a one-element explode: filters on the decoded fields cannot
    # be pushed below a generator, so each message's JSON is parsed once, not once per
    # reference in a pushed-down filter.
    rows = envelope.where(F.col("topic") == kind.topic).select(
        "topic", "partition", "offset", "timestamp", "value", F.explode(F.array(m)).alias("_m")
    )
    reason = _reason(F.col("_m"), kind.fields)
    ok = reason.isNull()
    uid = F.col("_m")["uid"] if "uid" in kind.fields else F.lit(None).cast("string")
    return rows.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value",
        F.when(ok, uid).alias("uid"),
        F.when(ok, F.col("_m")["event_time"]).alias("event_time"),
        F.when(ok, F.col("_m")["os_type"]).alias("os_type"),
        F.when(ok, number_or_null(F.col("_m")["click_count"])).alias("click_count"),
        reason.alias("reason"),
    )


def tag_all(envelope: DataFrame, kinds=KINDS) -> DataFrame:
    """``tag_messages`` over several kinds at once, with a ``collection`` column."""
    out = None
    for k in kinds:
        t = tag_messages(envelope, k).withColumn("collection", F.lit(k.name))
        out = t if out is None else out.unionByName(t)
    return out


def documents(tagged: DataFrame, kind: EventKind) -> DataFrame:
    """The valid messages of one kind as typed documents keyed by partition and offset."""
    return tagged.where(F.col("reason").isNull()).select("partition", "offset", *kind.fields)


def rejects(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reason"
    )


def decode(envelope: DataFrame, kind: EventKind) -> DataFrame:
    return documents(tag_messages(envelope, kind), kind)


def reject_report(tagged: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason, with the smallest (partition, offset)."""
    first = F.min(F.struct("partition", "offset"))
    return (
        rejects(tagged)
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("messages"), first.alias("_first"))
        .select(
            "topic",
            "reason",
            "messages",
            F.col("_first.partition").alias("first_offset_partition"),
            F.col("_first.offset").alias("first_offset"),
        )
    )


# ---------------------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------------------


def tag_outbox(outbox: DataFrame, kind: EventKind) -> DataFrame:
    """Encode queued records of one kind into ``event_id, topic, value, reason``.

    A record with a NULL field, or a click count that is not a finite number, is
    rejected with a reason naming the field. User times are epoch milliseconds as text,
    business times are UTC date text.
    """
    reason = None
    for f in (["uid"] if kind is USER else []) + ["os_type", "click_count", "event_ts"]:
        cond = F.col(f).isNull()
        reason = F.when(cond, F.lit("null_" + f)) if reason is None else reason.when(cond, F.lit("null_" + f))
    bad = F.isnan("click_count") | (F.abs(F.col("click_count")) == F.lit(float("inf")))
    reason = reason.when(bad, F.lit("bad_click_count"))
    if kind is USER:
        payload = F.struct(
            F.col("uid").alias("uid"),
            floor_epoch_ms(F.col("event_ts")).cast("string").alias("event_time"),
            F.col("os_type").alias("os_type"),
            F.col("click_count").alias("click_count"),
        )
    else:
        payload = F.struct(
            F.col("os_type").alias("os_type"),
            F.col("click_count").alias("click_count"),
            date_text(F.col("event_ts")).alias("event_time"),
        )
    return outbox.where(F.col("kind") == kind.name).select(
        "event_id",
        F.lit(kind.topic).alias("topic"),
        F.when(reason.isNull(), F.to_json(payload)).alias("value"),
        reason.alias("reason"),
    )


def encode(outbox: DataFrame, kind: EventKind) -> DataFrame:
    t = tag_outbox(outbox, kind)
    return t.where(F.col("reason").isNull()).select("event_id", "value")


def tag_outbox_all(outbox: DataFrame) -> DataFrame:
    return tag_outbox(outbox, USER).unionByName(tag_outbox(outbox, BUSINESS))


# ---------------------------------------------------------------------------------------
# Reports over decoded user and business clicks
# ---------------------------------------------------------------------------------------


def business_hour(docs: DataFrame) -> DataFrame:
    """Business documents with ``hour``: their UTC date text truncated to the hour."""
    return docs.withColumn("hour", F.date_trunc("hour", parse_date_text_utc(F.col("event_time"))))
