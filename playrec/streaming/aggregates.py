"""Stateful click totals over the user-click stream.

Both aggregations run in update mode with no watermark: late events, whatever their
lag, still update their group, so the final table equals the batch aggregation. Spark
keeps the running totals in its checkpointed state store; each micro-batch's changed
groups are merged into a keyed table, where the row of the latest batch wins. A replayed
batch rewrites its own batch folder, so the table stays exact across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playrec.functions.events import MAX_EPOCH_MS, epoch_ms_or_null
from playrec.operators import events
from playrec.sources.keyed import KeyedTable

WINDOW_MS = 5 * 60 * 1000
SESSION_GAP_MS = 30 * 60 * 1000


def valid_user_clicks(envelope: DataFrame) -> DataFrame:
    """Valid user-click documents with ``event_ms`` (NULL when the time is not ms text)."""
    docs = events.decode(envelope, events.USER)
    return docs.withColumn("event_ms", epoch_ms_or_null(F.col("event_time")))


def window_start_ms(ms: Column, width_ms: int = WINDOW_MS) -> Column:
    """Start, in epoch ms, of the aligned tumbling window holding epoch ms ``ms``."""
    return ms - F.pmod(ms, F.lit(width_ms))


def os_window_totals(clicks: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Events and clicks per os_type and aligned event-time window (batch or stream).

    Event times that no timestamp can hold have no window.
    """
    timed = clicks.where(F.col("event_ms").between(-MAX_EPOCH_MS + width_ms, MAX_EPOCH_MS - width_ms))
    start = window_start_ms(F.col("event_ms"), width_ms).alias("start_ms")
    return timed.groupBy("os_type", start).agg(
        F.count(F.lit(1)).alias("events"), F.sum("click_count").alias("clicks")
    )


def finish_os_windows(totals: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    return totals.select(
        "os_type",
        F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + F.lit(width_ms)).alias("window_end"),
        F.col("events").cast("bigint"),
        F.col("clicks").cast("double"),
    )


def uid_totals(clicks: DataFrame) -> DataFrame:
    """Per uid: events, clicks, first and last event ms, and the set of os types."""
    return clicks.groupBy("uid").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("click_count").alias("clicks"),
        F.min("event_ms").alias("first_event_ms"),
        F.max("event_ms").alias("last_event_ms"),
        F.collect_set("os_type").alias("os_type_set"),
    )


def finish_uid_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "uid",
        F.col("events").cast("bigint"),
        F.col("clicks").cast("double"),
        F.col("first_event_ms").cast("bigint"),
        F.col("last_event_ms").cast("bigint"),
        F.size("os_type_set").cast("bigint").alias("os_types"),
    )


def session_slots(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per uid and aligned slot of ``gap_ms``: first and last event time, events and clicks (batch or stream).

    Events of one slot are never more than the gap apart, so they always share a session, whatever
    else arrives later. These totals are therefore all that sessions need: a late event changes one slot, and
    a user with many clicks is spread over many slots.
    """
    ms = F.col("event_ms")
    slot = F.expr(f"event_ms div {gap_ms} - if(event_ms % {gap_ms} < 0, 1, 0)").alias("slot")
    return clicks.where(ms.isNotNull()).groupBy("uid", slot).agg(
        F.min(ms).alias("first_ms"),
        F.max(ms).alias("last_ms"),
        F.count(F.lit(1)).alias("events"),
        F.sum("click_count").alias("clicks"),
    )


def join_slots(slots: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions: runs of a uid's slots with at most ``gap_ms`` between one's last and the next one's first event."""
    by_time = Window.partitionBy("uid").orderBy("slot")
    # Far-off event times can be further apart than a bigint holds; their difference is then null.
    pause = F.try_subtract(F.col("first_ms"), F.lag("last_ms").over(by_time))
    opened = slots.withColumn("opens", F.coalesce(pause > gap_ms, F.lit(True)).cast("int"))
    numbered = opened.withColumn("session", F.sum("opens").over(by_time))
    return numbered.groupBy("uid", "session").agg(
        F.min("first_ms").alias("start_ms"),
        F.max("last_ms").alias("end_ms"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("clicks").cast("double").alias("clicks"),
    ).drop("session")


def start_keyed_update(
    aggregated: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a keyed table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch=str(batch_id))

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def os_window_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["os_type", "start_ms"], "batch_id")


def uid_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["uid"], "batch_id")


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["uid", "slot"], "batch_id")


def read_sessions(table: KeyedTable) -> DataFrame:
    """The sessions of everything that the stream has read so far."""
    return join_slots(
        table.read(
            "uid string, slot bigint, first_ms bigint, last_ms bigint, events bigint, clicks double, batch_id bigint"
        )
    )
