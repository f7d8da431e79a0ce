"""The click-ingestion service: route each topic's messages to its collection.

Each micro-batch is decoded once and written as three outputs under one root folder:

* ``documents/batch_id=N/collection=<kind>``: valid messages as documents (append-only
  collections; duplicates, resends and late events are stored like any other);
* ``rejects/batch_id=N``: invalid messages with topic, partition, offset, value, reason;
* ``offsets/batch_id=N``: each topic partition's half-open offset range in the batch;
* with ``dedupe``, ``resends/batch_id=N``: positions of producer resends (a message
  repeating the exact bytes of an earlier offset of its topic partition written at most
  60 seconds before it), found against ``resend_index``, a per-hour index of recent
  messages, so ``read_documents(..., without_resends=True)`` gives the de-duplicated
  collections.

A batch's folders are overwritten when the batch is replayed after a failure, and the
checkpoint records which offsets each batch id covers, so a restart neither loses nor
repeats a document or a reject. Collections can also go to another sink (a document
store connector) through ``sink``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from playrec.operators import events
from playrec.sources.tables import table_or_empty

DOCUMENT_SCHEMA = (
    "partition int, offset bigint, uid string, event_time string, os_type string, "
    "click_count double, batch_id bigint, collection string"
)
EXPORT_SCHEMA = (
    "partition int, offset bigint, uid string, event_time string, os_type string, click_count double, collection string"
)
REJECT_SCHEMA = (
    "topic string, partition int, offset bigint, value binary, reason string, batch_id bigint"
)
OFFSET_SCHEMA = (
    "topic string, partition int, from_offset bigint, until_offset bigint, messages bigint, "
    "batch_id bigint"
)

DEFAULT_TRIGGER = "5 seconds"


@dataclass(frozen=True)
class IngestionPaths:
    root: str

    @property
    def documents(self) -> str:
        return self.root + "/documents"

    @property
    def rejects(self) -> str:
        return self.root + "/rejects"

    @property
    def offsets(self) -> str:
        return self.root + "/offsets"

    @property
    def checkpoint(self) -> str:
        return self.root + "/_checkpoint"

    @property
    def resend_index(self) -> str:
        return self.root + "/resend_index"

    @property
    def resends(self) -> str:
        return self.root + "/resends"


RESEND_WINDOW_SECONDS = 60
_HOUR_US = 3_600_000_000
INDEX_SCHEMA = "topic string, partition int, offset bigint, value binary, _us bigint, batch_id bigint, hour bigint"


def flag_resends(candidates: DataFrame, within_seconds: int = RESEND_WINDOW_SECONDS) -> DataFrame:
    """Mark rows that repeat an earlier offset's exact bytes within ``within_seconds``.

    ``candidates``: ``topic, partition, offset, value, _us`` (write time in microseconds).
    Within each (topic, partition, value) group ordered by write time, the smallest offset
    written in the preceding window (same-time peers included) is below a row's own offset
    exactly when such an earlier copy exists; no ordering of write times by offset is
    assumed.
    """
    w = (
        Window.partitionBy("topic", "partition", "value")
        .orderBy("_us")
        .rangeBetween(-within_seconds * 1_000_000, 0)
    )
    return candidates.withColumn("resend", F.min("offset").over(w) < F.col("offset"))


def resend_positions(
    spark: SparkSession, batch: DataFrame, batch_id: int, paths: IngestionPaths
) -> DataFrame:
    """Resends that one micro-batch brings to light, among its own messages and earlier batches'.

    Messages may arrive in any order: an earlier offset that comes late turns its stored copy into a
    resend, which is then recorded too. Only the index hours within 60 s of the batch's
    messages are read, so the work per batch follows the batch, not the log.
    """
    rows = batch.select(
        "topic", "partition", "offset", "value", F.unix_micros("timestamp").alias("_us")
    )
    bounds = rows.agg(F.min("_us").alias("lo"), F.max("_us").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "topic string, partition int, offset bigint")
    lo = bounds["lo"] - RESEND_WINDOW_SECONDS * 1_000_000
    hi = bounds["hi"] + RESEND_WINDOW_SECONDS * 1_000_000
    prior = _read_or_empty(spark, paths.resend_index, INDEX_SCHEMA).where(
        (F.col("hour") >= lo // _HOUR_US)
        & (F.col("hour") <= hi // _HOUR_US)
        & (F.col("batch_id") < batch_id)
        & F.col("_us").between(lo, hi)
    )
    both = rows.withColumn("_new", F.lit(True)).unionByName(
        prior.select("topic", "partition", "offset", "value", "_us", F.lit(False).alias("_new"))
    )
    copies = Window.partitionBy("topic", "partition", "value")
    flagged = flag_resends(both).withColumn("_news", F.max("_new").over(copies)).where(F.col("_news") & F.col("resend"))
    rows.withColumn("hour", F.floor(F.col("_us") / F.lit(_HOUR_US)).cast("bigint")).write.mode(
        "overwrite"
    ).partitionBy("hour").parquet(f"{paths.resend_index}/batch_id={batch_id}")
    return flagged.select("topic", "partition", "offset")


def offset_ranges(batch: DataFrame) -> DataFrame:
    """Per topic partition in a batch: smallest offset, one past the largest, count."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def write_batch(
    batch: DataFrame,
    batch_id: int,
    paths: IngestionPaths,
    kinds=events.KINDS,
    sink: Callable[[DataFrame, int], None] | None = None,
    dedupe: bool = False,
) -> None:
    """Decode one micro-batch and write its documents, rejects and offset ranges."""
    batch = batch.where(F.col("topic").isin([k.topic for k in kinds])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = events.tag_all(batch, kinds).persist(StorageLevel.MEMORY_AND_DISK)
        docs = tagged.where(F.col("reason").isNull()).select(
            "partition", "offset", *events.DOCUMENT_COLUMNS, "collection"
        )
        if sink is None:
            docs.write.mode("overwrite").partitionBy("collection").parquet(
                f"{paths.documents}/batch_id={batch_id}"
            )
        else:
            sink(docs, batch_id)
        events.rejects(tagged).write.mode("overwrite").parquet(f"{paths.rejects}/batch_id={batch_id}")
        offset_ranges(batch).write.mode("overwrite").parquet(f"{paths.offsets}/batch_id={batch_id}")
        if dedupe:
            resend_positions(batch.sparkSession, batch, batch_id, paths).write.mode("overwrite").parquet(
                f"{paths.resends}/batch_id={batch_id}"
            )
        tagged.unpersist()
    finally:
        batch.unpersist()


def start_ingestion(
    source: DataFrame,
    root: str,
    kinds=events.KINDS,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    sink: Callable[[DataFrame, int], None] | None = None,
    query_name: str | None = None,
    dedupe: bool = False,
) -> StreamingQuery:
    """Start the ingestion of a topic-envelope stream into collections under ``root``.

    ``trigger`` is the micro-batch interval (5 seconds by default); ``available_now``
    instead processes everything available and stops, for bounded runs. ``dedupe`` also
    records producer resends, for ``read_documents(..., without_resends=True)``.
    """
    paths = IngestionPaths(root)
    writer = source.writeStream.foreachBatch(
        lambda df, bid: write_batch(df, bid, paths, kinds, sink, dedupe)
    ).option("checkpointLocation", paths.checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_drained(query: StreamingQuery) -> None:
    """Wait until a running query has processed all input available now, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return table_or_empty(spark, path, schema)


def read_documents(spark: SparkSession, root: str, without_resends: bool = False) -> DataFrame:
    """Every stored document: ``collection, partition, offset`` and the document fields.

    With ``without_resends``, documents recorded as producer resends are left out (the
    ingestion must have run with ``dedupe``).
    """
    paths = IngestionPaths(root)
    docs = _read_or_empty(spark, paths.documents, DOCUMENT_SCHEMA)
    if without_resends:
        resends = _read_or_empty(
            spark, paths.resends, "topic string, partition int, offset bigint, batch_id bigint"
        )
        topic = F.when(F.col("collection") == "user", events.USER_TOPIC).otherwise(events.BUSINESS_TOPIC)
        docs = docs.withColumn("_topic", topic).join(
            resends.select(F.col("topic").alias("_topic"), "partition", "offset"),
            ["_topic", "partition", "offset"],
            "left_anti",
        )
    return docs.select("collection", "partition", "offset", *events.DOCUMENT_COLUMNS)


def export_documents(docs: DataFrame, path: str, fmt: str = "json", options: dict[str, str] | None = None) -> None:
    """Write the documents of ``read_documents`` to the new folder ``path``, one sub-folder per collection.

    ``fmt`` is any file format that keeps nulls, empty strings and line breaks apart: JSON text with one
    document per line, Parquet, ORC, or Avro where its package is installed. CSV does not.
    """
    docs.write.format(fmt).options(**(options or {})).partitionBy("collection").save(path)


def restore_documents(spark: SparkSession, path: str, fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Read exported documents back, with the schema they were stored with."""
    docs = spark.read.format(fmt).options(**(options or {})).schema(EXPORT_SCHEMA).load(path)
    return docs.select("collection", "partition", "offset", *events.DOCUMENT_COLUMNS)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, IngestionPaths(root).rejects, REJECT_SCHEMA).drop("batch_id")


def read_offsets(spark: SparkSession, root: str) -> DataFrame:
    offs = _read_or_empty(spark, IngestionPaths(root).offsets, OFFSET_SCHEMA)
    return offs.select("batch_id", "topic", "partition", "from_offset", "until_offset", "messages")
