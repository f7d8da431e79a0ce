"""Topic logs in the envelope a topic subscription delivers.

A topic log is either a Kafka subscription (``format="kafka"``, connector required) or a
folder of Parquet files with the same envelope columns. Files give no broker to assign
offsets, so a file-log writer assigns partition and offset itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playrec.session import work_path
from playrec.sources.tables import spread, table_or_empty

ENVELOPE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
)
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet topic log as a batch frame."""
    return spread(spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS))


def stream_topic_log(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic log as a stream.

    For ``fmt="parquet"``, ``path`` is a folder watched for new files (``glob`` limits
    which names count). For ``fmt="kafka"``, ``options`` carry the connector settings
    (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``,
    ``maxOffsetsPerTrigger``), and keys and values arrive as binary like here.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(path).select(*ENVELOPE_COLUMNS)


def append_to_topic_log(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    receipt_path: str,
    partitions: int = 4,
) -> DataFrame:
    """Append ``topic, value`` messages to a Parquet topic log, assigning positions.

    Each message goes to partition ``xxhash64(event_id) mod partitions`` (its value's
    hash when there is no ``event_id``) and takes the next offsets of that partition,
    after any offsets already in the log. Many tasks number one partition: none ever holds
    more of it than one input task wrote. The placements are first written to ``receipt_path`` (every
    message column plus partition, offset and timestamp), so the log append and the
    returned receipts agree even when the log grows later.
    """
    extra = [c for c in messages.columns if c not in ("topic", "value")]
    key = F.col("event_id") if "event_id" in extra else F.col("value")
    placed = messages.withColumn("partition", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int"))
    existing = (
        spread(table_or_empty(spark, path, ENVELOPE_SCHEMA))
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("_base"))
    )
    # Rows are numbered inside the task that wrote them, after all rows of the tasks before it.
    # The upper bits of the row id name that task.
    staged = work_path(spark, "placed_messages")
    placed.withColumn("_row", F.monotonically_increasing_id()).write.parquet(staged)
    placed = spark.read.parquet(staged).withColumn("_task", F.shiftright("_row", 33))
    part = ["topic", "partition", "_task"]
    earlier = Window.partitionBy("topic", "partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"))
    before = before.select(*part, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy("_row")) - 1
    numbered = placed.withColumn("_within", within).join(before, part).withColumn("_n", F.col("_before") + F.col("_within"))
    receipts = numbered.join(existing, ["topic", "partition"], "left").select(
        *extra,
        "topic",
        "partition",
        (F.coalesce("_base", F.lit(0)) + F.col("_n")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    receipts.write.parquet(receipt_path)
    stored = spark.read.parquet(receipt_path)
    stored.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(path)
    return stored


def write_to_kafka(messages: DataFrame, options: dict[str, str]) -> None:
    """Publish ``topic, value`` rows (NULL keys) through the Kafka connector."""
    writer = messages.select(F.lit(None).cast("binary").alias("key"), "topic", F.col("value").cast("binary")).write.format("kafka")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
