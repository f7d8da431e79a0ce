"""Readers for the raw inputs.

The three text inputs come either as Parquet tables of lines (``value`` plus, for the
catalogue and alias files, ``line_no``) or as plain text files. Both shapes end up as
``value string`` with an optional ``line_no bigint`` that gives file order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<data_dir>/<name>.parquet``."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``, or an empty frame if none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has task slots.

    Large inputs already split into many partitions and pass through untouched. A small
    table stored as one file and row group would otherwise be parsed by a single task;
    a round-robin repartition spreads it for the price of one small shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_lines_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of text lines: ``value`` and, where the table has one, ``line_no``."""
    return read_table(spark, data_dir, name)


def read_text_lines(spark: SparkSession, path: str, with_line_order: bool = True) -> DataFrame:
    """Plain text files as ``value`` rows, with a ``line_no`` that counts lines in file order from 0.

    Lines end at a line feed, a carriage return, or the two together. Files follow each other by name.
    However the files are split for reading, each line keeps its number: a first pass counts
    the lines of every split, and each split is shifted by the lines before it.
    """
    lines = spark.read.text(path)
    if not with_line_order:
        return lines
    ordered = lines.select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        ordered.groupBy("_file", "_block")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .select("_file", "_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    # One row per split of about 128 MB: small beside the lines, which thus stay where they are.
    numbered = ordered.join(F.broadcast(splits), ["_file", "_block"])
    return numbered.select("value", (F.col("_at") + F.col("_shift")).alias("line_no"))
