"""Helpers shared by the text operators."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playrec.session import configure, ensure_rdd_checkpoint_dir
from playrec.sources.tables import table_path

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One text table of a data folder, as the files hold it."""
    configure(spark)
    # Python workers on this machine find the package even where it is not installed.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(table_path(data_dir, name))


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, without its lineage.

    Later steps read the stored rows, so losing an executor never repeats what came before.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Send ``df`` to every executor if it has been counted and is small; else let Spark shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df


def words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, as UTF-8 bytes.

    ``bytes.lower`` changes A-Z alone and ``bytes.split`` cuts at exactly the white space
    of ``SPACE``, so this is the fast form of that definition.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def running_offsets(sizes: DataFrame, order: list[str], size: str, per: list[str] | None = None) -> DataFrame:
    """Add ``offset``: the sum of ``size`` over earlier rows by ``order``, within ``per``.

    Meant for tables of one row per partition or bucket, which stay small however many rows
    those hold.
    """
    window = Window.partitionBy(*(per or [])).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("offset", F.coalesce(F.sum(size).over(window), F.lit(0)).cast("bigint"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (``a``, ``b``): ``id`` and ``component``.

    ``component`` is the smallest id reachable; ids without a link are absent. The method
    alternates the large-star and small-star steps of Kiveris et al. (2014): every step
    replaces a node's links by links to its smallest neighbour, so the links never grow in
    number and turn into stars after a few rounds, whatever the shape of the graph.
    """
    edges = durable(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Large star: every larger neighbour links to the smallest neighbour.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        # Small star: every smaller neighbour, and the node itself, links to the smallest.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        edges = durable(small)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
