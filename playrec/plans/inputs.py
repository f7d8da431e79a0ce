"""Loading and staging of the recommender's inputs, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.operators import cleaning
from playrec.session import configure, work_path
from playrec.sources.tables import read_lines_table, read_table


def play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_lines_table(spark, data_dir, "play_lines")


def artist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_lines_table(spark, data_dir, "artist_lines")


def alias_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_lines_table(spark, data_dir, "alias_lines")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "listener_requests")


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays of the good log lines, read lazily from the raw table."""
    return cleaning.parse_plays(play_lines(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_catalog(artist_lines(spark, data_dir))


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_aliases(alias_lines(spark, data_dir))


def alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.alias_map(aliases(spark, data_dir))


def canonical_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.canonicalize(plays(spark, data_dir), alias_map(spark, data_dir))


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back, cutting its lineage."""
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def quarantined_plays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return quarantine_plays(spark, play_lines(spark, data_dir))


def quarantine_plays(spark: SparkSession, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse log lines in one pass into a staged table of typed rows and rejected lines.

    Returns ``(plays, rejects)``, both read back from the staged table; the status
    partition keeps each read to its own side.
    """
    tagged = cleaning.tag_play_lines(lines)
    bad = F.col("reason").isNotNull()
    # Good rows keep only their typed columns: the raw line is stored for rejects alone.
    tagged = tagged.select(
        *cleaning.PLAY_COLUMNS,
        F.when(bad, F.col("line")).alias("line"),
        "reason",
        F.when(bad, "rejected").otherwise("ok").alias("status"),
    )
    path = work_path(spark, "play_log")
    tagged.write.partitionBy("status").parquet(path)
    staged = spark.read.schema(
        "user_id int, item_id int, rating double, line string, reason string, status string"
    ).parquet(path)
    good = staged.where(F.col("status") == "ok").select(*cleaning.PLAY_COLUMNS)
    bad = staged.where(F.col("status") == "rejected").select("line", "reason")
    return good, bad


def quarantined_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_aliases(spark, alias_lines(spark, data_dir))


def quarantine_aliases(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Write rejected alias lines to the work folder; return the good alias rows."""
    tagged = cleaning.tag_alias_lines(lines)
    staged = stage(tagged, spark, "alias_lines")
    return cleaning.valid_rows(staged, ["line_no", "alias_id", "canonical_id"])


def quarantined_canonical_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical plays from a quarantined parse of both the log and the alias file."""
    good, _ = quarantined_plays(spark, data_dir)
    mapping = cleaning.alias_map(quarantined_aliases(spark, data_dir))
    return cleaning.canonicalize(good, mapping)
