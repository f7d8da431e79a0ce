"""Jobs that describe listening: per-artist and per-listener statistics and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playrec.operators import listening
from playrec.plans import inputs


def artist_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct listeners, lines and total plays per canonical artist."""
    return listening.artist_listener_counts(inputs.canonical_plays(spark, data_dir))


def artist_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays and lines per canonical artist: the popularity baseline's scores."""
    return listening.artist_play_totals(inputs.canonical_plays(spark, data_dir))


def top_artists_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 canonical artists with most distinct listeners, with current names."""
    counts = listening.artist_listener_counts(inputs.canonical_plays(spark, data_dir))
    names = listening.latest_names(inputs.catalog(spark, data_dir))
    return listening.top_by_listeners(counts, names, 100)


def listener_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listener lines, distinct artists, total and largest counts, top artist share."""
    return listening.listener_profile(inputs.canonical_plays(spark, data_dir))


def play_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of per-line play counts in powers of two."""
    return listening.play_count_distribution(inputs.plays(spark, data_dir))


def orphan_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played canonical artists missing from the cleaned catalogue, with their volume."""
    return listening.orphan_plays(inputs.canonical_plays(spark, data_dir), inputs.catalog(spark, data_dir))


def user_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's distinct raw artist ids with line counts and total plays."""
    return listening.user_item_totals(inputs.plays(spark, data_dir))


def named_listening_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's raw-id history with catalogue names and per-artist totals."""
    totals = listening.user_item_totals(inputs.plays(spark, data_dir))
    return listening.named_history(totals, inputs.catalog(spark, data_dir))


def listener_artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named artists each requested listener has played, by raw artist id."""
    good, _ = inputs.quarantined_plays(spark, data_dir)
    users = listening.requested_users(inputs.requests(spark, data_dir))
    return listening.history_for_users(good, users, inputs.catalog(spark, data_dir))


def popularity_top5_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-played canonical artists with every catalogue name they carry."""
    totals = listening.artist_play_totals(inputs.canonical_plays(spark, data_dir))
    top = listening.top_by_plays(totals, 5)
    names = listening.distinct_names(inputs.catalog(spark, data_dir))
    return top.join(names, "item_id").select("position", "item_id", "total_plays", "name")


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct listeners per canonical artist, with exact plays."""
    return listening.approx_listeners(inputs.canonical_plays(spark, data_dir))


def approx_user_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of per-listener total plays."""
    return listening.approx_total_quantiles(inputs.canonical_plays(spark, data_dir))


def artists_heard_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of artists that at least 1% of all listeners share, with confidence and lift."""
    heard = inputs.canonical_plays(spark, data_dir).select("user_id", "item_id").distinct()
    names = listening.latest_names(inputs.catalog(spark, data_dir))
    return listening.heard_together(inputs.stage(heard, spark, "heard"), names)
