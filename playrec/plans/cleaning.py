"""Jobs that parse, clean and report on the raw listening log, catalogue and aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playrec.operators import aliases as alias_ops
from playrec.operators import cleaning, listening
from playrec.plans import inputs
from playrec.session import work_path
from playrec.sources.keyed import KeyedTable


def parse_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays of every well-formed log line; malformed lines go to a rejects table."""
    good, _ = inputs.quarantined_plays(spark, data_dir)
    return good


def play_log_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed log lines counted per reason, with the smallest example line."""
    return cleaning.play_rejects_report(inputs.play_lines(spark, data_dir))


def clean_artist_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, item_id, name`` of every catalogue line with a tab and an integer id."""
    return inputs.catalog(spark, data_dir)


def parse_alias_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias pairs in file order; malformed lines go to a rejects table."""
    return inputs.quarantined_aliases(spark, data_dir)


def build_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One target per alias: the last line in file order wins."""
    return inputs.alias_map(spark, data_dir)


def alias_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases with several distinct targets, listing them and the winner."""
    return cleaning.alias_conflicts(inputs.aliases(spark, data_dir))


def canonicalize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays with aliased items replaced by their target, one hop only."""
    return inputs.canonical_plays(spark, data_dir)


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alias's chain end, hop count and cycle flag."""
    return alias_ops.resolve_chains(spark, inputs.alias_map(spark, data_dir))


def canonicalize_plays_full_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays with items mapped to the end of their alias chain."""
    mapping = inputs.alias_map(spark, data_dir)
    chains = alias_ops.resolve_chains(spark, mapping)
    return alias_ops.canonicalize_full_chain(inputs.plays(spark, data_dir), mapping, chains)


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids on two or more kept catalogue lines, with their distinct names."""
    return listening.catalog_duplicates(inputs.catalog(spark, data_dir))


def latest_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed artist-name table after merging the cleaned catalogue into it.

    The table keeps one row per ``item_id``; a merged row wins when its ``line_no`` is
    greater, so merge order and repeated merges do not change the result.
    """
    table = KeyedTable(spark, work_path(spark, "artist_names"), ["item_id"], "line_no")
    table.merge(listening.latest_names(inputs.catalog(spark, data_dir)).select("item_id", "name", "line_no"))
    return table.read("item_id int, name string, line_no bigint").select("item_id", "name", "line_no")


def misspelt_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose names are one typing error apart, for an editor of the alias list."""
    names = listening.latest_names(inputs.catalog(spark, data_dir))
    totals = listening.artist_play_totals(inputs.canonical_plays(spark, data_dir))
    return alias_ops.misspelt_names(names, inputs.alias_map(spark, data_dir), totals)
