"""Parsing and cleaning of the three raw text inputs, and artist alias resolution.

Every parser returns a *tagged* frame: the typed columns plus ``line`` and ``reason``,
where ``reason`` is NULL for a good line. ``valid_rows`` and ``rejected_rows`` pick the two
sides, so one scan feeds both the typed table and the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrec.functions.text import int32_field, is_int_text, strip_control_ends, strip_trailing

PLAY_COLUMNS = ["user_id", "item_id", "rating"]


def valid_rows(tagged: DataFrame, columns: list[str]) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).select(*columns)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select("line", "reason")


# ---------------------------------------------------------------------------------------
# Listening log: "USER ARTIST COUNT"
# ---------------------------------------------------------------------------------------


# A well-formed play line: three integer fields split by single spaces, trailing spaces.
PLAY_LINE = r"^[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+ *\z"


def _field(v, i: int):
    """Field ``i`` (0-based) of a line split at single spaces, by substring scanning."""
    return F.substring_index(F.substring_index(v, " ", i + 1), " ", -1)


def tag_play_lines(lines: DataFrame) -> DataFrame:
    """Parse ``USER ARTIST COUNT`` lines into ``user_id, item_id, rating, line, reason``.

    Trailing spaces are dropped, then the line must split at single spaces into exactly
    three signed ASCII integers that fit 32 bits. The first failing rule names the reason:
    ``empty``, ``field_count``, ``not_integer`` or ``out_of_range``. Zero and negative
    counts are kept; nothing is merged.

    One anchored pattern recognises well-formed lines; the field-by-field rules run only
    for lines that fail it, so the common case costs one regex and three substring scans.
    """
    v = F.col("value")
    names = [f"_{c}" for c in PLAY_COLUMNS]
    ints = F.struct(*[_field(v, i).try_cast("int").alias(name) for i, name in enumerate(names)])
    parsed = F.struct(v.alias("line"), F.when(v.rlike(PLAY_LINE), ints).alias("_ints"))
    # A one-element explode keeps all that follows above the parse: each line is parsed
    # once, after any repartition that spreads the lines, instead of the parse being
    # copied into the reason, every column and a filter pushed down to the scan.
    read = lines.select(F.explode(F.array(parsed)).alias("_p")).select("_p.line", "_p._ints.*")

    line = F.col("line")
    fields = F.split(strip_trailing(line, " "), " ", -1)
    parts = [F.get(fields, i) for i in range(3)]
    all_int_text = is_int_text(parts[0]) & is_int_text(parts[1]) & is_int_text(parts[2])
    user_id, item_id, rating = map(F.col, names)
    reason = (
        F.when(user_id.isNotNull() & item_id.isNotNull() & rating.isNotNull(), F.lit(None))
        .when(line == "", F.lit("empty"))
        .when(F.size(fields) != 3, F.lit("field_count"))
        .when(~all_int_text, F.lit("not_integer"))
        .otherwise(F.lit("out_of_range"))
    ).cast("string")
    return read.select(
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        rating.cast("double").alias("rating"),
        "line",
        reason.alias("reason"),
    )


def parse_plays(lines: DataFrame) -> DataFrame:
    """Typed plays ``user_id int, item_id int, rating double`` of the good lines."""
    return valid_rows(tag_play_lines(lines), PLAY_COLUMNS)


def play_rejects_report(lines: DataFrame) -> DataFrame:
    """Malformed lines per reason, with the smallest such line as an example."""
    return (
        rejected_rows(tag_play_lines(lines))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line").alias("example"))
    )


# ---------------------------------------------------------------------------------------
# Artist catalogue: "ID<TAB>NAME"
# ---------------------------------------------------------------------------------------


def clean_catalog(lines: DataFrame) -> DataFrame:
    """``line_no, item_id, name`` for each catalogue line whose id is a 32-bit integer.

    The line splits at its first tab; lines without a tab or with a bad id are dropped
    silently. The name keeps inner tabs, case and Unicode; only characters at or below
    U+0020 are stripped from its ends, and an empty name is kept.
    """
    halves = F.split(F.col("value"), "\t", 2)
    item_id = int32_field(F.get(halves, 0))
    return lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        item_id.alias("item_id"),
        strip_control_ends(F.get(halves, 1)).alias("name"),
    ).where((F.size(halves) == 2) & F.col("item_id").isNotNull())


# ---------------------------------------------------------------------------------------
# Alias file: "ALIAS<TAB>CANONICAL[<TAB>...]"
# ---------------------------------------------------------------------------------------


def tag_alias_lines(lines: DataFrame) -> DataFrame:
    """Parse alias lines into ``line_no, alias_id, canonical_id, line, reason``.

    Fields split at every tab, trailing empty fields dropped. Lines whose first field is
    empty (empty lines included) are skipped: they appear on neither side. Otherwise both
    of the first two fields must be signed ASCII integers fitting 32 bits, with no spaces;
    extra fields are ignored.
    """
    v = F.col("value")
    fields = F.split(strip_trailing(v, "\t"), "\t", -1)
    first, second = F.get(fields, 0), F.get(fields, 1)
    alias_id, canonical_id = int32_field(first), int32_field(second)
    reason = (
        F.when(F.size(fields) < 2, F.lit("field_count"))
        .when(~(is_int_text(first) & is_int_text(second)), F.lit("not_integer"))
        .when(alias_id.isNull() | canonical_id.isNull(), F.lit("out_of_range"))
    )
    return lines.where(first != "").select(
        F.col("line_no").cast("bigint").alias("line_no"),
        alias_id.alias("alias_id"),
        canonical_id.alias("canonical_id"),
        v.alias("line"),
        reason.alias("reason"),
    )


def parse_aliases(lines: DataFrame) -> DataFrame:
    """``line_no, alias_id, canonical_id`` of the good alias lines."""
    return valid_rows(tag_alias_lines(lines), ["line_no", "alias_id", "canonical_id"])


def alias_rejects(lines: DataFrame) -> DataFrame:
    tagged = tag_alias_lines(lines)
    return tagged.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def alias_map(aliases: DataFrame) -> DataFrame:
    """One ``canonical_id`` per ``alias_id``: the target of its last line in file order."""
    return aliases.groupBy("alias_id").agg(
        F.max_by("canonical_id", "line_no").alias("canonical_id")
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Aliases with two or more distinct targets, their targets and the winning one."""
    return (
        aliases.groupBy("alias_id")
        .agg(
            F.count_distinct("canonical_id").alias("targets"),
            F.count(F.lit(1)).alias("lines"),
            F.max_by("canonical_id", "line_no").alias("winner"),
            F.array_sort(F.collect_set("canonical_id")).alias("target_list"),
        )
        .where(F.col("targets") >= 2)
        .select("alias_id", "targets", "lines", "winner", "target_list")
    )


def canonicalize(plays: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace aliased item ids by their target, one hop only, keeping every row.

    ``mapping`` is ``alias_id, canonical_id`` with one row per alias. The join is a plain
    left join: adaptive execution broadcasts the mapping when its measured size allows,
    and otherwise splits the skewed popular-artist partitions of the sort-merge join.
    """
    m = mapping.select(F.col("alias_id").alias("_alias"), F.col("canonical_id").alias("_target"))
    joined = plays.join(m, plays["item_id"] == m["_alias"], "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("_target"), F.col("item_id")).alias("item_id"),
        F.col("item_id").alias("raw_item_id"),
        "rating",
    )
