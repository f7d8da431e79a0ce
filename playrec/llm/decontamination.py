"""Benchmark questions in documents, also with changed numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, everything else into
lower-case words. Windows of templates are joined by hash. A question leaked word for word
matches, and so does one whose "12 km" became "15 miles". Placeholders make chance matches likelier,
so the values behind them are compared as well: wherever the question repeats a value, the document
must repeat its own. Each occurrence is judged alone, because a document may hold a question several
times with other values.

Everything is built from SQL functions. Only hashes travel through the join; the values are looked up
afterwards in the few documents with matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrec.llm.common import broadcast_if_small, durable

#: Template words in a window.
WINDOW = 8
#: Words in a window that must not be placeholders.
LEAST_WORDS = 5
#: Share of a question's windows that a document must hold.
COVERAGE = 0.5
#: Share of a question's values that must map to one value each.
CONSISTENCY = 0.8
UNITS = (
    "mm cm dm km m mg kg g t ml cl dl l ms s sec min h hr hrs kb mb gb tb hz khz mhz ghz w kw v a k c f "
    "seconds minutes hours days weeks months years metres meters kilometres kilometers miles feet inches yards "
    "grams kilograms tons tonnes pounds ounces litres liters gallons dollars euros cents percent degrees"
).split()

_NUMBER, _UNIT, _NAME = "\u0001", "\u0002", "\u0003"


def _tokens(text: str) -> str:
    """SQL for a text's words; numbers, units and names begin with the mark of their type."""
    plain = f"coalesce({text}, '')"
    # 3.5 and 1,200 are one number each.
    joined = rf"regexp_replace({plain}, r'(?<=[0-9])[.,:/](?=[0-9])', '')"
    numbers = rf"regexp_replace({joined}, r'(?<![\p{{L}}\p{{N}}])([0-9]+)', '{_NUMBER}$1 ')"
    units = rf"regexp_replace({numbers}, r'(?<=[0-9] {{1,2}})(?i)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])', '{_UNIT}$1')"
    # A capital after a word or comma does not start a sentence, so it starts a name.
    names = rf"regexp_replace({units}, r'(?<=[\p{{L}}\p{{N}},;] )(\p{{Lu}}\p{{Ll}})', '{_NAME}$1')"
    return rf"array_remove(split({names}, r'[^\p{{L}}\p{{N}}\x01-\x03]+'), '')"


def _windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``tokens`` and the hashes of the template's windows in order.

    Unfold them with outer generators: for others, Spark derives a filter on the windows and moves
    it down to the scan, where each window would build the whole template again.
    """
    tokens = docs.select(F.col(f"`{id_col}`").alias("id"), F.expr(_tokens(f"`{text_col}`")).alias("tokens"))
    typed = tokens.select(
        "*",
        F.expr(f"transform(tokens, w -> if(w < '\u0004', substring(w, 1, 1), lower(w)))").alias("template"),
    )
    return typed.select(
        "*",
        F.expr(
            f"if(size(template) < {WINDOW}, array(), transform(sequence(1, size(template) - {WINDOW - 1}),"
            f" i -> xxhash64(slice(template, i, {WINDOW}))))"
        ).alias("windows"),
    )


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs ``id``, ``item`` and ``windows`` for items that documents hold word for word.

    Both tables have ``id`` and ``tokens``. An item is cut into windows of its own words and values, or is
    one window if it is shorter, and all of them must follow each other in the document.
    """
    plain = "transform(tokens, w -> lower(ltrim('\u0001\u0002\u0003', w)))"
    wanted = items.select(F.col("id").alias("item"), F.expr(plain).alias("words")).where("size(words) > 0").distinct()
    wanted = wanted.withColumn("length", F.expr(f"least(size(words), {WINDOW})"))
    wanted = durable(
        wanted.select(
            F.xxhash64("item", "words").alias("version"),
            "item",
            "length",
            (F.size("words") - F.col("length") + 1).alias("windows"),
            F.posexplode(
                F.expr("transform(sequence(1, size(words) - length + 1), i -> xxhash64(slice(words, i, length)))")
            ).alias("item_at", "hash"),
        )
    )
    lengths = [row["length"] for row in wanted.select("length").distinct().collect()]
    if not lengths:
        return wanted.select(F.lit(None).cast(docs.schema["id"].dataType).alias("id"), "item", "windows")
    cut = ", ".join(
        f"if(size(words) < {n}, array(), transform(sequence(1, size(words) - {n - 1}),"
        f" i -> struct({n} as length, i as at, xxhash64(slice(words, i, {n})) as hash)))"
        for n in sorted(lengths)
    )
    placed = docs.select("id", F.expr(plain).alias("words")).select(
        "id", F.explode_outer(F.expr(f"concat({cut})")).alias("window")
    )
    return (
        placed.select("id", "window.*")
        .join(broadcast_if_small(wanted), ["length", "hash"])
        .groupBy("id", "item", "version", "windows", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count_distinct("item_at").alias("held"))
        .where("held = windows")
        .select("id", "item", "windows")
        .distinct()
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns the two ids, ``windows`` (how many of the item's template windows the document holds),
    ``coverage`` (their share) and ``changed_values`` (numbers, names and units that differ from the
    item's, in the occurrence that holds most of it). Null texts contain nothing. The template of an item
    with fewer words than a window, or with hardly any but placeholders, could be part of any text, so such
    an item must stand in the document word for word. Rows without an id are left out, and equal rows count once.
    """
    items = _windows(benchmark.where(F.col(f"`{item_col}`").isNotNull()), item_col, item_text_col)
    index = items.select(
        F.col("id").alias("item"), "tokens", "template", F.posexplode_outer("windows").alias("item_at", "hash")
    ).select(
        "item",
        "item_at",
        "hash",
        F.expr(f"slice(tokens, item_at + 1, {WINDOW})").alias("item_values"),
        F.expr(f"size(filter(slice(template, item_at + 1, {WINDOW}), w -> w >= '\u0004')) >= {LEAST_WORDS}").alias("telling"),
    )
    # Windows of hardly any but placeholders are in every text, so only the telling ones are searched.
    every = durable(index.where("hash is not null").distinct())
    index = every.where("telling")
    sizes = every.groupBy("item").agg(
        F.count_distinct("item_at").alias("item_windows"),
        F.count_distinct(F.expr("if(telling, item_at, null)")).alias("telling_windows"),
    ).where("telling_windows > 0")

    searched = _windows(docs.where(F.col(f"`{id_col}`").isNotNull()), id_col, text_col)
    placed = searched.select("id", F.posexplode_outer("windows").alias("at", "hash"))
    hits = durable(placed.join(broadcast_if_small(index.select("hash").distinct()), "hash"))
    # A document needs half of a question, so a window that many texts share stops here.
    pairs = hits.join(index.select("hash", "item", "item_at"), "hash")
    leaks = (
        pairs.groupBy("id", "item")
        .agg(F.count_distinct("item_at").alias("windows"))
        .join(sizes, "item")
        .where(f"windows >= {COVERAGE} * telling_windows")
    )
    leaks = durable(leaks.select("id", "item", "item_windows"))

    # All windows and the values behind placeholders, from the documents that may hold a question.
    named = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    holders = named.join(broadcast_if_small(leaks.select("id").distinct()), "id", "left_semi")
    found = _windows(holders, "id", "text").select("id", "tokens", F.posexplode_outer("windows").alias("at", "hash"))
    aligned = (
        found.select("id", "hash", "at", F.expr(f"slice(tokens, at + 1, {WINDOW})").alias("values"))
        .join(broadcast_if_small(every.select("hash").distinct()), "hash", "left_semi")
        .join(leaks.join(every, "item"), ["id", "hash"])
        # Null stands for all places together, which is how a question with inserted words is read.
        .withColumn("shift", F.explode(F.expr("if(telling, array(at - item_at, null), array(at - item_at))")))
        .withColumn("pairs", F.expr("filter(arrays_zip(item_values, values), p -> p.item_values < '\u0004')"))
        .select("id", "item", "item_windows", "shift", "item_at", "telling", F.explode_outer("pairs").alias("pair"))
    )
    occurrences = (
        aligned.groupBy("id", "item", "item_windows", "shift", "pair.item_values")
        .agg(
            F.count_distinct("pair.values").alias("n"),
            F.max(F.expr("pair.values = pair.item_values")).alias("same"),
            F.collect_set("item_at").alias("places"),
            F.max("telling").alias("telling"),
        )
        .groupBy("id", "item", "item_windows", "shift")
        .agg(
            F.avg(F.expr("if(item_values is null, null, cast(n = 1 as double))")).alias("consistent"),
            F.sum(F.expr("if(same, 0L, if(item_values is null, 0L, 1L))")).alias("changed"),
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            F.max("telling").alias("telling"),
        )
        .where(f"telling and coalesce(consistent, 1) >= {CONSISTENCY}")
    )
    values = (
        occurrences.groupBy("id", "item", "item_windows")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("bigint").alias("windows"),
            F.min(F.struct(-F.size("places"), "changed")).getField("changed").alias("changed_values"),
        )
        .withColumn("coverage", F.col("windows") / F.col("item_windows"))
        .where(f"coverage >= {COVERAGE}")
    )
    changed = values.select("id", "item", "windows", "coverage", "changed_values")
    rest = items.join(sizes, items["id"] == sizes["item"], "left_anti")
    whole = _whole_items(searched, rest).select(
        "id", "item", F.col("windows").cast("bigint"), F.lit(1.0).alias("coverage"), F.lit(0).cast("bigint").alias("changed_values")
    )
    return changed.union(whole).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "windows", "coverage", "changed_values"
    )
