"""Personal data in texts: what fixed patterns match, and what their contexts reveal beyond that.

E-mail addresses, IP addresses, card numbers and phone numbers are seeds. The two words before a seed
are its lexical pattern. Patterns and the values found after them form a graph: a pattern is as good as
the share of its occurrences that personal data follows, a value is as good as its patterns. Scores
pass along the graph for a few rounds. Values that end up with a high score are identifiers, although no
fixed pattern knows them: disguised addresses, or numbers of an unusual form.

Everything is built-in expressions and joins. Only matches are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrec.llm.common import SPACE, broadcast_if_small, durable

#: Java patterns by kind, matched from left to right without overlaps. Possessive repeats and the conditions on
#: what stands before keep the time linear, also in very long runs of letters or digits.
SEEDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may turn out to be an identifier: addresses with a spelt-out @, and numbers with at least six digits.
CANDIDATE = (
    r"(?<![\p{L}\p{N}._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]{1,64}+(?:\.[A-Za-z0-9-]{1,64}+)+"
    r"|(?<![\p{L}\p{N}])[0-9](?:[\x20()./-]{0,2}[0-9]){5,30}+(?![\p{L}\p{N}])"
)
#: A character without which a text has no match of the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Characters before a match that are searched for its two words of context.
CONTEXT = 80
#: Different seeds that a pattern needs, and the score from which a value counts as an identifier.
LEAST_SEEDS = 3
ACCEPTED = 0.6
ROUNDS = 4


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern with the length of the text before each, counted from the match before."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    found = F.transform(
        F.filter(pieces, lambda x: x["value"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(x["gap"]).alias("gap"),
            F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
            x["value"].alias("value"),
        ),
    )
    needed = NEEDED.get(kind)
    return F.when(text.contains(needed), found).otherwise(F.slice(found, 1, 0)) if needed else found


def _valid(kind: Column, value: Column) -> Column:
    """IP parts of at most 255; 16 to 19 card digits with a right check digit; 8 to 15 phone digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    # Every second digit from the right counts twice, less 9 if that has two digits.
    doubled = F.transform(
        F.split(F.reverse(digits), "(?!^)(?!$)"),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d > "4", 9).otherwise(0)),
    )
    checked = F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.when(F.length(digits).between(16, 19), checked).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(kind == "email")
    )


def _context_key(first: Column, second: Column) -> Column:
    return F.xxhash64(F.lower(first), F.lower(second))


def _spans(scanned: DataFrame) -> DataFrame:
    """One row per match: its place in code points, whether it is a seed, and its context's key."""
    rows = scanned.select("row_id", F.inline("found"))
    size = F.length("value")
    earlier = Window.partitionBy("row_id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    words = F.split(F.col("before"), SPACE)
    # The last piece is empty if white space ends the context, so the words are the two before it.
    whole = (F.size(words) >= 4) | ((F.size(words) == 3) & (F.length("before") < CONTEXT))
    context = F.when(
        whole & (F.element_at(words, -1) == "") & (F.get(words, F.size(words) - 3) != ""),
        _context_key(F.get(words, F.size(words) - 3), F.get(words, F.size(words) - 2)),
    )
    placed = rows.select(
        "row_id", "kind", "value", context.alias("context"), _valid(F.col("kind"), F.col("value")).alias("seed"),
        F.sum(F.col("gap") + size).over(earlier).alias("end"),
    )
    return placed.select("*", (F.col("end") - size).alias("start")).where("seed or kind = 'candidate'")


def _outside_seeds(spans: DataFrame) -> DataFrame:
    """Candidates that overlap no seed of their text."""
    by_start = Window.partitionBy("row_id").orderBy("start", "end")
    last_end = F.max(F.when(F.col("seed"), F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    next_start = F.min(F.when(F.col("seed"), F.col("start"))).over(by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    free = (F.coalesce(last_end, F.lit(0)) <= F.col("start")) & (F.coalesce(next_start, F.col("end")) >= F.col("end"))
    return spans.select("*", free.alias("free")).where("not seed and free").drop("free")


def _occurrences(docs: DataFrame, text: Column, contexts: DataFrame) -> DataFrame:
    """How often each context occurs in all texts with a word after it, whatever that is."""
    words = docs.select(F.split(text, SPACE).alias("w")).where("size(w) > 2")
    pairs = words.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size("w") - 3), lambda i: _context_key(F.get("w", i), F.get("w", i + 1))
            )
        ).alias("context")
    )
    return pairs.join(broadcast_if_small(contexts), "context", "left_semi").groupBy("context").agg(F.count(F.lit(1)).alias("times"))


def _score_values(graph: DataFrame, times: DataFrame) -> DataFrame:
    """``value, kind, score`` of values that are no seeds, after a few rounds between patterns and values.

    ``graph`` has one row per context and value, with the number of their joint occurrences ``n``.
    """
    graph = durable(graph.join(times, "context"))
    scores = graph.where("seed").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    seeds = scores
    for _ in range(ROUNDS):
        share = F.sum(F.col("score") * F.col("n")) / F.greatest(F.first("times"), F.sum("n"))
        patterns = (
            graph.drop("kind").join(scores, "value").groupBy("context", "kind").agg(
                share.alias("trust"), F.count(F.lit(1)).alias("values")
            )
            .where(F.col("values") >= LEAST_SEEDS)
            .groupBy("context").agg(F.max_by("kind", "trust").alias("kind"), F.least(F.max("trust"), F.lit(0.999)).alias("trust"))
        )
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        found = (
            graph.where("not seed").drop("kind").join(patterns, "context")
            .groupBy("value").agg(F.max_by("kind", "trust").alias("kind"), (1 - doubt).alias("score"))
        )
        scores = durable(seeds.union(found.select("value", "kind", "score")))
    return scores.join(seeds.select("value").distinct(), "value", "left_anti")


def find_identifiers(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, and ``identifiers``: the personal data of each text.

    Each entry has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``seed``: false for what only
    its context gave away. They are ordered by kind as in ``SEEDS``, then by place. Null and empty texts have
    none; repeated rows stay apart. A column named ``identifiers`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "identifiers")]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    has_digit = text.rlike("[0-9@]|[\\[(](?:at|AT)[\\])]")
    found = F.concat(*[_matches(text, kind, pattern) for kind, pattern in {**SEEDS, "candidate": CANDIDATE}.items()])
    scanned = durable(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            F.when(has_digit, found).alias("found"),
        )
    )
    spans = durable(_spans(scanned))
    seeds = spans.where("seed")
    candidates = _outside_seeds(spans)
    graph = seeds.union(candidates.select(*seeds.columns)).where("context is not null")
    graph = graph.groupBy("context", "value", "seed", "kind").agg(F.count(F.lit(1)).alias("n"))
    known = graph.where("seed").groupBy("context").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= LEAST_SEEDS)
    contexts = durable(graph.where("not seed").join(known, "context", "left_semi").select("context").distinct())
    if not contexts.isEmpty():
        scored = _score_values(graph, _occurrences(docs, text, contexts)).where(F.col("score") >= ACCEPTED)
        learned = candidates.drop("kind").join(scored.select("value", "kind"), "value")
        seeds = seeds.unionByName(learned)
    order = F.array_position(F.array(*[F.lit(k) for k in SEEDS]), F.col("kind"))
    entry = F.struct(order.alias("order"), F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), "kind", "seed")
    listed = seeds.groupBy("row_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    clean = F.transform(F.coalesce("entries", F.array()), lambda e: F.struct(e["kind"], e["start"], e["end"], e["seed"]))
    return scanned.join(listed, "row_id", "left").select(
        *[F.col("row")[c].alias(c) for c in kept],
        clean.cast("array<struct<kind:string,start:int,end:int,seed:boolean>>").alias("identifiers"),
    )
