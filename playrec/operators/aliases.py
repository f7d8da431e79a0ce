"""Alias chains: follow each alias to the end of its chain, or detect its cycle.

The alias map is a functional graph (one target per alias). Walking it one step per job
would take as many rounds as the longest chain, so the walk uses pointer doubling: in
round k every alias learns where it stands after 2^k steps, with one self-join of the
state table per round. After its first step a walk only visits aliases that are also some
alias's target (the set T), so no walk takes more than |T| + 1 steps before it ends or
revisits an id; after R = ceil(log2(|T| + 2)) rounds every walk that ends has ended, and
every alias still walking is caught in a cycle.

For a cyclic alias the number of hops before a revisit is ``t + c``: the tail length
``t`` to its first cycle node plus the cycle length ``c``. Cycle nodes are exactly the
positions reached after 2^R > t + c steps; a cycle is labelled by its smallest id, and
tails are measured with a second doubling pass that stops at cycle nodes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.session import ensure_rdd_checkpoint_dir


def _doubling(spark: SparkSession, edges: DataFrame, rounds: int) -> DataFrame:
    """Jump along ``node -> nxt`` edges until a stop, doubling the stride each round.

    ``edges``: ``node, nxt, stop`` where ``stop`` means the walk ends on reaching ``nxt``.
    Returns ``node, pos, steps, done, low``: the position after ``steps`` steps (the end
    when ``done``) and the smallest node id among the ``steps`` nodes left so far.
    """
    ensure_rdd_checkpoint_dir(spark)
    state = edges.select(
        "node",
        F.col("nxt").alias("pos"),
        F.lit(1).cast("int").alias("steps"),
        F.col("stop").alias("done"),
        F.col("node").alias("low"),
    ).checkpoint()
    for _ in range(rounds):
        # Stop once every walk has ended; this also skips empty inputs, whose
        # self-joins would otherwise only grow the plan.
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        ahead = state.select(
            F.col("node").alias("a_node"),
            F.col("pos").alias("a_pos"),
            F.col("steps").alias("a_steps"),
            F.col("done").alias("a_done"),
            F.col("low").alias("a_low"),
        )
        j = state.join(ahead, (~state["done"]) & (state["pos"] == ahead["a_node"]), "left")
        moving = ~F.col("done") & F.col("a_node").isNotNull()
        moved = j.select(
            "node",
            F.when(moving, F.col("a_pos")).otherwise(F.col("pos")).alias("pos"),
            F.when(moving, F.col("steps") + F.col("a_steps")).otherwise(F.col("steps")).alias("steps"),
            (F.col("done") | F.coalesce(F.col("a_done"), F.lit(False))).alias("done"),
            F.when(moving, F.least("low", "a_low")).otherwise(F.col("low")).alias("low"),
        ).persist()
        # Persisting first lets the checkpoint write the round without recomputing it.
        state = moved.checkpoint()
        moved.unpersist()
    return state


def resolve_chains(spark: SparkSession, mapping: DataFrame) -> DataFrame:
    """``alias_id, final_id, hops, cyclic`` for every alias of a one-target-per-alias map."""
    ensure_rdd_checkpoint_dir(spark)
    mapping = mapping.select("alias_id", "canonical_id").checkpoint()
    keys = mapping.select(F.col("alias_id").alias("_k"))
    edges = (
        mapping.join(keys, mapping["canonical_id"] == keys["_k"], "left")
        .select(
            F.col("alias_id").alias("node"),
            F.col("canonical_id").alias("nxt"),
            F.col("_k").isNull().alias("stop"),
        )
        .checkpoint()
    )
    # After its first step a walk only visits aliases that are some alias's target, so
    # no walk is longer than |T| + 1 steps before it ends or revisits an id.
    targets = edges.where(~F.col("stop")).select("nxt").distinct().count()
    rounds = max(1, math.ceil(math.log2(targets + 2)))
    walked = _doubling(spark, edges, rounds)
    ended = walked.where("done").select(
        F.col("node").alias("alias_id"),
        F.col("pos").alias("final_id"),
        F.col("steps").alias("hops"),
        F.lit(False).alias("cyclic"),
    )
    looping = walked.where(~F.col("done"))
    # Positions after >= M steps are exactly the cycle nodes; label cycles by their minimum.
    cycle_nodes = looping.select(F.col("pos").alias("cnode")).distinct()
    labelled = cycle_nodes.join(
        looping.select(F.col("node").alias("cnode"), F.col("low").alias("label")), "cnode"
    )
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("clen"))
    cycle_len = labelled.join(sizes, "label").select("cnode", "clen").checkpoint()
    # Tails: from each looping non-cycle node, steps to the first cycle node.
    tail_edges = (
        looping.select("node")
        .join(cycle_len.select(F.col("cnode").alias("node")), "node", "left_anti")
        .join(edges.select("node", "nxt"), "node")
        .join(cycle_len.select(F.col("cnode").alias("nxt"), F.lit(True).alias("stop")), "nxt", "left")
        .select("node", "nxt", F.coalesce("stop", F.lit(False)).alias("stop"))
    )
    tails = _doubling(spark, tail_edges, rounds).select(
        F.col("node").alias("alias_id"), F.col("steps").alias("tail"), F.col("pos").alias("cnode")
    )
    on_cycle = cycle_len.select(
        F.col("cnode").alias("alias_id"), F.col("clen").cast("int").alias("hops")
    )
    off_cycle = tails.join(cycle_len, "cnode").select(
        "alias_id", (F.col("tail") + F.col("clen")).cast("int").alias("hops")
    )
    cyclic = on_cycle.unionByName(off_cycle).select(
        "alias_id",
        F.lit(None).cast("int").alias("final_id"),
        "hops",
        F.lit(True).alias("cyclic"),
    )
    return ended.unionByName(cyclic).select(
        F.col("alias_id").cast("int"),
        F.col("final_id").cast("int"),
        F.col("hops").cast("int"),
        F.col("cyclic").cast("boolean"),
    )


def canonicalize_full_chain(plays: DataFrame, mapping: DataFrame, chains: DataFrame) -> DataFrame:
    """Map each play's item to the end of its alias chain; cyclic aliases take one hop."""
    target = chains.join(mapping, "alias_id").select(
        F.col("alias_id").alias("_alias"),
        F.when(F.col("cyclic"), F.col("canonical_id")).otherwise(F.col("final_id")).alias("_target"),
    )
    joined = plays.join(target, plays["item_id"] == target["_alias"], "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("_target"), F.col("item_id")).alias("item_id"),
        F.col("item_id").alias("raw_item_id"),
        "rating",
    )


#: Runs of white space as Unicode defines it, no-break spaces included.
UNICODE_SPACE = r"\p{IsWhite_Space}+"


def same_name_key(name: Column) -> Column:
    """Names with equal keys differ only in case and in the amount and kind of white space."""
    return F.trim(F.regexp_replace(F.lower(name), UNICODE_SPACE, " "))


def _keyed_names(names: DataFrame, mapping: DataFrame, totals: DataFrame) -> DataFrame:
    """``key, item_id, name, plays`` of the ids that are no aliases yet; blank names stay out."""
    known = mapping.select(F.col("alias_id").alias("item_id"))
    return (
        names.join(known, "item_id", "left_anti")
        .withColumn("key", same_name_key(F.col("name")))
        .where("key <> ''")
        .join(totals.select("item_id", "total_plays"), "item_id", "left")
        .select("key", "item_id", "name", F.coalesce("total_plays", F.lit(0.0)).alias("plays"))
    )


def suggest_aliases(names: DataFrame, mapping: DataFrame, totals: DataFrame) -> DataFrame:
    """Ids that share a name with a more played id, as ``alias_id, canonical_id, name, alias_plays, canonical_plays``.

    ``names`` has one ``name`` per ``item_id``; ids that ``mapping`` already lists as aliases stay out. The most played id of a name is the
    canonical one (ties: the smaller). Names without any visible character are ignored.
    """
    played = _keyed_names(names, mapping, totals)
    # The greatest of (plays, -id) is the most played id, and among equals the smallest.
    best = F.max(F.struct("plays", (-F.col("item_id").cast("bigint")).alias("minus_id"))).alias("best")
    chosen = played.groupBy("key").agg(best, F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return (
        played.join(chosen, "key")
        .where(F.col("item_id") != -F.col("best.minus_id"))
        .select(
            F.col("item_id").alias("alias_id"),
            (-F.col("best.minus_id")).cast("int").alias("canonical_id"),
            "name",
            F.col("plays").alias("alias_plays"),
            F.col("best.plays").alias("canonical_plays"),
        )
    )


def misspelt_names(names: DataFrame, mapping: DataFrame, totals: DataFrame, least_length: int = 4) -> DataFrame:
    """Pairs of ids whose names are one typing error apart, the less played one as ``alias_id``.

    An error is one character inserted, removed or replaced, or two neighbours swapped, in names as
    ``same_name_key`` compares them. Of several ids with one such name the most played stands for all
    (ties: the smaller id). Names shorter than ``least_length`` are left out.

    Two such names become equal when at most one character is removed from each. So names meet by
    equi-join on what is left of them, and only those are compared. A remainder is shared by few
    names: they are distinct and differ from it in one character.
    """
    best = F.max(F.struct("plays", (-F.col("item_id").cast("bigint")).alias("minus_id"), "name")).alias("best")
    chosen = (
        _keyed_names(names, mapping, totals)
        .where(F.char_length("key") >= least_length)
        .groupBy("key")
        .agg(best)
        .select("key", (-F.col("best.minus_id")).cast("int").alias("id"), "best.name", "best.plays")
    )
    rest = F.expr(
        "transform(sequence(0, char_length(key)), at -> xxhash64(if(at = 0, key, overlay(key placing '' from at for 1))))"
    )
    cut = chosen.select("id", "key", F.posexplode(rest).alias("at", "rest"))
    first = cut.select("rest", *[F.col(c).alias(f"a_{c}") for c in ("id", "key", "at")])
    second = cut.select("rest", *[F.col(c).alias(f"b_{c}") for c in ("id", "key", "at")])
    swapped = F.expr(
        "concat(left(a_key, least(a_at, b_at) - 1), substring(a_key, least(a_at, b_at) + 1, 1),"
        " substring(a_key, least(a_at, b_at), 1), substring(a_key, least(a_at, b_at) + 2))"
    )
    one_edit = F.levenshtein("a_key", "b_key", 1) >= 0
    near = (
        first.join(second, "rest")
        .where("a_id < b_id")
        .where(one_edit | (F.expr("a_at > 0 and b_at > 0") & (swapped == F.col("b_key"))))
        .select("a_id", "b_id")
        .distinct()
    )
    a = chosen.select(F.col("id").alias("a_id"), F.struct("plays", "id", "name").alias("a"))
    b = chosen.select(F.col("id").alias("b_id"), F.struct("plays", "id", "name").alias("b"))
    # Of equally played ids the smaller leads, and that is always a.
    return (
        near.join(a, "a_id")
        .join(b, "b_id")
        .select(
            F.expr("if(b.plays > a.plays, a, b)").alias("alias"), F.expr("if(b.plays > a.plays, b, a)").alias("canonical")
        )
        .select(
            F.col("alias.id").alias("alias_id"),
            F.col("canonical.id").alias("canonical_id"),
            F.col("alias.name").alias("alias_name"),
            F.col("canonical.name").alias("canonical_name"),
            F.col("alias.plays").alias("alias_plays"),
            F.col("canonical.plays").alias("canonical_plays"),
        )
    )
