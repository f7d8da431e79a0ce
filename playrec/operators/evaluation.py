"""Holdout evaluation by sampled per-user AUC.

The pipeline is: split canonical plays 90/10 with a seeded hash; number the item
universe densely; collect each user's held-out positives; draw as many negatives per user
from the universe; score positives and negatives with any scorer; compute each user's
share of (positive, negative) pairs won strictly; average over users.

Nothing here builds a users x items product or a per-user pair list. Negatives come from
a bounded per-user draw budget, and AUC uses per-score counts with a running sum. Both are numbered in
parts, so no window covers all draws or scores of a user.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playrec.functions.hashing import seeded_hash
from playrec.session import ensure_rdd_checkpoint_dir, task_count

Scorer = Callable[[DataFrame], DataFrame]
"""Adds a ``score`` column to ``user_id, item_id, ...`` pairs; may drop pairs."""

TRAIN_SHARE = 9000  # out of 10,000 hash buckets: the 90/10 holdout split
SCORE_RANGES = 8  # ranges of scores for each doubling
INDEX_BITS = 16  # items per numbering bucket of the dense index: at most 2^16


def holdout_split(canon: DataFrame, seed: int = 42) -> DataFrame:
    """Tag each row ``train`` or ``validation`` by ``h('split', seed, user, item, rating)``.

    Identical rows hash alike and land on the same side; the split needs no shuffle.
    """
    h = seeded_hash("split", seed, F.col("user_id"), F.col("item_id"), F.col("rating").cast("bigint"))
    side = F.when(F.pmod(h, F.lit(10000)) < TRAIN_SHARE, "train").otherwise("validation")
    return canon.select("user_id", "item_id", "rating", side.alias("split"))


def split_summary(split: DataFrame) -> DataFrame:
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.sum("rating").alias("plays"),
    )


def item_universe(split: DataFrame) -> DataFrame:
    """Distinct items of both sides, numbered 0..N-1 in ascending ``item_id``.

    A global ``row_number`` would run in one task. Instead items are bucketed by their
    high bits (at most 2^16 items per bucket, at most 2^16 buckets); rows are numbered
    inside each bucket and offset by the running total of earlier buckets' sizes.
    """
    items = split.select("item_id").distinct().withColumn(
        "_bucket", F.shiftright("item_id", INDEX_BITS)
    )
    sizes = items.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy("item_id")) - 1
    numbered = items.withColumn("_local", local)
    # At most 2^16 bucket rows: a proven bound, so the broadcast is safe.
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        "item_id", (F.col("_offset") + F.col("_local")).cast("bigint").alias("item_index")
    )


def user_positives(split: DataFrame) -> DataFrame:
    """Per user with validation rows: distinct held-out items and held-out rows."""
    return (
        split.where(F.col("split") == "validation")
        .groupBy("user_id")
        .agg(F.count_distinct("item_id").alias("positives"), F.count(F.lit(1)).alias("rows"))
    )


def _draws(
    users: DataFrame, n_items: int, seed: int, chunk: int
) -> DataFrame:
    """``user_id, draw, item_index`` for draws ``0 .. budget-1`` of each user.

    Draw ranges are first cut into chunks and spread over the cluster by a repartition,
    so a user with a huge budget is drawn by many tasks rather than one. Chunks are tiny beside their
    draws, so the number of tasks is given.
    """
    chunks = users.select(
        "user_id",
        "budget",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("budget") - 1, F.lit(chunk).cast("bigint"))).alias("_start"),
    ).repartition(task_count(users.sparkSession), "user_id", "_start")
    draws = chunks.select(
        "user_id",
        F.explode(
            F.sequence("_start", F.least(F.col("_start") + chunk, F.col("budget")) - 1)
        ).alias("draw"),
    )
    h = seeded_hash("neg", seed, F.col("user_id"), F.col("draw"))
    return draws.select("user_id", "draw", F.pmod(h, F.lit(n_items)).alias("item_index"))


def sample_negatives(
    spark: SparkSession,
    split: DataFrame,
    universe: DataFrame,
    positives: DataFrame | None = None,
    seed: int = 42,
    chunk: int = 4096,
    budget_factor: int = 2,
    budget_slack: int = 16,
) -> DataFrame:
    """Per user, the first P accepted draws of items not among the user's held-out items.

    Draw ``d`` picks item index ``h('neg', seed, user, d) mod N``. Drawing stops after P
    accepted draws or N draws. The first round draws ``min(N, 2P + 16)`` per user; users
    still short get their budget doubled (up to N) and are redrawn, so every user ends
    exactly as if drawing had continued one draw at a time. ``budget_factor`` and
    ``budget_slack`` set the first round's budget, ``factor * P + slack``.
    """
    if positives is None:
        positives = user_positives(split)
    n_items = universe.count()
    if n_items == 0:
        return spark.createDataFrame([], "user_id int, draw bigint, item_id int")
    held_out = (
        split.where(F.col("split") == "validation").select("user_id", "item_id").distinct()
    )
    pending = positives.select(
        "user_id",
        F.col("positives").cast("bigint").alias("p"),
        F.least(F.lit(n_items), budget_factor * F.col("positives") + budget_slack)
        .cast("bigint")
        .alias("budget"),
    )
    ensure_rdd_checkpoint_dir(spark)
    results: list[DataFrame] = []
    while True:
        accepted = (
            _draws(pending, n_items, seed, chunk)
            .join(universe, "item_index")
            .join(held_out, ["user_id", "item_id"], "left_anti")
            .select("user_id", "draw", "item_id")
            .checkpoint()
        )
        counts = accepted.groupBy("user_id").agg(F.count(F.lit(1)).alias("_got"))
        status = pending.join(counts, "user_id", "left").select(
            "user_id", "p", "budget", F.coalesce("_got", F.lit(0)).alias("_got")
        )
        done = (F.col("_got") >= F.col("p")) | (F.col("budget") >= n_items)
        results.append(_first_draws(accepted, status.where(done).select("user_id", "p"), chunk))
        short = status.where(~done)
        if short.limit(1).count() == 0:
            break
        pending = short.select(
            "user_id", "p", F.least(F.lit(n_items), F.col("budget") * 2).alias("budget")
        ).checkpoint()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        F.col("user_id").cast("int"), F.col("draw").cast("bigint"), F.col("item_id").cast("int")
    )


def _first_draws(accepted: DataFrame, wanted: DataFrame, chunk: int) -> DataFrame:
    """Each user's first ``p`` accepted draws.

    Draws are numbered inside chunks, and each chunk starts after those before it, so a user with very many
    draws is never sorted by one task.
    """
    chunked = accepted.withColumn("_chunk", F.expr(f"draw div {chunk}"))
    earlier = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        chunked.groupBy("user_id", "_chunk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .join(wanted, "user_id")
        .where(F.col("_before") < F.col("p"))
        .select("user_id", "_chunk", (F.col("p") - F.col("_before")).alias("_left"))
    )
    nth = F.row_number().over(Window.partitionBy("user_id", "_chunk").orderBy("draw"))
    return (
        chunked.withColumn("_k", nth)
        .join(starts, ["user_id", "_chunk"])
        .where(F.col("_k") <= F.col("_left"))
        .select("user_id", "draw", "item_id")
    )


def labelled_pairs(split: DataFrame, negatives: DataFrame) -> DataFrame:
    """Validation rows as label 1 (repeats kept) and sampled negatives as label 0."""
    pos = split.where(F.col("split") == "validation").select(
        "user_id", "item_id", F.lit(1).alias("label")
    )
    neg = negatives.select("user_id", "item_id", F.lit(0).alias("label"))
    return pos.unionByName(neg)


def popularity_scorer(train: DataFrame) -> Scorer:
    """Score a pair by its item's total training plays, 0.0 for unseen items."""
    totals = train.groupBy("item_id").agg(F.sum("rating").alias("_total"))

    def score(pairs: DataFrame) -> DataFrame:
        return pairs.join(totals, "item_id", "left").withColumn(
            "score", F.coalesce(F.col("_total"), F.lit(0.0))
        ).drop("_total")

    return score


def modulo_scorer(modulus: int = 1000, drop_divisor: int = 13) -> Scorer:
    """A fixed arithmetic scorer: ``item_id mod modulus``; unscored when divisible."""

    def score(pairs: DataFrame) -> DataFrame:
        return pairs.where(F.pmod("item_id", F.lit(drop_divisor)) != 0).withColumn(
            "score", F.pmod("item_id", F.lit(modulus)).cast("double")
        )

    return score


def auc_per_user(scored: DataFrame) -> DataFrame:
    """``user_id, auc, positives, negatives`` from labelled, scored pairs.

    AUC is the share of (positive, negative) pairs with the positive strictly higher;
    ties count 0 and repeats each count. Pairs are first counted per user and score;
    ``below`` is the running count of negatives at strictly lower scores, so
    ``auc = sum(p * below) / (P * N)``. NULL and NaN scores never count.

    The running count has two levels, inside ranges of scores and over a user's ranges, so a user with
    very many scores is spread over many tasks.
    """
    ok = scored.where(F.col("score").isNotNull() & ~F.isnan(F.col("score")))
    per_score = ok.groupBy("user_id", "score").agg(
        F.sum(F.col("label")).cast("bigint").alias("p"),
        F.sum(1 - F.col("label")).cast("bigint").alias("n"),
    )
    # Ranges grow with the size of a score, in both directions from 0, and never cut between equal scores.
    size = F.floor(SCORE_RANGES * F.log2(1 + 1024 * F.abs("score")))
    ranged = per_score.withColumn("range", F.signum("score").cast("bigint") * size)
    lower = Window.partitionBy("user_id", "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("below", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    per_range = inside.groupBy("user_id", "range").agg(
        F.sum(F.col("p") * F.col("below")).alias("wins"), F.sum("p").alias("p"), F.sum("n").alias("n")
    )
    earlier = Window.partitionBy("user_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    with_below = per_range.withColumn("below", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    per_user = with_below.groupBy("user_id").agg(
        F.sum(F.col("wins") + F.col("p") * F.col("below")).alias("wins"),
        F.sum("p").alias("positives"),
        F.sum("n").alias("negatives"),
    )
    return per_user.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(
        "user_id",
        (F.col("wins").cast("double") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
    )


def mean_auc(per_user: DataFrame) -> DataFrame:
    """One row: the unweighted mean AUC over users (NULL when none) and the user count."""
    return per_user.agg(F.avg("auc").alias("auc"), F.count(F.lit(1)).alias("users"))


def evaluate(pairs: DataFrame, scorer: Scorer) -> DataFrame:
    """Mean sampled AUC of ``scorer`` on labelled pairs."""
    return mean_auc(auc_per_user(scorer(pairs)))


def rank_models(results: DataFrame) -> DataFrame:
    """Number settings by AUC, best first; equal AUC puts the higher ``grid_index`` first.

    The results table has one row per setting, so the global window is small.
    """
    w = Window.orderBy(F.desc_nulls_last("auc"), F.desc("grid_index"))
    return results.withColumn("position", F.row_number().over(w).cast("int"))


def cold_start_coverage(split: DataFrame) -> DataFrame:
    """Validation rows whose user, item or either has no training row."""
    train = split.where(F.col("split") == "train")
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = train.select("item_id").distinct().withColumn("_i", F.lit(True))
    val = split.where(F.col("split") == "validation").select("user_id", "item_id")
    flagged = val.join(users, "user_id", "left").join(items, "item_id", "left").select(
        F.col("_u").isNull().alias("cu"), F.col("_i").isNull().alias("ci")
    )
    agg = flagged.agg(
        F.count(F.lit(1)).alias("v"),
        F.sum(F.col("cu").cast("bigint")).alias("u"),
        F.sum(F.col("ci").cast("bigint")).alias("i"),
        F.sum((F.col("cu") | F.col("ci")).cast("bigint")).alias("e"),
    )
    kinds = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("u").alias("cold")),
        F.struct(F.lit("item").alias("kind"), F.col("i").alias("cold")),
        F.struct(F.lit("either").alias("kind"), F.col("e").alias("cold")),
    )
    return agg.select("v", F.explode(kinds).alias("k")).select(
        F.col("k.kind").alias("kind"),
        F.col("v").alias("validation_rows"),
        F.coalesce(F.col("k.cold"), F.lit(0)).cast("bigint").alias("cold_rows"),
        F.try_divide(F.coalesce(F.col("k.cold"), F.lit(0)).cast("double"), F.col("v")).alias("share"),
    )


def negative_shortfall(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    got = negatives.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        positives.join(got, "user_id", "left")
        .select(
            "user_id",
            F.col("positives").cast("bigint"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("negatives"),
        )
        .where(F.col("negatives") < F.col("positives"))
        .withColumn("shortfall", F.col("positives") - F.col("negatives"))
    )


def list_quality(split: DataFrame, recommended: DataFrame, k: int) -> DataFrame:
    """One row: ``users``, and mean ``precision`` and ``recall`` of lists of ``k`` items against held-out items.

    ``recommended`` has ``user_id, item_id`` rows. Users with rows on both sides of the split count, each the
    same, also those without a list. Without users the means are null.
    """
    trained = split.where(F.col("split") == "train").select("user_id").distinct()
    held_out = split.where(F.col("split") == "validation").select("user_id", "item_id").distinct()
    hits = recommended.select("user_id", "item_id", F.lit(1).alias("hit"))
    per_user = held_out.join(trained, "user_id", "left_semi").join(hits, ["user_id", "item_id"], "left").groupBy("user_id").agg(
        F.count("hit").alias("hits"), F.count(F.lit(1)).alias("items")
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("items")).alias("recall"),
    )
