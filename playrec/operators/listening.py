"""Listening statistics over typed or canonical plays.

Aggregations group first by the finest key they need (user and item, or item) so that
map-side partial aggregation collapses the heavy users and popular artists before any
shuffle; joins to the catalogue happen after aggregation, on one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def artist_listener_counts(canon: DataFrame) -> DataFrame:
    """Per canonical item: distinct listeners, lines and total plays."""
    return canon.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("rating").alias("total_plays"),
    )


def artist_play_totals(canon: DataFrame) -> DataFrame:
    """Per canonical item: the sum of play counts and the number of lines."""
    return canon.groupBy("item_id").agg(
        F.sum("rating").alias("total_plays"), F.count(F.lit(1)).alias("lines")
    )


def top_by_listeners(counts: DataFrame, names: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` items with most listeners (ties: smaller id), with their current name.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition, so no full sort of the items happens.
    """
    top = counts.orderBy(F.desc("listeners"), F.asc("item_id")).limit(k)
    ranked = top.withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.desc("listeners"), F.asc("item_id"))).cast("int"),
    )
    return ranked.join(names.select("item_id", "name"), "item_id", "left").select(
        "position", "item_id", "listeners", "name"
    )


def top_by_plays(totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-played items (ties: smaller id) with ``position`` 1..k."""
    order = [F.desc("total_plays"), F.asc("item_id")]
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def listener_profile(canon: DataFrame) -> DataFrame:
    """Per listener: lines, distinct items, total and largest counts, top item's share."""
    per_item = canon.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("rating").alias("plays"),
        F.max("rating").alias("max_rating"),
    )
    return per_item.groupBy("user_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_items"),
        F.sum("plays").alias("total_plays"),
        F.max("max_rating").alias("max_plays"),
        F.try_divide(F.max("plays"), F.sum("plays")).alias("top_share"),
    )


def power_of_two_bucket(r: Column) -> Column:
    """-1 for counts of 0 or below, else the largest b with 2^b <= r.

    ``log2`` is a floating-point estimate, so the result is corrected by one in either
    direction with exact powers of two.
    """
    est = F.floor(F.log2(r)).cast("int")
    fixed = (
        F.when(F.pow(F.lit(2.0), est + 1) <= r, est + 1)
        .when(F.pow(F.lit(2.0), est) > r, est - 1)
        .otherwise(est)
    )
    return F.when(r <= 0, F.lit(-1)).otherwise(fixed).cast("int")


def play_count_distribution(plays: DataFrame) -> DataFrame:
    """Lines, plays and rating range per power-of-two bucket of the play count."""
    return (
        plays.select(power_of_two_bucket(F.col("rating")).alias("bucket"), "rating")
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("rating").alias("plays"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def orphan_plays(canon: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items played but absent from the cleaned catalogue, with their play volume.

    Aggregates per item before the anti-join, so the join sees one row per item.
    """
    per_item = canon.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("rating").alias("total_plays"),
    )
    known = catalog.select("item_id").distinct()
    return per_item.join(known, "item_id", "left_anti").select(
        "item_id", "lines", "listeners", "total_plays"
    )


def user_item_totals(plays: DataFrame) -> DataFrame:
    """One row per user and distinct item: lines and total rating."""
    return plays.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("rating").alias("total_rating")
    )


def distinct_names(catalog: DataFrame) -> DataFrame:
    """Distinct ``item_id, name`` pairs of the cleaned catalogue."""
    return catalog.select("item_id", "name").distinct()


def named_history(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """User-item totals joined to every distinct catalogue name of the item."""
    return totals.join(distinct_names(catalog), "item_id").select(
        "user_id", "item_id", "name", "lines", "total_rating"
    )


def requested_users(requests: DataFrame) -> DataFrame:
    return requests.select("user_id").distinct()


def history_for_users(plays: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct named items each requested user played (raw ids, any rating)."""
    pairs = plays.join(users, "user_id", "left_semi").select("user_id", "item_id").distinct()
    return pairs.join(distinct_names(catalog), "item_id").select("user_id", "item_id", "name")


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Ids on two or more kept catalogue lines, with their distinct names."""
    return (
        catalog.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("name").alias("distinct_names"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("lines") >= 2)
        .select("item_id", "lines", "distinct_names", "names")
    )


def latest_names(catalog: DataFrame) -> DataFrame:
    """One row per item: the name and line number of its last catalogue line."""
    return catalog.groupBy("item_id").agg(
        F.max_by("name", "line_no").alias("name"), F.max("line_no").alias("line_no")
    )


def approx_distinct(col: str, lg_k: int = 16):
    """Sketch estimate of distinct values of ``col`` (Apache DataSketches HLL).

    Small groups stay in the sketch's coupon-list mode and are counted almost exactly;
    large groups switch to 2^lg_k registers, with a relative standard error of about
    1.04 / sqrt(2^lg_k) (0.4% at lg_k = 16). Partial sketches merge across partitions, so
    no distinct (key, value) pairs are shuffled.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_listeners(canon: DataFrame, lg_k: int = 16) -> DataFrame:
    """Sketch-estimated distinct listeners per item, beside exact total plays."""
    return canon.groupBy("item_id").agg(
        approx_distinct("user_id", lg_k).alias("estimated_listeners"),
        F.sum("rating").alias("total_plays"),
    )


def approx_total_quantiles(
    canon: DataFrame, probs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of per-listener total plays (rank error about 1/accuracy)."""
    totals = canon.groupBy("user_id").agg(F.sum("rating").alias("total"))
    q = totals.agg(F.percentile_approx("total", list(probs), accuracy).alias("q"))
    names = ["p" + str(round(p * 100)) for p in probs]
    return q.select(*[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heard_together(heard: DataFrame, names: DataFrame, percent: int = 1) -> DataFrame:
    """Ordered pairs of items that at least ``percent`` of all listeners, and at least 2, both heard.

    ``heard`` has distinct ``user_id, item_id`` and is read several times, so it should be stored.
    An item that too few listeners heard is in no such pair and leaves before pairs are formed. The
    items left number at most ``100 / percent`` times the mean of items per listener, which bounds
    the pairs of even the busiest listener. Pairs are summed in each task before they are shuffled.
    """
    users = heard.select("user_id").distinct().count()
    least = max(2, -(-users * percent // 100))
    counts = heard.groupBy("item_id").agg(F.count(F.lit(1)).alias("listeners")).where(F.col("listeners") >= least)
    common = heard.join(counts.select("item_id"), "item_id")
    shared = (
        common.select("user_id", F.col("item_id").alias("low"))
        .join(common.select("user_id", F.col("item_id").alias("high")), "user_id")
        .where("low < high")
        .groupBy("low", "high")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= least)
    )
    both_ways = F.array(
        F.struct(F.col("low").alias("item_id"), F.col("high").alias("other_item_id")),
        F.struct(F.col("high").alias("item_id"), F.col("low").alias("other_item_id")),
    )
    named = counts.join(names.select("item_id", "name"), "item_id", "left")
    other = named.select(
        F.col("item_id").alias("other_item_id"), F.col("name").alias("other_name"), F.col("listeners").alias("others")
    )
    return (
        shared.select(F.explode(both_ways).alias("pair"), "shared")
        .select("pair.*", "shared")
        .join(named, "item_id")
        .join(other, "other_item_id")
        .select(
            "item_id",
            "other_item_id",
            "name",
            "other_name",
            "listeners",
            "shared",
            (F.col("shared") / F.col("listeners")).alias("confidence"),
            # Written so that swapping the two items gives the same bits.
            (F.col("shared") * F.lit(float(users)) / (F.col("listeners") * F.col("others"))).alias("lift"),
        )
    )
