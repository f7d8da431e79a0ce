"""Even shards that keep linked documents together, by balanced label propagation.

Linked documents start in random shards. In each round, Spark joins let every document count its
neighbours' shards, and it moves to the most frequent one as long as that shard has room. A document's
own shard counts as one more neighbour, ties go to the shard of the smallest id, and a random half
may move in a round, so neighbours do not swap places forever. Documents without links do not care
where they go: they come last and fill every shard to exactly its size.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrec.llm.common import durable, running_offsets

ROUNDS = 10
#: Rows that one task numbers at a time.
BUCKET_ROWS = 1 << 16


def _numbered(rows: DataFrame, total: int, per: list[str]) -> DataFrame:
    """Add ``rank``, gapless from 0 within ``per``, without sorting a group in one task."""
    buckets = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_ROWS))
    placed = durable(rows.withColumn("_bucket", F.pmod(F.xxhash64("row"), F.lit(buckets))))
    sizes = placed.groupBy(*per, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_offsets(sizes, ["_bucket"], "_n", per=per).drop("_n")
    within = F.row_number().over(Window.partitionBy(*per, "_bucket").orderBy("row")) - 1
    return (
        placed.withColumn("_within", within)
        .join(offsets, [*per, "_bucket"])
        .withColumn("rank", F.col("offset") + F.col("_within"))
        .drop("_bucket", "_within", "offset")
    )


def _propagate(links: DataFrame, shards: int, room: int, rounds: int) -> DataFrame:
    """Shards of linked documents: ``id``, ``shard``; no shard gets many more than ``room``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = durable(both.union(both.select("a", F.col("a").alias("b")).distinct()))
    start = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    labels = durable(both.select(F.col("a").alias("id")).distinct().withColumn("shard", start))
    for step in range(rounds):
        near = both.join(labels, both["b"] == labels["id"])
        counts = near.groupBy("a", "shard").agg(F.count(F.lit(1)).alias("n"), (-F.min("b")).alias("first"))
        most = F.max(F.struct("n", "first", F.col("shard").alias("to"))).alias("best")
        wishes = counts.groupBy(F.col("a").alias("id")).agg(most)
        moves = labels.join(wishes, "id").select("id", "shard", "best.to")
        chance = F.pmod(F.xxhash64("id", F.lit(step)), F.lit(2_000_000))
        moves = durable(moves.withColumn("chance", chance).withColumn("wants", F.expr("to <> shard")))
        # One row per shard each.
        now = {r["shard"]: r["count"] for r in moves.groupBy("shard").count().collect()}
        wanted = {r["to"]: r["count"] for r in moves.where("wants").groupBy("to").count().collect()}
        if not wanted:
            break
        free = {s: max(0, room - now.get(s, 0)) for s in range(shards)}
        quota = F.array(*[F.lit(min(1.0, free[s] / wanted[s]) if s in wanted else 0.0) for s in range(shards)])
        goes = F.col("wants") & (F.col("chance") < F.get(quota, F.col("to")) * 1_000_000)
        labels = durable(moves.select("id", F.when(goes, F.col("to")).otherwise(F.col("shard")).alias("shard")))
    return labels


def assign_shards(
    docs: DataFrame, links: DataFrame, id_col: str = "doc_id", shards: int = 24, rounds: int = ROUNDS
) -> DataFrame:
    """Give every row of ``docs`` a ``shard`` and a ``slot`` in it, gapless from 0.

    ``links`` pairs ids in its columns ``a`` and ``b``. The shards' row counts differ by at most one,
    whatever the links say: of a group larger than a shard, the rest goes elsewhere. Rows with equal
    ids share a shard where there is room; rows without an id count as unlinked. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    # Rows travel as one column, so that no name of theirs meets the ones used here.
    row = F.struct(*[F.col(f"`{c}`") for c in own]).alias("row")
    rows = durable(docs.select(row, F.col(f"`{id_col}`").alias("id")))
    total = rows.count()
    targets = [total // shards + (s < total % shards) for s in range(shards)]
    known = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b")
    labels = _propagate(known, shards, total // shards, rounds)
    labelled = rows.join(labels, "id", "left").select("row", F.coalesce("shard", F.lit(-1)).alias("at"))
    ranked = _numbered(labelled, total, ["at"])

    # One row per shard from here on: who stays, and how many places are free.
    held = {r["at"]: r["n"] for r in labelled.groupBy("at").agg(F.count(F.lit(1)).alias("n")).collect()}
    stay = [min(held.get(s, 0), targets[s]) for s in range(shards)]
    over = [held.get(s, 0) - stay[s] for s in range(shards)]
    ends = list(accumulate(targets[s] - stay[s] for s in range(shards)))
    queue = [held.get(-1, 0) + before for before in accumulate([0, *over[:-1]])]

    def of(values: list[int], shard: str | Column) -> Column:
        return F.get(F.array(*[F.lit(v).cast("bigint") for v in values]), shard)

    # Unlinked rows come first in the queue for free places, then those beyond a shard's size.
    waits = F.when(F.col("at") < 0, F.col("rank")).when(
        F.col("rank") >= of(stay, F.col("at")), F.col("rank") - of(stay, F.col("at")) + of(queue, F.col("at"))
    )
    free = F.size(F.filter(F.array(*[F.lit(e).cast("bigint") for e in ends]), lambda end: end <= F.col("waits")))
    placed = ranked.withColumn("waits", waits).withColumn(
        "shard", F.when(F.col("waits").isNull(), F.col("at")).otherwise(free).cast("int")
    )
    begins = [0, *ends[:-1]]
    slot = F.coalesce(
        F.col("waits") - of(begins, F.col("shard")) + of(stay, F.col("shard")), F.col("rank")
    )
    return placed.select("row", "shard", slot.cast("bigint").alias("slot")).select("row.*", "shard", "slot")


def link_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links ``a``, ``b`` from every row to the smallest id with the same text; null texts have none."""
    keyed = docs.select(F.col(id_col).alias("a"), F.md5(F.col(text_col)).alias("key")).where("key is not null")
    keyed = durable(keyed)
    first = keyed.groupBy("key").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(first, "key").where("a <> b").select("a", "b")
