"""Keyed tables kept as an append-only log of merged batches.

Each merge appends its rows as one new batch folder; the table's content is, per key,
the row with the greatest *order* value (a line number, a micro-batch id). Because the
winner depends only on that value, merges commute, replaying a merge changes nothing,
and a failed merge can simply be rerun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "merge_batch"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: list[str], order: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def merge(self, rows: DataFrame, batch: str | None = None) -> None:
        """Upsert ``rows``: a row replaces the stored one when its order value is greater.

        ``batch`` names the batch folder; writing the same batch again overwrites it,
        which makes a replayed micro-batch idempotent.
        """
        name = batch if batch is not None else uuid.uuid4().hex
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={name}")

    def read(self, schema: str | None = None) -> DataFrame:
        """The current rows: per key, the stored row with the greatest order value."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema + f", {BATCH_COLUMN} string")
        stored = reader.parquet(self.path).drop(BATCH_COLUMN)
        cols = [c for c in stored.columns if c not in self.key]
        latest = stored.groupBy(*self.key).agg(
            F.max_by(F.struct(*cols), F.col(self.order)).alias("_row")
        )
        return latest.select(*self.key, *[F.col("_row")[c].alias(c) for c in cols])
