"""Readers and writers: keyed upserts, text line order and topic-log appends."""

import os
import tempfile

from pyspark.sql import functions as F

from playrec.sources.keyed import KeyedTable
from playrec.sources.tables import read_text_lines
from playrec.sources.topics import append_to_topic_log, read_topic_log

NAMES_SCHEMA = "item_id int, name string, line_no bigint"


def test_keyed_merge_is_order_free_and_idempotent(spark):
    early = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], NAMES_SCHEMA)
    late = spark.createDataFrame([(1, "c", 5), (3, "d", 4)], NAMES_SCHEMA)
    results = []
    for batches in ([early, late], [late, early], [late, early, late, early]):
        table = KeyedTable(spark, tempfile.mkdtemp(prefix="playrec-keyed-"), ["item_id"], "line_no")
        for b in batches:
            table.merge(b)
        results.append(sorted(tuple(r) for r in table.read(NAMES_SCHEMA).collect()))
    assert results[0] == results[1] == results[2] == [(1, "c", 5), (2, "b", 2), (3, "d", 4)]


def test_text_lines_keep_file_order(spark):
    folder = tempfile.mkdtemp(prefix="playrec-text-")
    expected = []
    for f in range(3):
        rows = [f"{f}-{i}" for i in range(2000)]
        expected += rows
        with open(os.path.join(folder, f"part-{f}.txt"), "w") as out:
            out.write("\n".join(rows) + "\n")
    session = spark.newSession()
    # Tiny splits: every file is cut into many splits, some packed with other files.
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    df = read_text_lines(session, folder)
    got = [r["value"] for r in df.orderBy("line_no").collect()]
    assert got == expected
    assert [r["line_no"] for r in df.orderBy("line_no").collect()] == list(range(len(expected)))


def test_topic_log_appends_number_offsets_densely(spark):
    root = tempfile.mkdtemp(prefix="playrec-topic-")
    log = root + "/log"

    def batch(start, n):
        return spark.createDataFrame(
            [(start + k, "user-clicks" if k % 3 else "business-clicks", f"m{start + k}") for k in range(n)],
            "event_id bigint, topic string, value string",
        )

    first = append_to_topic_log(spark, batch(0, 50), log, root + "/r1", partitions=3)
    second = append_to_topic_log(spark, batch(50, 40), log, root + "/r2", partitions=3)
    stored = read_topic_log(spark, log)
    assert stored.count() == 90
    per = stored.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in per.collect())
    receipts = first.unionByName(second)
    joined = receipts.join(stored, ["topic", "partition", "offset"]).where(receipts["value"] == stored["value"])
    assert joined.count() == 90
