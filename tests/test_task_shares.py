"""Costly work on small rows is shared among tasks, and no line is parsed twice."""

from pyspark.sql import functions as F

from playrec.operators import cleaning
from playrec.operators import evaluation as ev


def test_draws_are_shared_among_tasks(spark):
    users = spark.range(200).select(F.col("id").cast("int").alias("user_id"), F.lit(20).cast("bigint").alias("budget"))
    draws = ev._draws(users, 1000, 42, 4096)
    assert draws.count() == 4000
    assert draws.select(F.spark_partition_id()).distinct().count() > 1


def test_play_lines_are_matched_once(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([("1 10 3",), ("1 x 3",)], "value string")
    plays = cleaning.valid_rows(cleaning.tag_play_lines(lines), cleaning.PLAY_COLUMNS)
    plan = plays._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(cleaning.PLAY_LINE) == 1
