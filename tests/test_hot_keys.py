"""A key with most rows of a join is worked on by several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwright.operators.history import cell_history
from cellwright.operators.wordcount import with_shares
from cellwright.plans.joins import reduce_side_join

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name) for name in SMALL}
    for name, value in SMALL.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_hot_key_is_split_though_the_other_side_is_grouped_by_it(spark, small_partitions):
    rows = spark.range(0, 40_000, 1, 8).select(
        F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("key"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    sizes = rows.groupBy("key").agg(F.count("*").alias("n"))
    found = reduce_side_join(rows, sizes, "key").select("key", "n", "payload", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 40_000
    assert all(row["n"] == (36_000 if row["key"] == "hot" else 1) for row in found)
    assert len({row["task"] for row in found if row["key"] == "hot"}) > 1


def test_versions_of_a_hot_cell_are_ordered_by_several_tasks(spark, small_partitions):
    puts = spark.range(0, 40_000, 1, 8).select(
        F.lit("t").alias("table_name"), F.lit("hot").alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"),
        (F.col("id") * (1 << 24)).alias("seq"), F.sha2(F.col("id").cast("string"), 256).alias("value"),
    )
    spans = cell_history(puts).select("valid_from", "valid_to", "value", F.spark_partition_id().alias("task")).collect()
    assert len(spans) == 40_000 and len({row["task"] for row in spans}) > 1
    assert all(row["valid_to"] in (row["valid_from"] + (1 << 24), None) for row in spans)


def test_followers_of_a_frequent_word_are_shared_out_over_tasks(spark, small_partitions):
    pairs = spark.range(0, 40_000, 1, 8).select(
        F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("word"),
        F.sha2(F.col("id").cast("string"), 256).alias("next_word"), F.lit(2).cast("long").alias("cnt"),
    )
    found = with_shares(pairs).select("word", "next_word", "share", F.spark_partition_id().alias("task")).collect()
    assert all(row["share"] == (1 / 36_000 if row["word"] == "hot" else 1) for row in found)
    assert len({row["task"] for row in found if row["word"] == "hot"}) > 1
