"""Word counts published day by day while file blocks arrive.

Blocks may complete words of earlier days, so a day can also take counts away.
Words inside a block count on the day it lands. Words that cross block cuts
are put together from the stored edges of the files that a day touches, as
they stood before it and after it, and only the difference is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwright.operators.stitch import assemble_tokens, interior_tokens, token_edges
from cellwright.plans.joins import reduce_side_join
from cellwright.sinks.once import FileSystem, write_once
from cellwright.sources.blocks import directory_blocks
from cellwright.streaming.blocks import edge_bucket, store_edges

EDGES = "path string, block_no bigint, day date, t int, j int, piece string, t_last int, batch bigint, bucket int"
PUBLISHED = "day date, word string, cnt bigint, batch bigint"

# The state of a file before the first day of a batch.
BEFORE = "0001-01-01"


class WordCountSnapshots:
    """State folders below ``root``: ``edges`` and ``published``, each written once per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = FileSystem(spark, self.root)

    def _read(self, part: str, schema: str) -> DataFrame:
        path = f"{self.root}/{part}"
        if not self.files.exists(path):
            return self.spark.createDataFrame([], schema)
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(schema).parquet(path)

    def _crossing(self, days: DataFrame, buckets: list[int], batch_id: int) -> DataFrame:
        """``day, word, change`` of the words that cross block cuts in the files and days of ``days``."""
        edges = self._read("edges", EDGES).where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets))
        old = F.col("batch") < batch_id
        states = days.union(days.select("path", F.lit(BEFORE).cast("date").alias("day")).distinct()).select("path", F.col("day").alias("state"))
        following = F.lead("state").over(Window.partitionBy("path").orderBy("state"))
        states = states.withColumn("next", following)
        # Each state of a file is put together as a file of its own.
        held = reduce_side_join(edges, states, "path").where(old | (F.col("day") <= F.col("state")))
        named = held.withColumn("path", F.concat(F.date_format("state", "yyyy-MM-dd"), F.coalesce(F.date_format("next", "yyyy-MM-dd"), F.lit("-" * 10)), "path"))
        words = assemble_tokens(named.select("path", "block_no", "t", "j", "piece", "t_last"))
        counts = words.groupBy(F.substring("path", 1, 20).alias("span"), "word").agg(F.count(F.lit(1)).alias("n"))
        # A state's words come on its day and go on the day of the next state.
        sides = F.array(
            F.struct(F.substring("span", 1, 10).alias("day"), F.col("n").alias("change")),
            F.struct(F.substring("span", 11, 10).alias("day"), (-F.col("n")).alias("change")),
        )
        moved = counts.select("word", F.inline(sides)).where(~F.col("day").isin(BEFORE, "-" * 10))
        return moved.select(F.col("day").cast("date").alias("day"), "word", "change")

    def apply(self, blocks: DataFrame, batch_id: int) -> None:
        """Publish the counts that changed on each day of a batch; a day should arrive in one batch."""
        target = f"{self.root}/published/batch={batch_id}"
        if self.files.exists(target):
            return
        blocks = blocks.select("path", "block_no", "data", F.to_date("landed_at").alias("day"))
        store_edges(token_edges(blocks, "day"), f"{self.root}/edges/batch={batch_id}")
        days = blocks.select("path", "day").distinct()
        buckets = [row["bucket"] for row in days.select(edge_bucket().alias("bucket")).distinct().collect()]  # at most EDGE_BUCKETS
        inside = interior_tokens(blocks, "day").groupBy("day", "word").agg(F.count(F.lit(1)).alias("change"))
        changes = inside.unionByName(self._crossing(days, buckets, batch_id)).groupBy("day", "word").agg(F.sum("change").alias("change"))
        changes = changes.where("change <> 0")
        before = self._newest(F.col("batch") < batch_id).select("word", F.col("cnt").alias("before"))
        upto = F.sum("change").over(Window.partitionBy("word").orderBy("day"))
        after = changes.withColumn("upto", upto).join(before, "word", "left")
        write_once(after.select("day", "word", (F.col("upto") + F.coalesce("before", F.lit(0))).alias("cnt")), target)

    def _newest(self, which: Column) -> DataFrame:
        published = self._read("published", PUBLISHED).where(which)
        return published.groupBy("word").agg(F.max(F.struct("day", "batch", "cnt"))["cnt"].alias("cnt"))

    def published(self) -> DataFrame:
        """``day, word, cnt`` of every count that changed, 0 for a word that is gone."""
        return self._read("published", PUBLISHED).drop("batch")

    def counts(self, day: str | None = None) -> DataFrame:
        """The full counts, now or after an earlier day."""
        return self._newest(F.lit(True) if day is None else F.col("day") <= F.lit(day).cast("date")).where("cnt > 0")


def stream_word_count_snapshots(blocks: DataFrame, state_root: str, checkpoint: str, directory: str) -> StreamingQuery:
    """Publish the word counts of a directory's files that changed on each day, after every batch of whole days."""
    state = WordCountSnapshots(blocks.sparkSession, state_root)
    return directory_blocks(blocks, directory).writeStream.foreachBatch(state.apply).option("checkpointLocation", checkpoint).start()
