"""Write activity of the store tables per hour, kept while puts stream in.

A write counts in the hour of its own clock, however late it arrives, and once
however often it is delivered. The ids counted so far are stored by the day of
their writes. A redelivered put repeats its whole row, so a batch only reads
back the days that its own puts belong to, and no id has to be forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwright.operators.cells import with_reason
from cellwright.operators.history import arrival_micros
from cellwright.sinks.once import FileSystem, write_once

HOUR = 3_600_000_000
COUNTED = "put_id bigint, batch bigint, day bigint"
PUBLISHED = "table_name string, hour_no bigint, writes bigint, invalid bigint, max_delay bigint, batch bigint, day bigint"


class WriteActivity:
    """State folders below ``root``, each written once per batch id.

    ``counted/batch=<id>`` holds the ids first seen in a batch, and
    ``published/batch=<id>`` the totals, after it, of the hours that it changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = FileSystem(spark, self.root)

    def _read(self, part: str, schema: str) -> DataFrame:
        path = f"{self.root}/{part}"
        if not self.files.exists(path):
            return self.spark.createDataFrame([], schema)
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(schema).parquet(path)

    def _totals(self, published: DataFrame) -> DataFrame:
        """The newest totals of each hour."""
        newest = published.groupBy("table_name", "hour_no", "day").agg(F.max(F.struct("batch", "writes", "invalid", "max_delay")).alias("n"))
        return newest.select("table_name", "hour_no", "n.writes", "n.invalid", "n.max_delay", "day")

    def apply(self, puts: DataFrame, families: DataFrame, batch_id: int) -> None:
        target = f"{self.root}/published/batch={batch_id}"
        if self.files.exists(target):
            return
        hour = F.floor(F.col("seq") / F.lit(HOUR).cast("decimal(20,0)")).cast("bigint")
        writes = with_reason(puts, families).dropDuplicates(["put_id"]).select(
            "put_id", "table_name", hour.alias("hour_no"), F.floor(hour / 24).alias("day"),
            F.col("reason").isNotNull().cast("bigint").alias("invalid"), (arrival_micros() - F.col("seq")).alias("max_delay"),
        )
        # One small number for each day that the batch has writes of.
        days = [row["day"] for row in writes.select("day").distinct().collect()]
        earlier = (F.col("batch") < batch_id) & F.col("day").isin(days)
        new = writes.join(self._read("counted", COUNTED).where(earlier).select("put_id"), "put_id", "left_anti")
        write_once(new.select("put_id", "day"), f"{self.root}/counted/batch={batch_id}", partition_by=("day",))
        added = new.groupBy("table_name", "hour_no", "day").agg(
            F.count(F.lit(1)).alias("writes"), F.sum("invalid").alias("invalid"), F.max("max_delay").alias("max_delay")
        )
        keys = ["table_name", "hour_no", "day"]
        before = self._totals(self._read("published", PUBLISHED).where(earlier)).join(added.select(keys), keys, "left_semi")
        totals = before.unionByName(added).groupBy(keys).agg(
            F.sum("writes").alias("writes"), F.sum("invalid").alias("invalid"), F.max("max_delay").alias("max_delay")
        )
        write_once(totals, target, partition_by=("day",))

    def result(self) -> DataFrame:
        start = F.timestamp_add("HOUR", F.col("hour_no").cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        return self._totals(self._read("published", PUBLISHED)).select("table_name", start.alias("hour"), "writes", "invalid", "max_delay")


def stream_write_activity(puts: DataFrame, families: DataFrame, state_root: str, checkpoint: str) -> StreamingQuery:
    """Count the writes of each table and hour, those that are invalid, and the longest delay, after every batch."""
    state = WriteActivity(puts.sparkSession, state_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, families, batch_id)

    return puts.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).start()


def write_activity_result(spark: SparkSession, state_root: str) -> DataFrame:
    return WriteActivity(spark, state_root).result()
