"""Incremental text jobs over a stream of file blocks.

Blocks may arrive in any order, and one file's blocks over many
micro-batches. Each micro-batch (``foreachBatch``) does three things, all
keyed by the batch id so that a replayed batch changes nothing:

1. Units strictly inside a block (tokens or lines) are whole the moment the
   block arrives; they are summarised and stored as this batch's delta.
2. The block's two edge pieces are kept in an edge table; pieces wait there
   until the neighbouring blocks arrive.
3. For the files this batch touched, the units crossing block cuts are
   rebuilt from all of those files' edges, and their summary replaces the
   file's previous one.

The current result is the sum of all deltas plus the latest cross-cut
summary of every file; after the last block it equals the batch job. The
state is the deltas and two short pieces per block, not the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellwright.sinks.once import write_once
from cellwright.operators.stitch import (
    assemble_lines,
    assemble_tokens,
    interior_lines,
    interior_tokens,
    line_edges,
    token_edges,
)


@dataclass(frozen=True)
class Summary:
    """How units are summarised: group keys and additive measures.

    ``measures`` maps each output column to an aggregate over the units; the
    measures must add up across deltas (counts and sums).
    """

    keys: Sequence[str]
    measures: Callable[[], list[Column]]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def of(self, units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return self.prepare(units).groupBy(*by, *self.keys).agg(*self.measures())

    def merge(self, parts: DataFrame) -> DataFrame:
        names = [c for c in parts.columns if c not in self.keys]
        return parts.groupBy(*self.keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in names])


# Edge pieces are stored in this many path buckets, so a batch reads back only
# the buckets of the files it touched.
EDGE_BUCKETS = 256


def edge_bucket() -> Column:
    return F.pmod(F.xxhash64("path"), F.lit(EDGE_BUCKETS)).cast("int")


def store_edges(edges: DataFrame, folder: str) -> None:
    """Write a batch's edge pieces once, by bucket.

    Each bucket is written by one task, or one for every 2**16 block numbers of
    a long file: a batch adds about as many files as it has buckets, however
    many tasks read its blocks.
    """
    edges = edges.withColumn("bucket", edge_bucket())
    dealt = edges.repartition(EDGE_BUCKETS // 4, "bucket", F.shiftright("block_no", 16))
    write_once(dealt, folder, partition_by=("bucket",))


class BlockStreamState:
    """The state folders of one incremental job below ``root``."""

    def __init__(self, spark: SparkSession, root: str, unit: str, summary: Summary):
        if unit not in ("tokens", "lines"):
            raise ValueError("unit must be 'tokens' or 'lines'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.unit = unit
        self.summary = summary
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _write(self, df: DataFrame, part: str, batch_id: int) -> None:
        # A batch folder is written once; a replayed batch finds it in place.
        write_once(df, f"{self.root}/{part}/batch={batch_id}")

    def _read(self, part: str) -> DataFrame | None:
        if not self._fs.exists(self._Path(f"{self.root}/{part}")):
            return None
        self.spark.catalog.refreshByPath(f"{self.root}/{part}")
        return self.spark.read.parquet(f"{self.root}/{part}")

    def apply(self, blocks: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of blocks into the state."""
        blocks = blocks.select("path", "block_no", "data")
        if self.unit == "tokens":
            whole, edges = interior_tokens(blocks), token_edges(blocks)
        else:
            whole, edges = interior_lines(blocks), line_edges(blocks)
        self._write(self.summary.of(whole), "delta", batch_id)
        store_edges(edges, f"{self.root}/edges/batch={batch_id}")

        touched = blocks.select("path").distinct()
        # At most EDGE_BUCKETS small numbers: which buckets to read back.
        buckets = [r[0] for r in touched.select(edge_bucket()).distinct().collect()]
        self.spark.catalog.refreshByPath(f"{self.root}/edges")
        schema = T.StructType(
            [*edges.schema.fields, T.StructField("batch", T.IntegerType()), T.StructField("bucket", T.IntegerType())]
        )
        stored = (
            self.spark.read.schema(schema).parquet(f"{self.root}/edges")
            .where(F.col("bucket").isin(buckets))
            .drop("batch", "bucket")
        )
        all_edges = stored.join(touched, "path", "left_semi")
        # The edge table is already stored, so it is not written again to be read twice.
        if self.unit == "tokens":
            crossing = assemble_tokens(all_edges)
        else:
            crossing = assemble_lines(all_edges)
        per_file = self.summary.of(crossing, by=["path"])
        # Every touched file gets a marker row, so an empty new summary still
        # replaces an older one.
        markers = touched.withColumn("_marker", F.lit(True))
        self._write(per_file.unionByName(markers, allowMissingColumns=True), "per_file", batch_id)

    def result(self) -> DataFrame | None:
        """Current result: all deltas plus each file's latest cross-cut summary."""
        delta = self._read("delta")
        if delta is None:
            return None
        parts = delta.drop("batch")
        per_file = self._read("per_file")
        if per_file is not None:
            # Each batch left one marker row for every file it touched.
            latest = per_file.where("_marker").groupBy("path").agg(F.max("batch").alias("batch"))
            current = per_file.where("_marker is null").join(latest, ["path", "batch"])
            parts = parts.unionByName(current.drop("batch", "_marker", "path"))
        return self.summary.merge(parts)


def run_block_stream(
    blocks: DataFrame,
    state: BlockStreamState,
    checkpoint: str,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the streaming query; each micro-batch folds into ``state``.

    ``checkpoint`` is the query's checkpoint folder: a restarted query
    continues after the last committed batch, and a batch that was running
    at the stop is replayed with the same id.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    return blocks.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).start()
