"""Streaming versions of the incremental jobs.

Every function takes a streaming DataFrame (blocks or puts, in arrival
order, from any source) plus folders for state, output and the query
checkpoint, starts the query and returns it; a companion ``*_result``
function reads the current result from the state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellwright.functions.text import fields
from cellwright.operators import cells as cl
from cellwright.operators import history as hs
from cellwright.operators import fields as fld
from cellwright.operators import indexes as ix
from cellwright.sinks.once import stored, write_once
from cellwright.sinks.store import CellStore
from cellwright.sources.blocks import directory_blocks
from cellwright.streaming.blocks import BlockStreamState, Summary, run_block_stream

WORD_SUMMARY = Summary(keys=["word"], measures=lambda: [F.count(F.lit(1)).alias("cnt")])

AUDIT_SUMMARY = Summary(
    keys=[],
    measures=lambda: [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size(fields("line")) < 2).alias("too_few"),
        F.count_if(F.size(fields("line")) > 2).alias("too_many"),
    ],
)

ITEM_SUMMARY = Summary(
    keys=["item"],
    measures=lambda: [F.sum(F.col("qty").cast("bigint")).alias("total")],
    prepare=lambda lines: fld.parse_items(lines).where(F.col("reason").isNull()),
)


# ------------------------------------------------------------ block streams


def stream_word_count(blocks: DataFrame, state_root: str, checkpoint: str, directory: str) -> StreamingQuery:
    state = BlockStreamState(blocks.sparkSession, state_root, "tokens", WORD_SUMMARY)
    return run_block_stream(directory_blocks(blocks, directory), state, checkpoint)


def word_count_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    return BlockStreamState(spark, state_root, "tokens", WORD_SUMMARY).result()


def stream_field_audit(blocks: DataFrame, state_root: str, checkpoint: str, directory: str) -> StreamingQuery:
    """Running field counts; the counts after each batch are published as a row."""
    spark = blocks.sparkSession
    state = BlockStreamState(spark, state_root, "lines", AUDIT_SUMMARY)

    def publish(batch_id: int) -> None:
        current = state.result()
        if current is not None:
            write_once(current, f"{state_root}/published/batch={batch_id}")

    return run_block_stream(directory_blocks(blocks, directory), state, checkpoint, after_batch=publish)


def field_audit_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    return BlockStreamState(spark, state_root, "lines", AUDIT_SUMMARY).result()


def stream_item_totals(blocks: DataFrame, state_root: str, checkpoint: str, directory: str) -> StreamingQuery:
    state = BlockStreamState(blocks.sparkSession, state_root, "lines", ITEM_SUMMARY)
    return run_block_stream(directory_blocks(blocks, directory), state, checkpoint)


def item_totals_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    totals = BlockStreamState(spark, state_root, "lines", ITEM_SUMMARY).result()
    if totals is None:
        return None
    return totals.select(fld.route_by_key("item").alias("bucket"), "item", "total")


# ------------------------------------------------------------ put streams


def stream_cell_upsert(puts: DataFrame, families: DataFrame, store_root: str, checkpoint: str,
                       tables: tuple[str, ...]) -> StreamingQuery:
    """Validate each batch, quarantine invalid puts, merge valid ones into the tables.

    A batch is written under its batch id; a replayed batch is already in
    place and is skipped, and resolution by seq makes late or redelivered
    puts harmless.
    """
    spark = puts.sparkSession
    cs = CellStore(spark, store_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        write_once(cl.quarantined_puts(batch, families), f"{store_root}/_quarantine/batch={batch_id}")
        valid = cl.valid_puts(batch.where(F.col("table_name").isin(list(tables))), families)
        cs.put_many(tables, valid, batch=f"s{batch_id:09d}")

    return puts.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).start()


def store_result(spark: SparkSession, store_root: str, tables: tuple[str, ...]) -> DataFrame:
    cs = CellStore(spark, store_root)
    out = None
    for table in tables:
        part = cs.scan(table).select(F.lit(table).alias("table_name"), "row_key", "family", "qualifier", "value")
        out = part if out is None else out.unionByName(part)
    return out


HOLDER_FAMILY = "f1"


def stream_secondary_index(puts: DataFrame, families: DataFrame, store_root: str, checkpoint: str,
                           table: str, family: str, qualifiers: tuple[str, ...]) -> StreamingQuery:
    """Keep ``<table>-<q>`` indexes current while puts arrive.

    Besides the indexes, a holders table ``<table>-holders`` records, per
    indexed value, which rows hold it (row key = value, qualifier =
    ``q<TAB>row``, value ``1``; deleted once no longer held).
    Each batch:

    1. reads the indexed values of the cells it touches, before and after
       applying its puts (a key filter below the cell resolution);
    2. records the holders that went and came;
    3. re-points the index entry of every value whose holders changed to its
       greatest holder, or deletes it when no row holds the value any more.

    Only the batch's own cells and values are resolved, but each batch scans
    the stored tables to find them.
    """
    spark = puts.sparkSession
    cs = CellStore(spark, store_root)
    index_tables = tuple(f"{table}-{q}" for q in qualifiers)
    holders_table = f"{table}-holders"
    cs.ensure(holders_table, [HOLDER_FAMILY])

    def values_of(cells: DataFrame) -> DataFrame:
        current = cs.scan(table).join(cells, ["row_key", "qualifier"], "left_semi")
        return current.where((F.col("family") == family) & (F.col("value") != "")).select(
            "row_key", "qualifier", "value"
        )

    def holder_cells(rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.select(
            F.lit(holders_table).alias("table_name"),
            F.col("value").alias("row_key"),
            F.lit(HOLDER_FAMILY).alias("family"),
            F.concat(F.col("qualifier"), F.lit("\t"), F.col("row_key")).alias("qualifier"),
            F.when(F.col("came") > 0, F.lit("1")).alias("value"),
            F.lit(batch_id).cast("bigint").alias("seq"),
        )

    def apply(valid: DataFrame, batch_id: int) -> None:
        tag = f"s{batch_id:09d}"
        touched = (
            valid.where((F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)))
            .select("row_key", "qualifier")
            .distinct()
        )
        # The values before this batch are stored before the batch is applied.
        before_path = f"{store_root}/_index_work/before/batch={batch_id}"
        write_once(values_of(touched), before_path)
        before = spark.read.parquet(before_path)
        cs.put_many([table], valid, batch=tag)
        # A value held both before and after adds up to 0.
        moves = before.withColumn("came", F.lit(-1)).unionByName(values_of(touched).withColumn("came", F.lit(1)))
        changed = stored(
            moves.groupBy("row_key", "qualifier", "value").agg(F.sum("came").alias("came")).where("came <> 0"),
            f"{store_root}/_index_work/changed/batch={batch_id}",
        )
        cs.put_many([holders_table], holder_cells(changed, batch_id), batch=tag, deletes=True)

        affected = changed.select("qualifier", "value").distinct()
        holders = (
            cs.scan(holders_table)
            .join(affected.select(F.col("value").alias("row_key")), "row_key", "left_semi")
            .select(
                F.substring_index("qualifier", "\t", 1).alias("qualifier"),
                F.col("row_key").alias("value"),
                F.expr("substring(qualifier, instr(qualifier, '\t') + 1)").alias("holder"),
            )
        )
        kept = holders.join(affected, ["qualifier", "value"], "left_semi").groupBy("qualifier", "value").agg(
            F.max("holder").alias("kept")
        )
        entries = affected.join(kept, ["qualifier", "value"], "left").select(
            F.concat(F.lit(table + "-"), F.col("qualifier")).alias("table_name"),
            F.col("value").alias("row_key"),
            F.lit(ix.INDEX_FAMILY).alias("family"),
            F.lit(ix.INDEX_QUALIFIER).alias("qualifier"),
            F.col("kept").alias("value"),
            ix.run_seq().alias("seq"),
        )
        cs.put_many(index_tables, entries, batch=tag, deletes=True)

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Every step reads the table's puts. On local disk they take no memory from the tasks.
        valid = cl.valid_puts(batch.where(F.col("table_name") == table), families).persist(StorageLevel.DISK_ONLY)
        try:
            apply(valid, batch_id)
        finally:
            valid.unpersist()

    return puts.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).start()


def secondary_index_result(spark: SparkSession, store_root: str, table: str, qualifiers: tuple[str, ...]) -> DataFrame:
    """Index entries now in force."""
    return store_result(spark, store_root, tuple(f"{table}-{q}" for q in qualifiers))


LATE = T.StructType([T.StructField("put_id", T.LongType()), T.StructField("newer_seq", T.LongType())])


class LatePutState:
    """State of the late-put detector below ``root``.

    ``seen/batch=<id>`` holds, per cell, the arrivals of that batch that raised
    the cell's highest seq, with their arrival time; ``late/batch=<id>`` holds
    the puts flagged in that batch. Both are written once per batch id, so a
    replayed batch changes nothing. A put without a ``put_id`` can't be reported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _done(self, part: str, batch_id: int) -> bool:
        return bool(self._fs.exists(self._Path(f"{self.root}/{part}/batch={batch_id}")))

    def _read(self, part: str, before: int) -> DataFrame | None:
        if not self._fs.exists(self._Path(f"{self.root}/{part}")):
            return None
        self.spark.catalog.refreshByPath(f"{self.root}/{part}")
        return self.spark.read.parquet(f"{self.root}/{part}").where(F.col("batch") < before).drop("batch")

    def apply(self, valid: DataFrame, batch_id: int) -> None:
        if self._done("late", batch_id):
            return
        keys = cl.CELL_KEYS
        rows = valid.select("put_id", *keys, "seq", "loaded_at")
        seen = self._read("seen", batch_id)
        if seen is not None:
            # Earlier arrivals at this batch's cells take part without a put_id.
            earlier = seen.join(valid.select(*keys).distinct(), keys, "left_semi")
            rows = rows.unionByName(earlier, allowMissingColumns=True)
        # Both writes read the judged puts. On local disk they take no memory from the tasks.
        puts = hs.late_puts(rows, keep_all=True).where("put_id is not null").persist(StorageLevel.DISK_ONLY)
        flagged = puts.where("newer_seq > seq")
        emitted = self._read("late", batch_id)
        if emitted is not None:
            flagged = flagged.join(emitted.select("put_id"), "put_id", "left_anti")
        newest = puts.where("newer_seq is null or newer_seq < seq").groupBy(*keys, "loaded_at").agg(F.max("seq").alias("seq"))
        try:
            # The new maxima go in first: a stop between the two writes leaves
            # "late" absent, so the replay recomputes it from the same state.
            write_once(newest, f"{self.root}/seen/batch={batch_id}")
            write_once(flagged.select("put_id", "newer_seq").distinct(), f"{self.root}/late/batch={batch_id}")
        finally:
            puts.unpersist()

    def result(self) -> DataFrame:
        late = self._read("late", 1 << 62)
        if late is None:
            return self.spark.createDataFrame([], LATE)
        return late.groupBy("put_id").agg(F.max("newer_seq").alias("newer_seq"))


def stream_late_puts(puts: DataFrame, families: DataFrame, state_root: str, checkpoint: str) -> StreamingQuery:
    """Flag late puts on arrival, once each.

    A put is late when a newer write of its cell has a strictly earlier arrival
    time, in this or a previous micro-batch; one arrival time may be spread over
    several. Micro-batches should follow arrival order: a put already judged is
    not judged again when an earlier arrival turns up after it.
    """
    state = LatePutState(puts.sparkSession, state_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.apply(cl.valid_puts(batch, families), batch_id)

    return puts.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).start()


def late_puts_result(spark: SparkSession, state_root: str) -> DataFrame:
    return LatePutState(spark, state_root).result()
