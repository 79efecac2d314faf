"""Word counts kept in the ``wordcount`` cell table: rebuild, refresh and lookup.

A row per distinct token holds ``content:count``, the number of occurrences
as decimal text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.jobs.store import WORDCOUNT_TABLE, _families_of, _store
from cellwright.jobs.text import FREE_TEXT, _dir_blocks
from cellwright.operators import wordcount as wc
from cellwright.operators.history import moment
from cellwright.session import work_path
from cellwright.sinks.once import FileSystem
from cellwright.sinks.store import CellStore
from cellwright.sources import catalog

COUNT_FAMILY, COUNT_QUALIFIER = "content", "count"

# Note kept with the counts: the latest arrival time of the blocks they cover.
COVERED = "covered_through"

# Word looked up to show that absent words give no row.
ABSENT_WORD = "no-such-word"


def count_cells(counts: DataFrame) -> DataFrame:
    """``word, cnt`` as cells ``row_key = word, content:count = cnt`` (decimal text)."""
    return counts.select(
        F.col("word").alias("row_key"),
        F.lit(COUNT_FAMILY).alias("family"),
        F.lit(COUNT_QUALIFIER).alias("qualifier"),
        F.col("cnt").cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("seq"),
    )


def _families(spark: SparkSession, root: str) -> list[str]:
    return _families_of(spark, root, WORDCOUNT_TABLE) or [COUNT_FAMILY]


def _counts(blocks: DataFrame) -> DataFrame:
    return wc.word_count(blocks).select("word", F.col("cnt").cast("bigint").alias("cnt"))


def _newest(blocks: DataFrame) -> str | None:
    return blocks.agg(F.max("landed_at").cast("string").alias("t")).first()["t"]


def rebuild(cs: CellStore, blocks: DataFrame, families: Sequence[str]) -> None:
    """Drop and create: afterwards the table has these families and one count cell per word of ``blocks``.

    The arrival time up to which blocks are counted is stored with the counts.
    """
    covered = _newest(blocks)
    cs.ensure(WORDCOUNT_TABLE, families)
    notes = {} if covered is None else {COVERED: covered}
    cs.replace(WORDCOUNT_TABLE, count_cells(_counts(blocks)), families=families, notes=notes)


def word_count_table_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the wordcount table from the free-text files and return its cells."""
    cs = _store(spark, store)
    rebuild(cs, _dir_blocks(spark, root, FREE_TEXT), _families(spark, root))
    return cs.scan(WORDCOUNT_TABLE).select("row_key", "family", "qualifier", "value")


def refresh(cs: CellStore, blocks: DataFrame) -> None:
    """Bring the stored counts up to date with blocks that landed after those counted.

    Only files with new blocks are read, and only the new blocks' words are
    counted, with those that touch the cuts between blocks. A word that a new
    block completes replaces its earlier piece.
    """
    covered = cs.note(WORDCOUNT_TABLE, COVERED)
    newest = _newest(blocks)
    if newest is None or newest == covered:
        return
    if covered is None:
        change = _counts(blocks)
    else:
        arrived = F.col("landed_at") > moment(covered)
        change = wc.word_count_change(blocks.join(blocks.where(arrived).select("path").distinct(), "path", "left_semi"), arrived)
    stored = cs.scan(WORDCOUNT_TABLE).where(
        (F.col("family") == COUNT_FAMILY) & (F.col("qualifier") == COUNT_QUALIFIER)
    ).select(F.col("row_key").alias("word"), F.col("value").cast("bigint").alias("cnt"))
    merged = stored.unionByName(change).groupBy("word").agg(F.sum("cnt").alias("cnt")).where("cnt > 0")
    cs.replace(WORDCOUNT_TABLE, count_cells(merged), allow_self=True, notes={COVERED: newest})


def word_count_table_refresh(spark: SparkSession, root: str, cutoff: str = "2026-12-01 00:00:00",
                             store: str | None = None) -> DataFrame:
    """Add what landed since the table was last brought up to date, and return its counts.

    Without the table, it is first built from the blocks landed by ``cutoff``.
    """
    cs = _store(spark, store)
    blocks = _dir_blocks(spark, root, FREE_TEXT)
    if cs.current_generation(WORDCOUNT_TABLE) is None:
        rebuild(cs, blocks.where(F.col("landed_at") <= moment(cutoff)), _families(spark, root))
    refresh(cs, blocks)
    return cs.scan(WORDCOUNT_TABLE).select("row_key", "value")


def word_count_table_growth(spark: SparkSession, root: str, path: str = "/data/wc/service-main.log", store: str | None = None) -> DataFrame:
    """Refresh the table after every month in which blocks of one log landed, and return its counts of each month."""
    cs = _store(spark, store)
    blocks = catalog.file_blocks(spark, root).where(F.col("path") == path)
    month = F.trunc("landed_at", "month")
    output = work_path(spark, "word_count_growth")
    # One row for each month of arrivals: a short list however large the log.
    for arrival in [row["month"] for row in blocks.select(month.alias("month")).distinct().orderBy("month").collect()]:
        present = blocks.where(month <= F.lit(arrival))
        if cs.current_generation(WORDCOUNT_TABLE) is None:
            rebuild(cs, present, _families(spark, root))
        else:
            refresh(cs, present)
        cs.scan(WORDCOUNT_TABLE).select("row_key", "value").write.parquet(f"{output}/month={arrival}")
    found = "row_key string, value string, month date"
    if not FileSystem(spark, output).exists(output):
        return spark.createDataFrame([], found).select("month", "row_key", "value")
    return spark.read.schema(found).parquet(output).select("month", "row_key", "value")


def word_count_lookup(spark: SparkSession, root: str, words: Sequence[str] | None = None,
                      store: str | None = None) -> DataFrame:
    """Stored counts of the given words; absent words give no row. The table is built if there is none.

    Default words: the 10 most frequent tokens (ties by binary order), their
    upper-case forms and one absent word, all derived from the data.
    """
    cs = _store(spark, store)
    if cs.current_generation(WORDCOUNT_TABLE) is None:
        rebuild(cs, _dir_blocks(spark, root, FREE_TEXT), _families(spark, root))
    table = cs.scan(WORDCOUNT_TABLE).select(F.col("row_key").alias("word"), F.col("value").alias("count"))
    if words is None:
        # The most frequent words come from the stored table itself.
        top = table.orderBy(F.col("count").cast("bigint").desc(), F.col("word").asc()).limit(10).select("word")
        asked = top.unionByName(top.select(F.upper("word").alias("word"))).unionByName(
            spark.createDataFrame([(ABSENT_WORD,)], "word string")
        )
    else:
        return table.where(F.col("word").isin(list(words)))
    return table.join(asked.distinct(), "word", "left_semi")
