"""An index of text blocks: what each block holds, and what its file holds before it.

With the index, a block's lines and tokens can be numbered and placed without
looking at any other block. The text is read once to count, and only rows of
numbers are shuffled to add the counts up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.functions.text import LINE_TERMINATOR, line_starts, split_lines
from cellwright.plans.ordered import ordered_context

TOKEN = r"[^ \t\n\r\f]+"
_DELIMITERS = (" ", "\t", "\n", "\r", "\f")

INDEX = (
    "path string, block_no bigint, bytes bigint, line_ends bigint, tokens bigint, "
    "bytes_before bigint, line_ends_before bigint, tokens_before bigint, split_line_end boolean, split_token boolean"
)


def _at_edge(test, text: Column) -> Column:
    """Whether a block has a token character at the edge that ``test`` looks at."""
    found = text != F.lit("")
    for delimiter in _DELIMITERS:
        found = found & ~test(text, F.lit(delimiter))
    return found


def at_start(text: Column) -> Column:
    """Whether a text starts with a token character."""
    return _at_edge(F.startswith, text)


def at_end(text: Column) -> Column:
    """Whether a text ends with a token character."""
    return _at_edge(F.endswith, text)


def block_facts(blocks: DataFrame) -> DataFrame:
    """Counts of each block by itself, and what its edges could share with its neighbours."""
    data = F.col("data")
    return blocks.select(
        "path", "block_no",
        F.octet_length("data").cast("bigint").alias("bytes"),
        F.regexp_count(data, F.lit(LINE_TERMINATOR)).cast("bigint").alias("own_line_ends"),
        F.regexp_count(data, F.lit(TOKEN)).cast("bigint").alias("own_tokens"),
        data.startswith("\n").alias("starts_lf"),
        at_start(data).alias("starts_token"),
        # The edge of the last block with any text is what the next one meets.
        F.when(data != "", F.struct("block_no", data.endswith("\r").alias("cr"), at_end(data).alias("token"))).alias("edge"),
    )


def index_blocks(facts: DataFrame, seg_bits: int = 16) -> DataFrame:
    """The index of the blocks behind ``facts``: one row for each, of every file.

    A line end or token belongs to the block that holds its first character.
    ``split_line_end`` and ``split_token`` tell that a block starts within one of
    an earlier block.
    """
    met = ordered_context(facts, ["path"], ["block_no"], totals={"edge": "max"}, seg_bits=seg_bits)
    line_end = F.coalesce(F.col("starts_lf") & F.col("edge_before.cr"), F.lit(False))
    token = F.coalesce(F.col("starts_token") & F.col("edge_before.token"), F.lit(False))
    counted = met.select(
        "path", "block_no", "bytes",
        (F.col("own_line_ends") - line_end.cast("bigint")).alias("line_ends"),
        (F.col("own_tokens") - token.cast("bigint")).alias("tokens"),
        line_end.alias("split_line_end"), token.alias("split_token"),
    )
    sums = ordered_context(counted, ["path"], ["block_no"], totals=["bytes", "line_ends", "tokens"], seg_bits=seg_bits)
    return sums.select(*[name.split()[0] for name in INDEX.split(", ")])


def write_index(blocks: DataFrame, path: str) -> DataFrame:
    """Write the index of ``blocks`` as a table below the new folder ``path``, and read it back."""
    spark = blocks.sparkSession
    facts = block_facts(blocks)
    facts.write.mode("errorifexists").parquet(f"{path}/facts")
    facts = spark.read.schema(facts.schema).parquet(f"{path}/facts")
    index = index_blocks(facts)
    index.repartitionByRange("path", "block_no").sortWithinPartitions("path", "block_no").write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def indexed_lines(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """``path, line_no, offset, line`` of every line, placed by the index of its blocks.

    Lines are numbered from 1 in each file, and ``offset`` is the byte at which
    a line starts. Only lines that touch the edge of a block are shuffled.
    """
    based = blocks.select("path", "block_no", "data").join(
        index.select("path", "block_no", "bytes_before", "line_ends_before", "split_line_end"), ["path", "block_no"]
    )
    pieces = based.select(
        "path", "block_no", "bytes_before", "split_line_end",
        (F.col("line_ends_before") + 1 - F.col("split_line_end").cast("bigint")).alias("first_no"),
        F.arrays_zip(split_lines("data").alias("piece"), line_starts("data").alias("start")).alias("pieces"),
    )
    last = F.size("pieces") - 1
    placed = pieces.select(
        "path", "block_no", "bytes_before", "first_no", "split_line_end", last.alias("last"), F.posexplode("pieces").alias("j", "p")
    ).select(
        "path", "block_no",
        (F.col("first_no") + F.col("j")).alias("line_no"),
        (F.col("bytes_before") + F.col("p.start")).alias("offset"),
        F.col("p.piece").alias("line"),
        ((F.col("j") == 0) | (F.col("j") == F.col("last"))).alias("edge"),
        # The second half of a split line end starts no line, and neither does the end of a text.
        (((F.col("j") == 0) & F.col("split_line_end")) | ((F.col("j") == F.col("last")) & (F.col("p.piece") == ""))).alias("none"),
    ).where(~F.col("none"))
    whole = placed.where(~F.col("edge")).select("path", "line_no", "offset", "line")
    parts = F.array_sort(F.collect_list(F.struct("block_no", "line")))
    joined = placed.where("edge").groupBy("path", "line_no").agg(
        F.min("offset").alias("offset"), F.array_join(F.transform(parts, lambda part: part["line"]), "").alias("line")
    )
    return whole.unionByName(joined)
