"""An index of every place of every word, for finding words and phrases without reading the text again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.functions.text import split_lines, tokens
from cellwright.operators.block_index import at_end, at_start

PLACES = "word string, path string, position bigint, line_no bigint"


def word_places(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """``word, path, position, line_no`` of every token, placed by the index of its blocks.

    Positions count the tokens of a file from 1, across lines. Only tokens that
    touch the edge of a block are shuffled.
    """
    based = blocks.select("path", "block_no", "data").join(
        index.select("path", "block_no", "tokens_before", "line_ends_before", "split_token", "split_line_end"), ["path", "block_no"]
    )
    words = F.flatten(
        F.transform(split_lines("data"), lambda line, j: F.transform(tokens(line), lambda word: F.struct(j.alias("j"), word.alias("word"))))
    )
    found = based.select(
        "path", "block_no",
        (F.col("tokens_before") + 1 - F.col("split_token").cast("bigint")).alias("first"),
        (F.col("line_ends_before") + 1 - F.col("split_line_end").cast("bigint")).alias("first_line"),
        at_start(F.col("data")).alias("from_edge"), at_end(F.col("data")).alias("to_edge"), words.alias("words"),
    ).select("*", (F.size("words") - 1).alias("last"), F.posexplode("words").alias("i", "w"))
    placed = found.select(
        "path", "block_no",
        (F.col("first") + F.col("i")).alias("position"),
        (F.col("first_line") + F.col("w.j")).alias("line_no"),
        F.col("w.word").alias("word"),
        (((F.col("i") == 0) & F.col("from_edge")) | ((F.col("i") == F.col("last")) & F.col("to_edge"))).alias("edge"),
    )
    parts = F.array_sort(F.collect_list(F.struct("block_no", "word")))
    joined = placed.where("edge").groupBy("path", "position").agg(
        F.min("line_no").alias("line_no"), F.array_join(F.transform(parts, lambda part: part["word"]), "").alias("word")
    )
    columns = ["word", "path", "position", "line_no"]
    return placed.where(~F.col("edge")).select(*columns).unionByName(joined.select(*columns))


def write_places(places: DataFrame, path: str) -> DataFrame:
    """Write the places sorted by word to the new folder ``path``, and read them back.

    A frequent word is spread over many files. Each file knows its first and
    last word, so a search for one word opens only those that can hold it.
    """
    order = ["word", "path", "position"]
    places.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    return read_places(places.sparkSession, path)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLACES).parquet(path)


def phrase_places(places: DataFrame, phrase: Sequence[str]) -> DataFrame:
    """``path, position, line_no`` of the first word wherever the words of ``phrase`` follow each other, also across lines."""
    if not phrase:
        raise ValueError("a phrase has at least one word")
    words = places.where(F.col("word").isin(list(set(phrase))))
    turns = F.filter(F.array(*[F.when(F.col("word") == word, F.lit(i)) for i, word in enumerate(phrase)]), lambda i: i.isNotNull())
    starts = words.select("path", "position", "line_no", F.explode(turns).alias("turn"))
    return (
        starts.groupBy("path", (F.col("position") - F.col("turn")).alias("position"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no"))
        .where(F.col("n") == len(phrase))
        .select("path", "position", "line_no")
    )
