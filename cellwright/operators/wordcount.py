"""Token counts: over files, per file, over a text column, top-k and sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwright.functions.text import tokens
from cellwright.operators.stitch import assemble_tokens, file_tokens, interior_tokens, token_edges
from cellwright.plans.joins import reduce_side_join


def word_count(blocks: DataFrame) -> DataFrame:
    """``(word, cnt)`` over all files of ``blocks``; the map side pre-aggregates."""
    return file_tokens(blocks).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_change(blocks: DataFrame, arrived: Column) -> DataFrame:
    """``(word, cnt)``: by how much counts change as the blocks for which ``arrived`` holds join the others.

    Only the words of new blocks are counted whole. Of the others, the first and
    last word pieces are joined anew, since a new block may complete or part them.
    """
    edges = token_edges(blocks.withColumn("_new", arrived), "_new")
    # Pieces of the others take part twice: as they join now, and taken off as they joined before.
    signs = F.when(~F.col("_new"), F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))
    joined = assemble_tokens(edges.select("*", F.explode(signs).alias("sign")), keys=["path", "sign"])
    whole = interior_tokens(blocks.where(arrived)).withColumn("sign", F.lit(1))
    return whole.unionByName(joined).groupBy("word").agg(F.sum("sign").alias("cnt")).where("cnt <> 0")


def word_count_by_file(blocks: DataFrame) -> DataFrame:
    return file_tokens(blocks).groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))


def text_word_count(df: DataFrame, text_col: str | Column) -> DataFrame:
    """``(word, cnt)`` over a text column; a null text adds nothing."""
    return (
        df.select(F.explode(tokens(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties by word in binary order.

    A global ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each
    partition keeps its own top ``k`` and only those reach the final merge.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "cnt")


def approx_distinct_words(blocks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct tokens (relative std. error ``rsd``)."""
    return file_tokens(blocks).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    )


def heavy_hitters(blocks: DataFrame, support: float = 1 / 1500) -> DataFrame:
    """Tokens occurring at least ``support * N`` times, N being the token count.

    Counts are combined map-side, so the shuffle carries one partial count per
    distinct token and task; the threshold is applied after the total is known.
    """
    counts = word_count(blocks)
    total = counts.agg(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= total * F.lit(support)).select(
        "word", F.col("cnt").cast("double").alias("cnt")
    )


def word_pairs(lines: DataFrame) -> DataFrame:
    """``(word, next_word, cnt)`` over neighbouring tokens of the same line."""
    words = lines.select(tokens("line").alias("w")).where(F.size("w") > 1)
    pairs = F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("word"), F.slice("w", 2, F.size("w") - 1).alias("next_word"))
    return words.select(F.inline(pairs)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt"))


def with_shares(pairs: DataFrame) -> DataFrame:
    """Add ``share``: the pair's part of all pairs with its first word.

    A word with very many followers is added up before the join, and the join
    splits it over several tasks.
    """
    totals = pairs.groupBy("word").agg(F.sum("cnt").alias("total"))
    return reduce_side_join(pairs, totals, "word").select("word", "next_word", "cnt", (F.col("cnt") / F.col("total")).alias("share"))


def tf_idf(counts: DataFrame) -> DataFrame:
    """Score the counts ``path, word, cnt``: ``cnt * ln(files / files with the word)``; files without tokens don't count."""
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    files = counts.select("path").distinct().count()
    return reduce_side_join(counts, holders, "word").select(
        "path", "word", F.col("cnt").alias("tf"), "df", (F.col("cnt") * F.log(F.lit(files) / F.col("df"))).alias("score")
    )
