"""Connected components of a link table, by alternating star contractions.

A large-star step links every larger neighbour of a node to the smallest
node of its neighbourhood, a small-star step does so for the smaller ones.
Both keep connectivity, and repeating them turns every component into a star
around its smallest node. Minima are combined before each shuffle and joined
back by a join that splits nodes with very many links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import stored
from cellwright.plans.joins import reduce_side_join


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return reduce_side_join(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = reduce_side_join(links, least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two integer columns, in any order and with repeats allowed;
    rows with a null and links from a node to itself are ignored. Returns
    ``node, component`` for every node that is linked to another one.
    """
    x, y = (F.col(name) for name in links.columns[:2])
    current = stored(links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen or not mark[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        current = stored(_small_star(_large_star(current)).distinct(), "links")
