"""Even row-key ranges of cell tables, and their cells as sorted files for bulk loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.plans.joins import reduce_side_join
from cellwright.plans.ordered import ordered_context
from cellwright.sinks.once import stored


def row_regions(cells: DataFrame, regions: int, work: str) -> DataFrame:
    """``table_name, row_key, region``: each table's rows in about ``regions`` ranges of as many cells.

    A range starts where the cells before it pass the next multiple of an even
    share. A row with more than a share has a range of its own, so no range of
    several rows has over two shares, and a table has at most twice ``regions``.
    Numbers rise with the row keys, but some may be missing.

    Row sizes are stored in the new folder ``work`` in order of their keys, so
    that cells are added up part by part and not by one task per table.
    """
    sizes = cells.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("cells"))
    ordered = sizes.repartitionByRange("table_name", "row_key").withColumn("part", F.spark_partition_id().cast("bigint"))
    ordered = stored(ordered, work)
    totals = ordered.groupBy("table_name").agg(F.sum("cells").alias("total"))
    placed = ordered_context(ordered, ["table_name"], ["part", "row_key"], totals=["cells"], seg_bits=0)
    large = (F.col("cells") * regions > F.col("total")).cast("int")
    share = F.floor(F.col("cells_before").cast("decimal(38,0)") * regions / F.col("total")).cast("int")
    return reduce_side_join(placed, totals, "table_name").select("table_name", "row_key", (2 * share + large).alias("region"))


def write_regions(cells: DataFrame, regions: DataFrame, path: str) -> DataFrame:
    """Write ``cells`` sorted by key below ``path/cells``, and each region's first row key to ``path/first_keys``.

    The files of a region follow each other in order of their names, so a large
    region is written by many tasks. Returns the stored cells.
    """
    spark = cells.sparkSession
    order = ["table_name", "region", "row_key", "family", "qualifier"]
    placed = reduce_side_join(cells, regions, ["table_name", "row_key"]).select(*order, "value")
    written = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    written.write.mode("errorifexists").partitionBy("table_name", "region").parquet(f"{path}/cells")
    regions.groupBy("table_name", "region").agg(F.min("row_key").alias("first_key")).write.mode("errorifexists").parquet(f"{path}/first_keys")
    return spark.read.schema(placed.schema).parquet(f"{path}/cells")
