"""Readers for the input tables, always with a declared schema.

A table named ``name`` lives at ``<root>/<name>.parquet``. Declaring the
schema keeps column types fixed even for empty inputs, and the parquet reader
prunes every column a job does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILE_BLOCKS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

CELL_PUTS = T.StructType(
    [
        T.StructField("put_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

STORE_FAMILIES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("compression", T.StringType()),
        T.StructField("block_encoding", T.StringType()),
    ]
)

GOODS = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS = {
    "file_blocks": FILE_BLOCKS,
    "cell_puts": CELL_PUTS,
    "store_families": STORE_FAMILIES,
    "goods": GOODS,
    "documents": DOCUMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def file_blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_blocks")


def cell_puts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_puts")


def store_families(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_families")


def goods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "goods")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")
