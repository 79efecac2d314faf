"""Named text jobs over the block table (and the shared documents table).

Every job takes the session and the folder holding the tables; jobs that
write take an output folder, defaulting to a fresh one under the shared work
folder (``spark.checkpoint.dir``). Writers refuse existing folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.operators import block_index as bi
from cellwright.operators import fields as fld
from cellwright.operators import files as fls
from cellwright.operators import records as rec
from cellwright.operators import wordcount as wc
from cellwright.operators.inputs import Input, mapped_union
from cellwright.operators.packing import plan_archives, write_archives
from cellwright.operators.stitch import file_lines, numbered_line_parity
from cellwright.operators.text_index import word_places, write_places
from cellwright.plans.joins import broadcast_if_small
from cellwright.session import work_path
from cellwright.sinks.once import stored
from cellwright.sinks.text import read_bucketed, read_tab_lines, tab_line, write_bucketed, write_lines
from cellwright.sources import catalog
from cellwright.sources.blocks import directory_blocks, visible_blocks

# Directories of the block table that the text jobs read.
FREE_TEXT = "/data/wc/"
QUANTITIES = "/data/qty/"
INCOMING = "/data/incoming/"
RECORDS = "/data/records/"


def _dir_blocks(spark: SparkSession, root: str, directory: str) -> DataFrame:
    return directory_blocks(catalog.file_blocks(spark, root), directory)


def _dir_lines(spark: SparkSession, root: str, directory: str, **kw) -> DataFrame:
    return file_lines(_dir_blocks(spark, root, directory), **kw)


# ------------------------------------------------------------ word counts


def documents_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over ``documents.text``; tokens never span documents."""
    return wc.text_word_count(catalog.documents(spark, root), "text")


def word_count(spark: SparkSession, root: str, directory: str = FREE_TEXT) -> DataFrame:
    """Token counts over the files of one directory (default: the free-text files)."""
    return wc.word_count(_dir_blocks(spark, root, directory))


def word_count_job(spark: SparkSession, root: str, output: str | None = None,
                   directory: str = FREE_TEXT) -> DataFrame:
    """Count tokens of the free-text files, write ``word<TAB>cnt`` lines, read them back."""
    output = output or work_path(spark, "word_count")
    counts = word_count(spark, root, directory)
    write_lines(counts, tab_line("word", "cnt"), output)
    return read_tab_lines(spark, output, "word", "cnt")


def word_count_by_file(spark: SparkSession, root: str, directory: str = FREE_TEXT) -> DataFrame:
    """Token counts per file and token; summed over files they give ``word_count``."""
    return wc.word_count_by_file(_dir_blocks(spark, root, directory))


def word_pairs_job(spark: SparkSession, root: str, directory: str = FREE_TEXT) -> DataFrame:
    """How often each word follows another on a line, and its share of all that follow the first."""
    pairs = wc.word_pairs(_dir_lines(spark, root, directory))
    return wc.with_shares(stored(pairs, work_path(spark, "word_pairs")))


def tf_idf_job(spark: SparkSession, root: str, directory: str = FREE_TEXT) -> DataFrame:
    """Weigh every word of every file by how typical it is of that file."""
    return wc.tf_idf(stored(word_count_by_file(spark, root, directory), work_path(spark, "file_words")))


def top_words(spark: SparkSession, root: str, k: int = 100, directory: str = FREE_TEXT) -> DataFrame:
    """The ``k`` most frequent tokens, ranked by count then by word in binary order."""
    return wc.top_words(word_count(spark, root, directory), k)


def approx_distinct_words(spark: SparkSession, root: str, directory: str = FREE_TEXT) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, well within 5 %)."""
    return wc.approx_distinct_words(_dir_blocks(spark, root, directory))


def approx_top_words(spark: SparkSession, root: str, directory: str = FREE_TEXT) -> DataFrame:
    """Heavy-hitter tokens: every token with at least N/1000 occurrences, none under N/2000."""
    return wc.heavy_hitters(_dir_blocks(spark, root, directory))


# ------------------------------------------------------------ line scans


def block_index(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write an index of every text block, with the sums of its file before it, for later jobs to read."""
    index = bi.write_index(catalog.file_blocks(spark, root), output or work_path(spark, "block_index"))
    return index.drop("split_line_end", "split_token")


def _with_index(spark: SparkSession, root: str, directory: str, index: str | None) -> tuple[DataFrame, DataFrame]:
    """Blocks and their stored index, which is written first if there is none."""
    blocks = _dir_blocks(spark, root, directory)
    stored = bi.read_index(spark, index) if index else bi.write_index(blocks, work_path(spark, "block_index"))
    return blocks, directory_blocks(stored, directory)


def _placed_lines(spark: SparkSession, root: str, directory: str, index: str | None, **kw) -> DataFrame:
    """Lines placed by a stored index, or else by ``file_lines``, which gets ``kw``."""
    if index is None:
        # A line end may be cut with an empty block between its halves.
        return file_lines(_dir_blocks(spark, root, directory).where(F.col("data") != ""), **kw)
    return bi.indexed_lines(*_with_index(spark, root, directory, index))


def text_index_job(
    spark: SparkSession, root: str, output: str | None = None, directory: str = FREE_TEXT, index: str | None = None
) -> DataFrame:
    """Write an index of every place of every word; ``operators.text_index`` finds words and phrases in it.

    ``index`` is the folder that ``block_index`` wrote for these blocks.
    """
    return write_places(word_places(*_with_index(spark, root, directory, index)), output or work_path(spark, "text_index"))


def text_scan(spark: SparkSession, root: str, directory: str = FREE_TEXT, index: str | None = None) -> DataFrame:
    """Lines keyed by path and the byte offset of their first character.

    ``index`` is the folder that ``block_index`` wrote for these blocks.
    """
    return _placed_lines(spark, root, directory, index, offsets=True).select("path", "offset", "line")


def numbered_line_scan(spark: SparkSession, root: str, directory: str = FREE_TEXT, index: str | None = None) -> DataFrame:
    """Lines numbered from 1 per file, however many blocks the file has; ``index`` as for ``text_scan``."""
    return _placed_lines(spark, root, directory, index, numbered=True).select("path", "line_no", "line")


def multi_input_union(
    spark: SparkSession, root: str, inputs: Sequence[Input] = (Input("qty", QUANTITIES), Input("incoming", INCOMING))
) -> DataFrame:
    """Each input directory is read by its own reader and mapper, then all rows are unioned (duplicates kept)."""
    return mapped_union(catalog.file_blocks(spark, root), [Input(*given) for given in inputs])


def file_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per visible file: bytes, lines, empty lines and the longest line in code points."""
    return fls.line_stats(visible_blocks(catalog.file_blocks(spark, root)))


def repeated_lines(spark: SparkSession, root: str, directory: str = FREE_TEXT) -> DataFrame:
    """Free-text lines occurring more than once, with occurrences and distinct files."""
    return fls.repeated_lines(_dir_lines(spark, root, directory))


def block_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file of the block table: blocks, block-number gaps, bytes and arrivals."""
    return fls.block_audit(catalog.file_blocks(spark, root))


def directory_listing_job(spark: SparkSession, root: str, directory: str = QUANTITIES) -> DataFrame:
    """Name and size in bytes of every file directly in ``directory``, hidden ones included."""
    return fls.directory_listing(catalog.file_blocks(spark, root), directory)


def file_reassembly(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every file of the block table below ``output`` as exact bytes."""
    output = output or work_path(spark, "files")
    return fls.reassemble_files(catalog.file_blocks(spark, root), output)


def small_file_pack_job(spark: SparkSession, root: str, output: str | None = None, limit: int = 1_000_000) -> DataFrame:
    """Pack all visible files into archives of at most ``limit`` bytes, and index where each file lies.

    Archives are written below ``<output>/archives`` and the index as a table in
    ``<output>/index``: the ``size`` bytes of ``archive`` from ``offset`` on are the
    file. A file of over half the limit has an archive of its own.
    """
    output = output or work_path(spark, "packed_files")
    blocks = visible_blocks(catalog.file_blocks(spark, root))
    index = stored(plan_archives(fls.file_sizes(blocks).select("path", "size"), limit), f"{output}/index")
    write_archives(blocks, index, f"{output}/archives")
    return index


# ------------------------------------------------------------ item quantities


def item_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of the clean files, the incoming files and the catalog, with totals and catalog data.

    An invalid clean line fails the job; an invalid incoming line is left out.
    What an input doesn't know of an item is null.
    """

    def clean(lines: DataFrame) -> DataFrame:
        return fld.strict_items(lines).select("item", F.col("qty").cast("bigint").alias("clean"))

    def incoming(lines: DataFrame) -> DataFrame:
        return fld.parse_items(lines).where(F.col("reason").isNull()).select("item", F.col("qty").cast("bigint").alias("incoming"))

    found = mapped_union(catalog.file_blocks(spark, root), [Input("clean", QUANTITIES, clean), Input("incoming", INCOMING, incoming)])
    goods = catalog.goods(spark, root).select("item", "dept", "unit_price")
    return found.drop("source").unionByName(goods, allowMissingColumns=True).groupBy("item").agg(
        F.sum("clean").alias("clean_total"), F.sum("incoming").alias("incoming_total"),
        F.max("dept").alias("dept"), F.max("unit_price").alias("unit_price"),
    )


def _valid_items(spark: SparkSession, root: str, directory: str = QUANTITIES) -> DataFrame:
    parsed = fld.parse_items(_dir_lines(spark, root, directory))
    return parsed.where(F.col("reason").isNull())


def item_totals_job(spark: SparkSession, root: str, output: str | None = None,
                    inputs: Sequence[str] = (QUANTITIES,)) -> DataFrame:
    """Union the item files, total per item, route shoes and hat to bucket 0.

    Each input directory is its own reader; a malformed line fails the job.
    Buckets are written as ``item<TAB>total`` lines sorted by item bytes.
    """
    output = output or work_path(spark, "item_totals")
    blocks = catalog.file_blocks(spark, root)
    lines = None
    for directory in inputs:
        part = file_lines(directory_blocks(blocks, directory))
        lines = part if lines is None else lines.unionByName(part)
    totals = fld.item_totals(fld.strict_items(lines))
    routed = totals.select(fld.route_by_key("item").alias("bucket"), "item", "total")
    write_bucketed(routed, "bucket", [F.col("item")], tab_line("item", "total"), output)
    return read_tab_lines(spark, output, "item", "total", bucketed=True).select(
        F.col("bucket").cast("int"), "item", "total"
    )


def item_totals_quarantine(spark: SparkSession, root: str, quarantine: str | None = None,
                           directory: str = INCOMING) -> DataFrame:
    """Totals over valid incoming lines; invalid lines go to a quarantine table.

    The quarantine table (parquet) holds path, line number, line and reason,
    so valid and quarantined lines together account for every line.
    """
    quarantine = quarantine or work_path(spark, "item_quarantine")
    # Only invalid lines need numbers; the valid totals are computed from
    # unnumbered lines, which need no join with the blocks' line bases.
    numbered = fld.parse_items(_dir_lines(spark, root, directory, numbered=True))
    (
        numbered.where(F.col("reason").isNotNull())
        .select("path", "line_no", "line", "reason")
        .write.mode("errorifexists")
        .parquet(quarantine)
    )
    valid = fld.parse_items(_dir_lines(spark, root, directory)).where(F.col("reason").isNull())
    return valid.groupBy("item").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("qty").cast("bigint")).alias("total")
    )


def item_totals_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Quantity totals per source file and item over valid item lines."""
    return fld.item_totals(_valid_items(spark, root), by=("path", "item"))


def _item_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per item: matched lines and 64-bit total (pre-aggregated before any join)."""
    return _valid_items(spark, root).groupBy("item").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("qty").cast("bigint")).alias("total")
    )


def map_side_join(spark: SparkSession, root: str) -> DataFrame:
    """Per-item totals joined to the goods catalog, broadcast after a size check."""
    goods = catalog.goods(spark, root).select("item", "dept", "unit_price")
    totals = _item_summary(spark, root)
    return totals.join(broadcast_if_small(goods), "item").select("item", "total", "dept", "unit_price")


def dept_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity totals per catalog department: distinct items, lines and total."""
    goods = catalog.goods(spark, root).select("item", "dept")
    per_item = _item_summary(spark, root).join(broadcast_if_small(goods), "item")
    return per_item.groupBy("dept").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("total").cast("bigint").alias("total"),
    )


def uncataloged_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of the quantity files that the catalog does not hold (exact match), with lines and totals."""
    goods = catalog.goods(spark, root).select("item")
    return _item_summary(spark, root).join(broadcast_if_small(goods), "item", "left_anti").select(
        "item", "lines", "total"
    )


def malformed_line_report(spark: SparkSession, root: str, directory: str = INCOMING) -> DataFrame:
    """Per incoming file: lines, lines with fewer than two fields and with more than two."""
    return fld.field_audit_by(_dir_lines(spark, root, directory), ["path"])


def field_audit_job(spark: SparkSession, root: str, output: str | None = None,
                    directory: str = INCOMING) -> DataFrame:
    """Pass every incoming line through to ``output`` while counting field errors.

    The counts are collected as job counters (an ``Observation``) by the same
    pass that writes the lines; they are returned as a one-row DataFrame.
    """
    output = output or work_path(spark, "field_audit")
    lines = _dir_lines(spark, root, directory)
    observed, observation = fld.observed_field_audit(lines)
    write_lines(observed, F.col("line"), output)
    counters = observation.get
    return spark.createDataFrame(
        [(int(counters["lines"]), int(counters["too_few"]), int(counters["too_many"]))],
        "lines bigint, too_few bigint, too_many bigint",
    )


# ------------------------------------------------------------ records


def distinct_sort_job(spark: SparkSession, root: str, output: str | None = None,
                      split: int = rec.SORT_SPLIT, directory: str = RECORDS) -> DataFrame:
    """Distinct first-field longs, sorted, split at ``split`` into two ordered bucket folders."""
    output = output or work_path(spark, "distinct_sort")
    values = rec.first_field_longs(_dir_lines(spark, root, directory))
    routed = rec.distinct_sorted(values, (split,))
    write_bucketed(routed, "bucket", [F.col("n")], F.col("n").cast("string"), output)
    back = read_bucketed(spark, output)
    return back.select(F.col("value").cast("bigint").alias("n"), F.col("bucket").cast("int"))


def range_bucket_counts(spark: SparkSession, root: str, bounds: Sequence[int] = rec.RANGE_BOUNDS,
                        directory: str = RECORDS) -> DataFrame:
    """Distinct record values routed into ranges by inclusive upper bounds, summarised per range."""
    values = rec.first_field_longs(_dir_lines(spark, root, directory))
    return rec.range_bucket_counts(values, bounds)


def line_parity_job(spark: SparkSession, root: str, output: str | None = None,
                    directory: str = RECORDS) -> DataFrame:
    """Odd- and even-line sums of the record files into two labelled bucket folders."""
    output = output or work_path(spark, "line_parity")
    sums = rec.parity_rows(numbered_line_parity(_dir_blocks(spark, root, directory), rec.checked_line_int()))
    write_bucketed(sums, "bucket", [F.col("label")], tab_line("label", "total"), output)
    return read_tab_lines(spark, output, "label", "total", bucketed=True).select(
        F.col("bucket").cast("int"), "label", "total"
    )
