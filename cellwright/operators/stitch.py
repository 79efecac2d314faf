"""Lines and tokens of files stored as blocks.

A file's text is its blocks' ``data`` in ascending ``block_no``; a cut may
fall anywhere, mid-token, mid-line or between the CR and LF of one line end.
Nothing here concatenates a whole file: each block is cut locally at its
separators, every piece strictly inside a block is already whole, and only
the two edge pieces of each block travel through a shuffle to be joined
with their neighbours.

The join key of an edge piece is its global piece index: the number of
separators in the file before the piece. ``ordered_context`` computes the
separator count of all earlier blocks per file, segment by segment, so even a
file holding a large share of all blocks is spread over many tasks.

Line ends are CRLF, lone CR or lone LF. When a block ends with CR and the next
starts with LF, the two are one line end; the LF then opens a phantom empty
piece, which is dropped, and line numbers subtract the phantoms before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwright.functions.text import LINE_TERMINATOR, split_lines, split_tokens
from cellwright.plans.ordered import ordered_context


def _edges(parts: Column) -> Column:
    """Array of the first and (when different) last piece, with their positions."""
    t = F.size(parts) - 1
    head = F.struct(F.lit(0).alias("j"), F.element_at(parts, 1).alias("piece"))
    tail = F.struct(t.alias("j"), F.element_at(parts, -1).alias("piece"))
    return F.when(t == 0, F.array(head)).otherwise(F.array(head, tail))


def _interior(parts: Column) -> Column:
    """The pieces strictly between the first and the last one."""
    n = F.size(parts)
    return F.when(n > 2, F.slice(parts, 2, n - 2))


def _join_pieces(order: str = "block_no") -> Column:
    """Concatenate the grouped pieces in block order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order), F.col("piece"))))
    return F.array_join(F.transform(ordered, lambda s: s["piece"]), "")


# ---------------------------------------------------------------- tokens


def token_edges(blocks: DataFrame, flag: str | None = None) -> DataFrame:
    """The first and last token piece of every block, with the block's piece count."""
    extra = [flag] if flag else []
    cut = blocks.select("path", "block_no", *extra, split_tokens("data").alias("parts"))
    # Per-block columns are computed before the generator: Spark evaluates
    # expressions beside a generator once per generated row.
    return (
        cut.select("path", "block_no", *extra, (F.size("parts") - 1).alias("t"), _edges(F.col("parts")).alias("e"))
        .select("path", "block_no", *extra, "t", F.inline("e"))
        .withColumn("t_last", F.when(F.col("j") == F.col("t"), F.col("t")).otherwise(F.lit(0)))
    )


def interior_tokens(blocks: DataFrame, flag: str | None = None) -> DataFrame:
    """Tokens lying strictly inside a block: whole whatever the neighbours are."""
    extra = [flag] if flag else []
    return blocks.select("path", *extra, F.explode(_interior(split_tokens("data"))).alias("word"))


def assemble_tokens(edges: DataFrame, flag: str | None = None, seg_bits: int = 16, keys: Sequence[str] = ("path",)) -> DataFrame:
    """Join edge pieces of neighbouring blocks into the tokens that cross block cuts.

    ``keys`` tell apart the texts that the pieces belong to.
    """
    extra = [flag] if flag else []
    ctx = ordered_context(edges, keys, ["block_no", "j"], totals=["t_last"], seg_bits=seg_bits)
    aggs = [_join_pieces().alias("word")] + ([F.max(flag).alias(flag)] if flag else [])
    return (
        ctx.where(F.col("piece") != "")
        .groupBy(*keys, (F.col("t_last_before") + F.col("j")).alias("idx"))
        .agg(*aggs)
        .select(*keys, *extra, "word")
    )


def file_tokens(blocks: DataFrame, flag: str | None = None, seg_bits: int = 16) -> DataFrame:
    """One row ``(path, word)`` per token occurrence; a token cut across blocks is one row.

    With ``flag`` (a boolean column of ``blocks``), each token also carries
    ``flag``: true when any of its pieces comes from a flagged block.
    """
    whole = interior_tokens(blocks, flag)
    edges = token_edges(blocks, flag)
    joined = assemble_tokens(edges, flag, seg_bits)
    return whole.unionByName(joined)


# ---------------------------------------------------------------- lines


def line_edges(blocks: DataFrame) -> DataFrame:
    """The first and last line piece of every block, with byte and line-end facts."""
    cut = (
        blocks.select(
            "path",
            "block_no",
            split_lines("data").alias("parts"),
            F.octet_length("data").alias("nbytes"),
            F.col("data").startswith("\n").alias("starts_lf"),
            F.col("data").endswith("\r").alias("ends_cr"),
        )
        .select(
            "path",
            "block_no",
            (F.size("parts") - 1).alias("t"),
            "nbytes",
            "starts_lf",
            "ends_cr",
            _edges(F.col("parts")).alias("e"),
        )
        .select("path", "block_no", "t", "nbytes", "starts_lf", "ends_cr", F.inline("e"))
    )
    is_last = F.col("j") == F.col("t")
    return cut.select(
        "*",
        F.when(is_last, F.col("t")).otherwise(F.lit(0)).alias("t_last"),
        F.when(is_last, F.col("nbytes")).otherwise(F.lit(0)).alias("b_last"),
        F.when(is_last, F.col("nbytes") - F.octet_length("piece")).otherwise(F.lit(0)).alias("local_off"),
    )


def _line_edge_context(edges: DataFrame, seg_bits: int = 16) -> DataFrame:
    """Edge pieces with their raw piece index, byte base and phantom counts.

    One window pass per ``(path, block_no >> seg_bits)`` plus a pass over the
    segment summaries, as in ``ordered_context``; it is written out here
    because a phantom depends on the previous row (CR at the end of the
    previous block), so a segment's first row is settled at segment level.

    Columns: path, block_no, j, t, piece, local_off, raw_before (line ends
    in earlier blocks), bytes_before, phantom (this row is the phantom LF
    piece) and phantoms_before (phantoms in earlier blocks).
    """
    edges = edges.withColumn("_seg", F.shiftright("block_no", seg_bits))
    w = Window.partitionBy("path", "_seg").orderBy("block_no", "j")
    whole = Window.partitionBy("path", "_seg")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Window columns are added in few selects: each select is analysed once.
    data = edges.select(
        "*",
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        F.lag("ends_cr").over(w).alias("_prev_cr"),
        F.coalesce(F.sum("t_last").over(before), F.lit(0)).alias("_t_b"),
        F.coalesce(F.sum("b_last").over(before), F.lit(0)).alias("_b_b"),
        F.sum("t_last").over(whole).alias("_t_s"),
        F.sum("b_last").over(whole).alias("_b_s"),
        F.first("starts_lf").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_first_lf"),
    )
    ph = (F.col("j") == 0) & F.coalesce(F.col("_prev_cr"), F.lit(False)) & F.col("starts_lf")
    data = data.select("*", ph.alias("_ph"), ph.cast("long").alias("_ph_n"))
    data = data.select(
        "*",
        F.coalesce(F.sum("_ph_n").over(before), F.lit(0)).alias("_ph_b"),
        F.sum("_ph_n").over(whole).alias("_ph_s"),
    )

    # Segment level: one row per segment, scanned per file.
    segs = data.where(F.col("_last")).select(
        "path", "_seg", "ends_cr", "_first_lf", "_t_s", "_b_s", "_ph_s"
    )
    ws = Window.partitionBy("path").orderBy("_seg")
    ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    first_ph = F.coalesce(F.lag("ends_cr").over(ws), F.lit(False)) & F.col("_first_lf")
    segs = segs.withColumn("_seg_first_ph", first_ph).select(
        "path",
        "_seg",
        "_seg_first_ph",
        F.coalesce(F.sum("_t_s").over(ws_before), F.lit(0)).alias("_seg_t_b"),
        F.coalesce(F.sum("_b_s").over(ws_before), F.lit(0)).alias("_seg_b_b"),
        F.coalesce(F.sum(F.col("_ph_s") + F.col("_seg_first_ph").cast("long")).over(ws_before), F.lit(0)).alias(
            "_seg_ph_b"
        ),
    )

    joined = data.join(segs, ["path", "_seg"])
    first_ph_n = F.col("_seg_first_ph").cast("long")
    phantom = F.when(F.col("_first"), F.col("_seg_first_ph")).otherwise(F.col("_ph"))
    return joined.select(
        "path",
        "block_no",
        "j",
        "t",
        "piece",
        "local_off",
        (F.col("_t_b") + F.col("_seg_t_b")).alias("raw_before"),
        (F.col("_b_b") + F.col("_seg_b_b")).alias("bytes_before"),
        phantom.alias("phantom"),
        (
            F.col("_ph_b")
            + F.col("_seg_ph_b")
            + F.when(F.col("_first"), F.lit(0)).otherwise(first_ph_n)
        ).alias("phantoms_before"),
    )


def _place(pieces: DataFrame) -> DataFrame:
    """Drop phantom and empty trailing pieces; add the raw index and line number."""
    empty_tail = (F.col("j") == F.col("t")) & (F.col("piece") == "")
    lead_phantom = (F.col("j") == 0) & F.col("phantom")
    # A block's own phantom sits before all of its pieces but the first.
    own = F.when((F.col("j") > 0) & F.col("block_phantom"), F.lit(1)).otherwise(F.lit(0))
    return pieces.where(~lead_phantom & ~empty_tail).select(
        "*",
        (F.col("raw_before") + F.col("j")).alias("idx"),
        (F.col("raw_before") + F.col("j") + 1 - F.col("block_phantoms_before") - own).alias("line_no"),
        (F.col("bytes_before") + F.col("local_off")).alias("offset"),
    )


def _assemble(placed: DataFrame, numbered: bool, offsets: bool) -> DataFrame:
    """Lines that touch a block edge, joined from their pieces."""
    aggs = [_join_pieces().alias("line")]
    if numbered:
        aggs.append(F.min("line_no").alias("line_no"))
    if offsets:
        aggs.append(F.min("offset").alias("offset"))
    return placed.groupBy("path", "idx").agg(*aggs).drop("idx")


def interior_lines(blocks: DataFrame) -> DataFrame:
    """Lines lying strictly inside a block (between two of its line ends): always whole."""
    return blocks.select("path", F.explode(_interior(split_lines("data"))).alias("line"))


def _edge_rows(ctx: DataFrame) -> DataFrame:
    """Edge rows placed by their own counts: a row's phantoms_before already
    includes its block's phantom when the row is the block's last piece."""
    return ctx.withColumn("block_phantom", F.lit(False)).withColumn(
        "block_phantoms_before", F.col("phantoms_before")
    )


def assemble_lines(edges: DataFrame, seg_bits: int = 16, numbered: bool = False, offsets: bool = False) -> DataFrame:
    """Lines that touch a block cut, joined from the edge pieces of ``line_edges``."""
    ctx = _line_edge_context(edges, seg_bits)
    return _assemble(_place(_edge_rows(ctx)), numbered, offsets)


def file_lines(blocks: DataFrame, numbered: bool = False, offsets: bool = False, seg_bits: int = 16) -> DataFrame:
    """Lines of every file in ``blocks``: ``(path, [line_no], [offset], line)``.

    ``line_no`` counts from 1 per file; ``offset`` is the UTF-8 byte position
    of the line's first character. Terminators are removed, a final
    terminator adds no line, and a line cut across blocks appears once, whole.
    """
    blocks = blocks.select("path", "block_no", "data")
    ctx = _line_edge_context(line_edges(blocks), seg_bits)
    out = ["path"] + (["line_no"] if numbered else []) + (["offset"] if offsets else []) + ["line"]
    assembled = _assemble(_place(_edge_rows(ctx)), numbered, offsets).select(*out)
    if not (numbered or offsets):
        return interior_lines(blocks).unionByName(assembled)

    # Numbered or positioned interior lines meet their block's base values in
    # one join of the pieces with one row per block.
    parts = split_lines("data")
    base = ctx.where(F.col("j") == 0).select(
        "path",
        "block_no",
        "raw_before",
        "bytes_before",
        F.col("phantom").alias("block_phantom"),
        F.col("phantoms_before").alias("block_phantoms_before"),
    )
    # Blocks meet their base row before they are cut: one row per block moves
    # through the join instead of one row per line.
    based = blocks.join(base, ["path", "block_no"])
    zipped = F.arrays_zip(parts.alias("piece"), F.regexp_extract_all("data", F.lit(LINE_TERMINATOR), 0).alias("term"))
    base_cols = ["raw_before", "bytes_before", "block_phantom", "block_phantoms_before"]
    pieces = (
        based.select("path", "block_no", *base_cols, (F.size(parts) - 1).alias("t"), zipped.alias("z"))
        .select("path", "block_no", *base_cols, "t", F.posexplode("z").alias("j", "z"))
        .select("path", "block_no", *base_cols, "t", "j", F.col("z.piece").alias("piece"), F.col("z.term").alias("term"))
    )
    if offsets:
        w = Window.partitionBy("path", "block_no").orderBy("j").rowsBetween(Window.unboundedPreceding, -1)
        step = F.octet_length("piece") + F.coalesce(F.octet_length("term"), F.lit(0))
        pieces = pieces.withColumn("local_off", F.coalesce(F.sum(step).over(w), F.lit(0)))
    else:
        pieces = pieces.withColumn("local_off", F.lit(0))
    inner = pieces.where((F.col("j") > 0) & (F.col("j") < F.col("t")))
    whole = _place(inner.withColumn("phantom", F.lit(False))).withColumnRenamed("piece", "line").select(*out)
    return whole.unionByName(assembled)


def numbered_line_parity(blocks: DataFrame, value: Column, seg_bits: int = 16) -> DataFrame:
    """Per line-number parity, the count and sum of ``value`` (an expression of ``line``).

    Returns ``odd`` (boolean: line number is odd), ``lines`` and ``total``.
    Lines inside a block are combined per block before anything moves: the
    block's partial sums by local position parity meet the block's line base
    in a join of one row per block. Only lines crossing block cuts are
    assembled and numbered one by one.
    """
    blocks = blocks.select("path", "block_no", "data")
    ctx = _line_edge_context(line_edges(blocks), seg_bits)
    base = ctx.where(F.col("j") == 0).select(
        "path",
        "block_no",
        # Parity offset of the block's interior lines: line_no = base + j.
        F.pmod(F.col("raw_before") + 1 - F.col("phantoms_before") - F.col("phantom").cast("long"), F.lit(2)).alias("p"),
    )
    inner = blocks.select("path", "block_no", F.posexplode(_interior(split_lines("data"))).alias("k", "line"))
    v = value.cast("bigint")
    even_j = F.pmod(F.col("k") + 1, F.lit(2)) == 0
    per_block = inner.groupBy("path", "block_no").agg(
        F.count_if(even_j).alias("n_even"),
        F.count_if(~even_j).alias("n_odd"),
        F.sum(F.when(even_j, v)).alias("s_even"),
        F.sum(F.when(~even_j, v)).alias("s_odd"),
    )
    placed = per_block.join(base, ["path", "block_no"])
    # Interior line j is odd-numbered when (p + j) is odd.
    inside = placed.select(
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("odd"),
                         F.when(F.col("p") == 0, F.col("n_odd")).otherwise(F.col("n_even")).alias("lines"),
                         F.when(F.col("p") == 0, F.col("s_odd")).otherwise(F.col("s_even")).alias("total")),
                F.struct(F.lit(False).alias("odd"),
                         F.when(F.col("p") == 0, F.col("n_even")).otherwise(F.col("n_odd")).alias("lines"),
                         F.when(F.col("p") == 0, F.col("s_even")).otherwise(F.col("s_odd")).alias("total")),
            )
        )
    )
    crossing = _assemble(_place(_edge_rows(ctx)), True, False).select(
        (F.pmod(F.col("line_no"), F.lit(2)) == 1).alias("odd"),
        F.lit(1).cast("bigint").alias("lines"),
        value.cast("bigint").alias("total"),
    )
    return inside.unionByName(crossing).groupBy("odd").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("total").cast("bigint").alias("total")
    )
