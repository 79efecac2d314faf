"""Token counts of the documents in flat token files that have no index.

A token file is one long row of fixed-width token ids; an end-of-document id
closes each document. The file is stored in blocks cut anywhere, so documents
cross blocks and a block may hold no separator at all. Each block is searched
for separators on its own, in one vectorised comparison. A prefix scan over
the short block summaries then gives every block its first token's number and
the separator before it, which is all that the crossing documents need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import stored
from cellwright.plans.ordered import ordered_context


def _separators(separator: int, token_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for data in batch.column(2):
                ids = np.frombuffer(data.as_buffer() or b"", token_type) if data.is_valid else np.empty(0, token_type)
                lengths.append(len(ids))
                found.append(np.flatnonzero(ids == separator))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(lengths, pa.int64()),
                    pa.array([len(x) for x in found], pa.int64()),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                ["file", "block_no", "tokens", "ends", "at"],
            )

    return run


def document_lengths(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """Count the tokens of every document in flat token files.

    ``blocks`` has ``file``, ``block_no`` and ``data``, the blocks' bytes; only
    the order of a file's block numbers counts, and a number occurs once in a
    file. Each block holds whole tokens of the numpy type ``token_type``.

    Returns ``file, doc_no`` (from 0 in each file), ``first`` (number of the
    document's first token in the file, separators included) and ``n_tokens``,
    without the separator. Two separators in a row enclose a document of no
    tokens. Tokens after the last separator are a document; an empty file
    has none. A null block is an empty one.
    """
    columns = blocks.select("file", F.col("block_no").cast("long"), F.col("data").cast("binary").alias("data"))
    # Stored once, as the scans below read it several times and the blocks should be searched only once.
    found = stored(
        columns.mapInArrow(_separators(separator, token_type), "file string, block_no long, tokens long, ends long, at array<long>"),
        "separators",
    )
    placed = ordered_context(found, ["file"], ["block_no"], totals=["tokens", "ends"])
    # Number of the last separator in or before each block; the running maximum skips blocks without one.
    last = placed.withColumn("last_end", F.when(F.col("ends") > 0, F.col("tokens_before") + F.element_at("at", -1)))
    known = ordered_context(last, ["file"], ["block_no"], totals={"last_end": "max"})
    start = F.coalesce(F.col("last_end_before"), F.lit(-1)) + 1
    closed = known.where("ends > 0").select(
        "file",
        "ends_before",
        F.posexplode(
            F.arrays_zip(
                F.concat(F.array(start), F.expr("transform(slice(at, 1, size(at) - 1), x -> x + tokens_before + 1)")).alias("first"),
                F.expr("transform(at, x -> x + tokens_before)").alias("end"),
            )
        ).alias("i", "doc"),
    ).select(
        "file",
        (F.col("ends_before") + F.col("i")).alias("doc_no"),
        F.col("doc.first").alias("first"),
        (F.col("doc.end") - F.col("doc.first")).alias("n_tokens"),
    )
    totals = last.groupBy("file").agg(F.sum("tokens").alias("tokens"), F.sum("ends").alias("doc_no"), (F.coalesce(F.max("last_end"), F.lit(-1)) + 1).alias("first"))
    opened = totals.where("first < tokens").select("file", "doc_no", "first", (F.col("tokens") - F.col("first")).alias("n_tokens"))
    return closed.union(opened)
