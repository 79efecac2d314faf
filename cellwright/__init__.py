"""cellwright: Spark jobs for line-oriented text and sparse wide-column cell tables.

Text arrives as a block table (one row per block of a file, blocks in
``block_no`` order); cell tables arrive as a put log (one row per cell write).
Every job is a chain of DataFrame operations, so Catalyst plans it and the
work spreads over the cluster by Spark's own partitioning and shuffles.

Packages:

* ``sources``   -- reading the block table, the put log and the catalogs.
* ``functions`` -- column expressions: tokens, fields, strict integers.
* ``plans``     -- reusable plan shapes: ordered prefix scans, size-checked joins.
* ``operators`` -- the operators: lines and tokens from blocks, counts,
  audits, routing, current cells, indexes, history, pipes.
* ``sinks``     -- text output, bucketed output and cell-table storage.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one function per named job, taking ``(spark, root)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
