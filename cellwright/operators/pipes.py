"""Map-reduce through external programs, as with streaming-style jobs.

The mapper program runs once per input partition on its lines; its output
lines are keyed by the text before the first tab, hash-partitioned into the
requested number of reduce groups and sorted by key within each, and the
reducer program runs once per group. A combiner program may follow the mapper
directly, so that fewer lines are moved and sorted. Programs are shipped to
the executors with ``SparkContext.addFile``; a program that exits non-zero
fails the task (and, after retries, the job).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE = T.StructType([T.StructField("line", T.StringType())])


def _runner(*commands: tuple[str, Sequence[str]]):
    """Task function feeding a partition's lines to a program and yielding its output.

    Of several ``(program, args)``, each reads what the one before it writes.
    Built as a closure so that it travels to the executors by value.
    """

    def run(rows: Iterable) -> Iterator[str]:
        import subprocess
        import sys
        import threading

        from pyspark import SparkFiles

        procs: list[subprocess.Popen] = []
        for program, args in commands:
            path = SparkFiles.get(program)
            cmd = [sys.executable, path, *args] if program.endswith(".py") else [path, *args]
            source = procs[-1].stdout if procs else subprocess.PIPE
            procs.append(subprocess.Popen(cmd, stdin=source, stdout=subprocess.PIPE))
            if len(procs) > 1:
                source.close()  # the new program alone reads it
        first, last = procs[0], procs[-1]
        failure: list[BaseException] = []

        def feed() -> None:
            try:
                for row in rows:
                    first.stdin.write(row[0].encode("utf-8") + b"\n")
            except BaseException as exc:  # raised again in the task below
                failure.append(exc)
            finally:
                first.stdin.close()

        writer = threading.Thread(target=feed, daemon=True)
        writer.start()
        for raw in last.stdout:
            yield (raw[:-1] if raw.endswith(b"\n") else raw).decode("utf-8")
        writer.join()
        codes = [proc.wait() for proc in procs]
        if failure:
            raise failure[0]
        for (program, _), code in zip(commands, codes):
            if code != 0:
                raise RuntimeError(f"program {program} exited with code {code}")

    return run


def ship(spark: SparkSession, path: str) -> str:
    """Send a program file to every executor; returns the name to run it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _piped(df: DataFrame, *commands: tuple[str, Sequence[str]]) -> DataFrame:
    rdd = df.rdd.mapPartitions(_runner(*commands))
    return df.sparkSession.createDataFrame(rdd.map(lambda s: (s,)), LINE)


def pipe_lines(df: DataFrame, program: str, args: Sequence[str] = (), column: str = "line") -> DataFrame:
    """Run ``program`` over each partition's lines; returns its output lines."""
    return _piped(df.select(column), (program, tuple(args)))


def pipe_map_reduce(
    lines: DataFrame,
    mapper: str,
    reducer: str,
    reducers: int = 3,
    mapper_args: Sequence[str] = (),
    reducer_args: Sequence[str] = (),
    combiner: str | None = None,
    combiner_args: Sequence[str] = (),
) -> DataFrame:
    """Mapper over all lines, group by key into ``reducers`` groups, reducer per group.

    ``mapper``, ``reducer`` and ``combiner`` are names of programs already
    shipped with ``ship``. The combiner reads a mapper's output, unsorted, and
    writes lines that the reducer takes in their place. Without one, each group
    sorts every line that the mappers wrote for it. Returns the reducer's
    output lines.
    """
    mapping = [(mapper, tuple(mapper_args))]
    if combiner is not None:
        mapping.append((combiner, tuple(combiner_args)))
    mapped = _piped(lines.select("line"), *mapping)
    keyed = mapped.withColumn("key", F.substring_index("line", "\t", 1))
    grouped = keyed.repartition(reducers, "key").sortWithinPartitions("key")
    return pipe_lines(grouped.select("line"), reducer, reducer_args)
