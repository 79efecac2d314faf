"""Cell tables on shared storage: create, put, replace and scan.

Layout of one table below the store root::

    <root>/<table>/_families.json                 declared families (written at create)
    <root>/<table>/g=<n>/batch=<b>/family=<f>/    parquet cells of generation n, batch b
    <root>/<table>/g=<n>/_families.json           families declared anew with generation n
    <root>/<table>/deleted/upto=<seq>/            keys of rows deleted with all writes up to that seq

Writes never overwrite or delete table files:

* A put adds batches to the current generation. Every batch is written once
  to a staging folder and moved into place with a directory rename. The folder
  of a named batch also carries a digest of its cells, so sending the same
  batch again after a stop changes nothing, and new cells are never dropped.
* A replace writes a whole new generation. Readers take the highest
  generation that has committed (``_SUCCESS``), so a running reader keeps its
  files and a failed replace is never seen. Old generations stay until an
  operator removes them.
* Batches that were put while a replace ran, and that its cells don't come
  from, stay part of the table: the new generation lists them in ``_kept-*.json``
  and readers take them from the old one.

Several tables can be written by one job (one pass over the input): rows
carry ``table_name`` and the staging write is partitioned by it.
Each family declares its storage compression (``gz`` is gzip) and encoding. Files
are compressed as declared; the encoding is kept with the declaration.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwright.operators.cells import resolve
from cellwright.plans.joins import reduce_side_join
from cellwright.sinks.once import write_once

STORED = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("family", T.StringType()),
    ]
)

STORED_DDL = "family string, row_key string, qualifier string, value string, seq long"

_CODECS = {"gz": "gzip", "gzip": "gzip", "snappy": "snappy", "zstd": "zstd", "none": "none"}


#: What a family is declared with if nothing else is said.
SETTINGS = {"compression": "gz", "block_encoding": "diff"}

#: Family names, or each family's settings by its name.
Families = Sequence[str] | Mapping[str, Mapping[str, str]]


def with_settings(families: Families, **settings: str) -> dict[str, dict[str, str]]:
    """Every family with all of its settings, in order of their names."""
    given = families if isinstance(families, Mapping) else dict.fromkeys(families, {})
    return {name: SETTINGS | settings | dict(given[name]) for name in sorted(given)}


class CellStore:
    """Cell tables below ``root`` (any Hadoop file-system URI or local path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file-system helpers (driver side, metadata only)

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._Path(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def _batches(self, table: str, gen: int | None) -> list[str]:
        """Folders of a generation's batches below the table's folder, with those kept from earlier generations."""
        if gen is None:
            return []
        folder = f"{self.table_dir(table)}/g={gen}"
        out = [f"g={gen}/{name}" for name in self._children(folder) if name.startswith("batch=")]
        for found in self._fs.globStatus(self._Path(f"{folder}/_kept-*.json")) or []:
            kept = json.loads(self._read_text(found.getPath().toString()))
            # A put that saw the new generation in time has moved its batch there itself.
            out += [name for name in kept if name not in out and self._exists(f"{self.table_dir(table)}/{name}")]
        return out

    def _keep(self, table: str, gen: int, batches: Sequence[str]) -> None:
        if batches:
            self._write_text(f"{self.table_dir(table)}/g={gen}/_kept-{uuid.uuid4().hex}.json", json.dumps(list(batches)))

    def _generations(self, table: str, committed: bool = True) -> list[int]:
        out = []
        for name in self._children(self.table_dir(table)):
            if name.startswith("g="):
                if not committed or self._exists(f"{self.table_dir(table)}/{name}/_SUCCESS"):
                    out.append(int(name[2:]))
        return sorted(out)

    def current_generation(self, table: str) -> int | None:
        gens = self._generations(table)
        return gens[-1] if gens else None

    def _staging(self) -> str:
        return f"{self.root}/_staging/{uuid.uuid4().hex}"

    def _drop_staging(self, staging: str) -> None:
        # Only the staging folder this run created is removed.
        self._fs.delete(self._Path(staging), True)

    def _mark_committed(self, folder: str) -> None:
        marker = f"{folder}/_SUCCESS"
        if not self._exists(marker):
            self._fs.mkdirs(self._Path(folder))
            self._write_text(marker, "")

    # -- catalog

    def exists(self, table: str) -> bool:
        return self._exists(f"{self.table_dir(table)}/_families.json")

    def describe(self, table: str) -> dict:
        """The table's declaration: that of its current generation, or the one it was created with."""
        own = f"{self.table_dir(table)}/g={self.current_generation(table)}/_families.json"
        return json.loads(self._read_text(own if self._exists(own) else f"{self.table_dir(table)}/_families.json"))

    def families(self, table: str) -> list[str]:
        return list(self.describe(table)["families"])

    def create(self, table: str, families: Families, **settings: str) -> None:
        """Create a table with its families; fails when the table exists.

        ``settings`` (``compression``, ``block_encoding``) hold for the families that don't declare their own.
        """
        if self._exists(self.table_dir(table)):
            raise FileExistsError(f"table {table} already exists")
        self._fs.mkdirs(self._Path(self.table_dir(table)))
        meta = {"table": table, "families": with_settings(families, **settings)}
        self._write_text(f"{self.table_dir(table)}/_families.json", json.dumps(meta))

    def ensure(self, table: str, families: Families, **kw) -> None:
        if not self.exists(table):
            self.create(table, families, **kw)

    def note(self, table: str, key: str) -> str | None:
        """A note that was written with the current generation (e.g. how far it is up to date)."""
        path = f"{self.table_dir(table)}/g={self.current_generation(table)}/_note_{key}"
        return self._read_text(path) if self._exists(path) else None

    # -- writes

    def _checked(self, tables: Sequence[str], cells: DataFrame, families: Families | None, deletes: bool) -> DataFrame:
        """Cells whose family is declared for their table; anything else fails the job."""
        declared: Column | None = None
        for table in tables:
            cond = (F.col("table_name") == table) & F.col("family").isin(list(families or self.families(table)))
            declared = cond if declared is None else declared | cond
        ok = declared & (F.col("row_key") != "") & F.col("qualifier").isNotNull()
        ok = ok & F.col("seq").isNotNull()
        if not deletes:
            ok = ok & F.col("value").isNotNull()
        bad = F.concat(
            F.lit("cell not valid for its table: "),
            F.coalesce(F.col("table_name"), F.lit("?")),
            F.lit(" "),
            F.coalesce(F.col("family"), F.lit("null")),
        )
        return cells.select(
            "table_name", "row_key", "qualifier", "value", F.col("seq").cast("bigint").alias("seq"), "batch",
            F.when(ok, F.col("family")).otherwise(F.raise_error(bad).cast("string")).alias("family"),
        )

    def _codecs(self, tables: Sequence[str], families: Families | None) -> dict[str, Column]:
        """For each compression in use, which rows are stored with it."""
        out: dict[str, Column] = {}
        for table in tables:
            for family, settings in with_settings(families or self.describe(table)["families"]).items():
                codec = _CODECS.get(settings["compression"], "snappy")
                own = (F.col("table_name") == table) & (F.col("family") == family)
                out[codec] = out[codec] | own if codec in out else own
        return out

    def _stage(self, tables: Sequence[str], cells: DataFrame, families: Families | None = None, deletes: bool = False) -> str:
        staging = self._staging()
        # Ranges over the folder columns and the cell's key: a task writes few
        # neighbouring folders, a large folder is written by many tasks, and
        # sorted keys let a lookup skip row groups.
        order = ["table_name", "batch", "family", "row_key", "qualifier", "seq"]
        cells = self._checked(tables, cells, families, deletes)
        codecs = self._codecs(tables, families)
        for number, (codec, rows) in enumerate(codecs.items()):
            # The first write takes whatever no other does, so that it meets every invalid cell.
            others = [own for other, own in codecs.items() if other != codec]
            if not number:
                rows = F.lit(True)
                for own in others:
                    rows = rows & ~F.coalesce(own, F.lit(False))
            (
                cells.where(rows)
                .repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .write.mode("append")
                .option("compression", codec)
                .partitionBy("table_name", "batch", "family")
                .parquet(staging)
            )
        return staging

    def _digests(self, staging: str) -> dict[tuple[str, str], str]:
        """For each staged table and batch, a digest of its cells that their order doesn't change."""
        cells = self.spark.read.schema(f"table_name string, batch string, {STORED_DDL}").parquet(staging)
        found = cells.groupBy("table_name", "batch").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("row_key", "family", "qualifier", "value", "seq").cast("decimal(38,0)")).alias("h")
        )
        return {(r["table_name"], r["batch"]): f"{r['n']:x}-{int(r['h']) % (1 << 64):016x}" for r in found.collect()}

    def put(self, table: str, cells: DataFrame, batch: str | None = None) -> list[str]:
        """Upsert cells (row_key, family, qualifier, value, seq) into one table."""
        return self.put_many([table], cells.withColumn("table_name", F.lit(table)), batch)

    def put_many(self, tables: Sequence[str], cells: DataFrame, batch: str | None = None, deletes: bool = False) -> list[str]:
        """Upsert cells of several tables in one pass over ``cells``.

        With ``deletes``, a null value deletes its cell until a put of the
        same or a higher ``seq``; without it, a null value fails the job.

        ``cells`` has ``table_name``. A put without a batch name is always
        applied. ``batch``, or a ``batch`` column of ``cells``, names batches
        that may be sent again: one with the same name and the same cells was
        applied before and is left as it is; one with other cells is added.
        Returns the batches added.
        """
        named = batch is not None or "batch" in cells.columns
        if batch is not None or not named:
            cells = cells.withColumn("batch", F.lit(batch if named else f"put-{uuid.uuid4().hex}"))
        staging = self._stage(tables, cells, deletes=deletes)
        digests = self._digests(staging) if named else {}
        added = []
        for table in tables:
            source = f"{staging}/table_name={table}"
            names = self._children(source)
            gen = self.current_generation(table) or 0
            while True:
                self._fs.mkdirs(self._Path(f"{self.table_dir(table)}/g={gen}"))
                moved = []
                for name in names:
                    own = digests.get((table, unquote(name.removeprefix("batch="))))
                    target = f"{self.table_dir(table)}/g={gen}/{name}" + (f".{own}" if own else "")
                    if not self._exists(target) and self._fs.rename(self._Path(f"{source}/{name}"), self._Path(target)):
                        moved.append((name, target))
                self._mark_committed(f"{self.table_dir(table)}/g={gen}")
                newest = self.current_generation(table)
                if newest == gen:
                    break
                # The table was replaced meanwhile: the batches go on to its new generation.
                for name, target in moved:
                    self._fs.rename(self._Path(target), self._Path(f"{source}/{name}"))
                gen = newest
            added += [f"{table}/{name}" for name, _ in moved]
        self._drop_staging(staging)
        return added

    def replace(self, table: str, cells: DataFrame, allow_self: bool = False, **declared) -> None:
        self.replace_many([table], cells.withColumn("table_name", F.lit(table)), allow_self, **declared)

    def replace_many(
        self, tables: Sequence[str], cells: DataFrame, allow_self: bool = False,
        families: Families | None = None, notes: Mapping[str, str] | None = None,
    ) -> None:
        """Write each table's cells as a new generation, in one pass over ``cells``.

        ``families`` declares the tables anew, as dropping and creating them
        would. Declaration and ``notes`` take effect together with the cells.

        Batches put after ``cells`` were read, or after this call began if they
        come from elsewhere, are not replaced: they stay part of the table.

        Refuses when ``cells`` reads a target table's current files, unless
        ``allow_self`` (compaction): the new generation is written beside the
        old one, never over it.
        """
        replaced = {}
        inputs = [unquote(name) for name in cells.inputFiles()]
        for table in tables:
            gen = self.current_generation(table)
            present = self._batches(table, gen)
            read = [name for name in present if any(f"/{table}/{name}/" in file for file in inputs)]
            if read and not allow_self:
                raise RuntimeError(f"refusing to replace {table}: the job is reading it")
            replaced[table] = gen, set(read or ([] if allow_self and inputs else present))
        staging = self._stage(tables, cells.withColumn("batch", F.lit("0")), families)
        for table in tables:
            gens = self._generations(table, committed=False)
            gen = (gens[-1] + 1) if gens else 0
            target = f"{self.table_dir(table)}/g={gen}"
            src = f"{staging}/table_name={table}"
            if self._exists(src):
                self._fs.rename(self._Path(src), self._Path(target))
            self._fs.mkdirs(self._Path(target))
            meta = {"table": table, "families": with_settings(families or self.describe(table)["families"])}
            self._write_text(f"{target}/_families.json", json.dumps(meta))
            for key, value in (notes or {}).items():
                self._write_text(f"{target}/_note_{key}", value)
            old, done = replaced[table]
            later = [name for name in self._batches(table, old) if name not in done]
            self._keep(table, gen, later)
            self._mark_committed(target)
            # What was put between the listing and the commit.
            self._keep(table, gen, [name for name in self._batches(table, old) if name not in {*done, *later}])
        self._drop_staging(staging)

    def copy(self, copies: Mapping[str, str]) -> None:
        """Copy the current cells of tables into new ones with the same families and settings.

        ``copies`` names each table's copy. If one of them exists, nothing is written.
        """
        for copy in copies.values():
            if self._exists(self.table_dir(copy)):
                raise FileExistsError(f"table {copy} already exists")
        cells = None
        for table, copy in copies.items():
            self.create(copy, self.describe(table)["families"])
            part = self.scan(table).withColumn("table_name", F.lit(copy))
            cells = part if cells is None else cells.union(part)
        if cells is not None:
            self.put_many(list(copies.values()), cells)

    def rename_families(self, table: str, names: Mapping[str, str]) -> None:
        """Drop a table and create it anew with other family names, keeping every cell and all settings.

        A family that ``names`` doesn't hold keeps its name. If two would get the
        same one, a new name was another family's before (puts that arrive
        meanwhile could mean either), or ``names`` has an undeclared family, nothing
        is dropped.
        """
        old = self.describe(table)["families"]
        new = {names.get(family, family): settings for family, settings in old.items()}
        taken = any(now in old and now != was for was, now in names.items())
        if len(new) < len(old) or taken or not set(names) <= set(old):
            raise ValueError(f"families {sorted(old)} of {table} can't be renamed by {dict(names)}")
        family = F.col("family")
        for was, now in names.items():
            family = F.when(F.col("family") == was, F.lit(now)).otherwise(family)
        self.replace(table, self.scan(table).withColumn("family", family), allow_self=True, families=new)
        # What was put to the old families meanwhile.
        late = self.stored(table).where(~F.col("family").isin(list(new))).drop("batch")
        if not late.isEmpty():
            self.put_many([table], late.withColumn("family", family).withColumn("table_name", F.lit(table)), deletes=True)

    def delete_rows(self, table: str, rows: DataFrame, upto: int) -> bool:
        """Delete the rows whose ``row_key`` is in ``rows``: writes to them with a ``seq`` up to ``upto`` don't count.

        That holds for good, also for writes that are put later and for the
        table's later generations. Rows deleted with the same ``upto`` before stay
        the only ones: a repeated call changes nothing and returns False.
        """
        return write_once(rows.select("row_key").distinct(), f"{self.table_dir(table)}/deleted/upto={int(upto)}")

    # -- reads

    def deleted_rows(self, table: str) -> DataFrame:
        """``row_key, upto`` of every deleted row: the highest ``seq`` up to which its writes don't count."""
        path = f"{self.table_dir(table)}/deleted"
        if not self._children(path):
            return self.spark.createDataFrame([], "row_key string, upto long")
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema("row_key string, upto long").parquet(path).groupBy("row_key").agg(F.max("upto").alias("upto"))

    def stored(self, table: str) -> DataFrame:
        """Every stored cell write of the current generation, but those that a deletion of their row hides."""
        folders: dict[str, list[str]] = {}
        for name in self._batches(table, self.current_generation(table)):
            folders.setdefault(f"{self.table_dir(table)}/{name.split('/')[0]}", []).append(f"{self.table_dir(table)}/{name}")
        out = self.spark.createDataFrame([], STORED)
        for number, (base, paths) in enumerate(folders.items()):
            # Batches may have been added since this path was last listed.
            self.spark.catalog.refreshByPath(base)
            part = self.spark.read.schema(STORED).option("basePath", base).parquet(*paths)
            out = out.union(part) if number else part
        if not self._children(f"{self.table_dir(table)}/deleted"):
            return out
        marked = reduce_side_join(out, self.deleted_rows(table), "row_key", "left")
        return marked.where(F.col("upto").isNull() | (F.col("seq") > F.col("upto"))).select(*out.columns)

    def scan(self, table: str) -> DataFrame:
        """Current cells of the declared families: ``row_key, family, qualifier, value, seq``; deleted ones are gone."""
        declared = self.stored(table).where(F.col("family").isin(self.families(table)))
        return resolve(declared, ["row_key", "family", "qualifier"]).where("value is not null").select(
            "row_key", "family", "qualifier", "value", "seq"
        )
