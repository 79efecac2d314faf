"""Named jobs over the put log of the wide-column store.

Current cells follow one rule everywhere: a put counts when its table and
family are declared together, its row key is non-empty and its qualifier and
value are non-null; per cell the highest ``seq`` wins, ties to the greatest
value. Jobs that write take a store root, defaulting to a fresh folder under
the shared work folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.operators import cells as cl
from cellwright.operators import history as hs
from cellwright.operators import indexes as ix
from cellwright.operators.regions import row_regions, write_regions
from cellwright.plans.joins import reduce_side_join as shuffle_join
from cellwright.session import work_path
from cellwright.sinks.once import FileSystem
from cellwright.sinks.store import CellStore
from cellwright.sinks.text import write_lines
from cellwright.sources import catalog

MEMBERS = "members"
ACCOUNTS = "accounts"
STORE_TABLES = (MEMBERS, ACCOUNTS)

# Wide member view: output column -> (family, qualifier).
MEMBER_COLUMNS = {
    "name": ("basicInfo", "name"),
    "age": ("basicInfo", "age"),
    "city": ("moreInfo", "city"),
    "tel": ("moreInfo", "tel"),
}

# Secondary index of accounts: family and indexed qualifiers.
ACCOUNT_INDEX_FAMILY = "f1"
ACCOUNT_INDEX_QUALIFIERS = ("name", "city")

# Inverted index of members by age, and its target table.
AGE_FAMILY, AGE_QUALIFIER = "basicInfo", "age"
AGE_INDEX_TABLE = "members_age"

WORDCOUNT_TABLE = "wordcount"


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return catalog.cell_puts(spark, root), catalog.store_families(spark, root)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    puts, families = _inputs(spark, root)
    return cl.valid_puts(puts, families)


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current cells of every declared table."""
    return cl.resolve(_valid(spark, root))


def _table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Current cells of one table; the table filter reaches the parquet scan."""
    puts, families = _inputs(spark, root)
    puts = puts.where(F.col("table_name") == table)
    return cl.table_cells(cl.resolve(cl.valid_puts(puts, families)), table)


def _families_of(spark: SparkSession, root: str, table: str) -> dict[str, dict[str, str]]:
    """Declared families of one table with their storage settings: a read of the small fixed catalog."""
    rows = catalog.store_families(spark, root).where(F.col("table_name") == table).collect()
    return {row["family"]: {"compression": row["compression"], "block_encoding": row["block_encoding"]} for row in rows}


# ------------------------------------------------------------ reads


def table_scan(spark: SparkSession, root: str, table: str = MEMBERS) -> DataFrame:
    """Every current cell of one table, with the seq of the write that set it."""
    return _table(spark, root, table).select("row_key", "family", "qualifier", "value", "seq")


def row_get(spark: SparkSession, root: str, table: str = MEMBERS, row_key: str = "u000000000000") -> DataFrame:
    """All current cells of one row key (exact match), or nothing; the key filter reaches the scan."""
    puts, families = _inputs(spark, root)
    puts = puts.where((F.col("table_name") == table) & (F.col("row_key") == row_key))
    cells = cl.resolve(cl.valid_puts(puts, families))
    return cells.select("family", "qualifier", "value")


def row_regex_filter(spark: SparkSession, root: str, table: str = MEMBERS, pattern: str = r"0{8}1\w") -> DataFrame:
    """Current cells of every row whose key contains a match of a Java regex."""
    return cl.row_regex_filter(_table(spark, root, table), pattern).select("row_key", "family", "qualifier", "value")


def cell_project(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per member: name, age, city and tel, null where the cell is absent."""
    return cl.cell_project(_table(spark, root, MEMBERS), MEMBER_COLUMNS)


def cell_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The wide member rows back as one ``family:qualifier`` record per present cell."""
    return cl.cell_flatten(cell_project(spark, root), MEMBER_COLUMNS)


def table_scan_as_of(spark: SparkSession, root: str, at: str = "2026-12-01 00:00:00") -> DataFrame:
    """The store tables as a reader saw them at ``at``: only puts arrived by then count."""
    puts, families = _inputs(spark, root)
    cells = cl.resolve(cl.valid_puts(hs.as_of(puts, at), families))
    return cells.where(F.col("table_name").isin(list(STORE_TABLES))).select(*cl.CELL_KEYS, "value")


def cell_changes(spark: SparkSession, root: str, t1: str = "2026-11-01 00:00:00",
                 t2: str = "2026-12-01 00:00:00") -> DataFrame:
    """Cells present at ``t2`` whose value at ``t1`` was absent or different."""
    return hs.cell_changes(_valid(spark, root), t1, t2)


def late_puts(spark: SparkSession, root: str) -> DataFrame:
    """Valid puts that arrived after a newer write to the same cell had arrived."""
    return hs.late_puts(_valid(spark, root))


def cell_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every value that each store cell ever had, with the span of time in which it held."""
    return hs.cell_history(_valid(spark, root))


def owner_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Who owned each account from which write on, with the name and telephone number the owner had at that moment."""
    valid = _valid(spark, root)
    owner = (F.col("table_name") == ACCOUNTS) & (F.col("family") == "f1") & (F.col("qualifier") == "owner")
    owners = valid.where(owner).groupBy(F.col("row_key").alias("account_key"), "seq").agg(F.max("value").alias("row_key"))
    columns = {"owner_name": MEMBER_COLUMNS["name"], "owner_tel": MEMBER_COLUMNS["tel"]}
    found = hs.values_at(owners, valid.where(F.col("table_name") == MEMBERS), columns)
    return found.select("account_key", "seq", F.col("row_key").alias("owner_key"), "owner_name", "owner_tel")


def write_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose newest seq was written concurrently with different values."""
    return hs.write_conflicts(_valid(spark, root))


def put_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid put once, with the first rule it breaks."""
    puts, families = _inputs(spark, root)
    return cl.quarantined_puts(puts, families)


def family_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per table and family: rows, current cells, distinct qualifiers and value characters."""
    return current(spark, root).groupBy("table_name", "family").agg(
        F.count_distinct("row_key").alias("rows"),
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("qualifier").alias("qualifiers"),
        F.sum(F.length("value")).cast("bigint").alias("value_chars"),
    )


def row_width_report(spark: SparkSession, root: str) -> DataFrame:
    """Per row: current cells, distinct valid writes and current value size."""
    valid = _valid(spark, root)
    widths = cl.resolve(valid).groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).alias("cells"), F.sum(F.length("value")).cast("bigint").alias("value_chars")
    )
    writes = valid.select("table_name", "row_key", "put_id").distinct().groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).alias("writes")
    )
    return widths.join(writes, ["table_name", "row_key"]).select(
        "table_name", "row_key", "cells", "writes", "value_chars"
    )


def approx_row_counts(spark: SparkSession, root: str, bits: int = 17) -> DataFrame:
    """Estimate of distinct row keys with a current cell, per table.

    A HyperLogLog sketch of ``2**bits`` registers; 17 bits give a standard error of 0.3%.
    """
    return current(spark, root).groupBy("table_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("row_key", bits)).cast("double").alias("rows")
    )


def reduce_side_join(spark: SparkSession, root: str) -> DataFrame:
    """Accounts joined to their owning members, both sides shuffled on the key.

    Each side is first reduced to one row per row key. An owner of very many
    accounts is split over several tasks by AQE's skew-join handling.
    """
    cells = current(spark, root)
    accounts = (
        cells.where((F.col("table_name") == ACCOUNTS) & (F.col("family") == "f1"))
        .groupBy("row_key")
        .agg(
            F.max(F.when(F.col("qualifier") == "owner", F.col("value"))).alias("owner_key"),
            F.max(F.when(F.col("qualifier") == "name", F.col("value"))).alias("account_name"),
        )
        .where(F.col("owner_key").isNotNull())
        .withColumnRenamed("row_key", "account_key")
    )
    members = (
        cells.where(F.col("table_name") == MEMBERS)
        .groupBy("row_key")
        .agg(
            F.max(
                F.when((F.col("family") == "basicInfo") & (F.col("qualifier") == "name"), F.col("value"))
            ).alias("owner_name")
        )
        .withColumnRenamed("row_key", "owner_key")
    )
    return shuffle_join(accounts, members, "owner_key").select("account_key", "owner_key", "owner_name", "account_name")


# ------------------------------------------------------------ indexes


def _accounts_index(cells: DataFrame) -> DataFrame:
    return ix.secondary_index(cells, ACCOUNTS, ACCOUNT_INDEX_FAMILY, ACCOUNT_INDEX_QUALIFIERS)


def inverted_index_list_view(spark: SparkSession, root: str) -> DataFrame:
    """Per member age value: the number of members holding it and all their row keys, sorted."""
    return ix.inverted_list(_table(spark, root, MEMBERS), AGE_FAMILY, AGE_QUALIFIER, name="age")


def index_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Account values held by several rows, with the row the one-key index keeps."""
    return ix.index_collisions(_table(spark, root, ACCOUNTS), ACCOUNTS, ACCOUNT_INDEX_FAMILY, ACCOUNT_INDEX_QUALIFIERS)


def index_drift(spark: SparkSession, root: str, cutoff: str = "2026-12-01 00:00:00") -> DataFrame:
    """Index entries that differ between a build at ``cutoff`` and one from all puts.

    One aggregation yields each cell's value in both states; index entries of
    both builds then come from one more aggregation per (qualifier, value).
    """
    puts, families = _inputs(spark, root)
    valid = cl.valid_puts(puts.where(F.col("table_name") == ACCOUNTS), families).where(
        (F.col("family") == ACCOUNT_INDEX_FAMILY) & F.col("qualifier").isin(list(ACCOUNT_INDEX_QUALIFIERS))
    )
    w = F.struct("seq", "value")
    states = valid.groupBy("row_key", "qualifier").agg(
        F.max(F.when(F.col("loaded_at") < hs.moment(cutoff), w)).alias("_old"), F.max(w).alias("_new")
    )
    entries = states.select(
        "row_key",
        "qualifier",
        F.inline(
            F.array(
                F.struct(F.lit("old").alias("build"), F.col("_old.value").alias("v")),
                F.struct(F.lit("new").alias("build"), F.col("_new.value").alias("v")),
            )
        ),
    ).where(F.col("v").isNotNull() & (F.col("v") != ""))
    builds = entries.groupBy("qualifier", "v").agg(
        F.max(F.when(F.col("build") == "old", F.col("row_key"))).alias("old_row_key"),
        F.max(F.when(F.col("build") == "new", F.col("row_key"))).alias("new_row_key"),
    )
    return builds.where(~F.col("old_row_key").eqNullSafe(F.col("new_row_key"))).select(
        F.concat(F.lit(ACCOUNTS + "-"), F.col("qualifier")).alias("table_name"),
        F.col("v").alias("index_value"),
        "old_row_key",
        "new_row_key",
    )


def index_lookup(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Current cells of the account that the name index maps ``name`` to.

    Without a name, the index value held by the most rows is used (ties to
    the smallest value); everything stays a DataFrame, nothing is collected.
    """
    accounts = _table(spark, root, ACCOUNTS)
    names = accounts.where(
        (F.col("family") == ACCOUNT_INDEX_FAMILY) & (F.col("qualifier") == "name") & (F.col("value") != "")
    )
    per_value = names.groupBy("value").agg(F.count(F.lit(1)).alias("holders"), F.max("row_key").alias("kept"))
    if name is None:
        chosen = per_value.orderBy(F.col("holders").desc(), F.col("value").asc()).limit(1)
    else:
        chosen = per_value.where(F.col("value") == name)
    target = chosen.select(F.col("kept").alias("row_key"))
    return accounts.join(target, "row_key", "left_semi").select("row_key", "family", "qualifier", "value")


# ------------------------------------------------------------ jobs that write


def _store(spark: SparkSession, store: str | None) -> CellStore:
    return CellStore(spark, store or work_path(spark, "store"))


def _store_scan(store: CellStore, tables: Sequence[str]) -> DataFrame:
    out = None
    for table in tables:
        part = store.scan(table).select(F.lit(table).alias("table_name"), "row_key", "family", "qualifier", "value")
        out = part if out is None else out.unionByName(part)
    return out


def _quarantine(cs: CellStore, puts: DataFrame) -> None:
    """Add quarantined puts to the store's quarantine folder, each put once however often it is sent."""
    path = f"{cs.root}/_quarantine"
    if FileSystem(cs.spark, path).exists(path):
        puts = puts.join(cs.spark.read.schema(puts.schema).parquet(path).select("put_id"), "put_id", "left_anti").select(puts.columns)
    puts.write.mode("append").parquet(path)


def cell_store_load_job(spark: SparkSession, root: str, store: str | None = None, resume: bool = False) -> DataFrame:
    """Create members and accounts, quarantine invalid puts, apply valid puts in
    loaded_at (daily) batches, and return the current cells.

    Fails when a table exists, unless ``resume`` says to go on with it: days
    already loaded are then skipped, and a day with newer puts is added again.
    The scan resolves by seq, not by load order.
    """
    cs = _store(spark, store)
    for table in STORE_TABLES:
        (cs.ensure if resume else cs.create)(table, _families_of(spark, root, table))
    puts, families = _inputs(spark, root)
    _quarantine(cs, cl.quarantined_puts(puts, families))
    valid = cl.valid_puts(puts.where(F.col("table_name").isin(list(STORE_TABLES))), families)
    cs.put_many(STORE_TABLES, valid.withColumn("batch", F.date_format("loaded_at", "yyyy-MM-dd")))
    return _store_scan(cs, STORE_TABLES)


def cell_upsert_batch(spark: SparkSession, root: str, day: str = "2026-12-01", store: str | None = None) -> DataFrame:
    """Build the store from puts loaded before ``day``, then merge that day's puts."""
    cs = _store(spark, store)
    for table in STORE_TABLES:
        cs.ensure(table, _families_of(spark, root, table))
    puts, families = _inputs(spark, root)
    start = hs.moment(f"{day} 00:00:00")
    end = F.lit(f"{day} 00:00:00").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    earlier = puts.where(F.col("loaded_at") < start)
    batch = puts.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
    scoped = F.col("table_name").isin(list(STORE_TABLES))
    cs.put_many(STORE_TABLES, cl.resolve(cl.valid_puts(earlier.where(scoped), families)), batch="stored")
    _quarantine(cs, cl.quarantined_puts(batch, families))
    cs.put_many(STORE_TABLES, cl.valid_puts(batch.where(scoped), families), batch=day)
    return _store_scan(cs, STORE_TABLES)


def table_compact(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load every valid put, then rewrite each table as its current cells only."""
    cs = _store(spark, store)
    for table in STORE_TABLES:
        cs.ensure(table, _families_of(spark, root, table))
    puts, families = _inputs(spark, root)
    valid = cl.valid_puts(puts.where(F.col("table_name").isin(list(STORE_TABLES))), families)
    cs.put_many(STORE_TABLES, valid.withColumn("batch", F.date_format("loaded_at", "yyyy-MM-dd")))
    compacted = None
    for table in STORE_TABLES:
        part = cs.scan(table).withColumn("table_name", F.lit(table))
        compacted = part if compacted is None else compacted.unionByName(part)
    cs.replace_many(STORE_TABLES, compacted, allow_self=True)
    out = None
    for table in STORE_TABLES:
        part = cs.scan(table).select(F.lit(table).alias("table_name"), "row_key", "family", "qualifier", "value", "seq")
        out = part if out is None else out.unionByName(part)
    return out


def _loaded(spark: SparkSession, root: str, store: str | None, tables: Sequence[str]) -> CellStore:
    """The store with ``tables`` created as declared and every valid put to them applied."""
    cs = _store(spark, store)
    for table in tables:
        cs.ensure(table, _families_of(spark, root, table))
    valid = _valid(spark, root).where(F.col("table_name").isin(list(tables)))
    cs.put_many(tables, valid.withColumn("batch", F.date_format("loaded_at", "yyyy-MM-dd")))
    return cs


def store_backup_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Copy every declared table into ``<table>-backup``, and report the copies' families, settings and cells.

    Fails if one of the backups exists, which then stays as it is.
    """
    tables = sorted(row["table_name"] for row in catalog.store_families(spark, root).select("table_name").distinct().collect())
    cs = _loaded(spark, root, store, tables)
    copies = {table: f"{table}-backup" for table in tables}
    cs.copy(copies)
    declared = [
        (copy, family, settings["compression"], settings["block_encoding"])
        for copy in copies.values() for family, settings in cs.describe(copy)["families"].items()
    ]
    declared = spark.createDataFrame(declared, "table_name string, family string, compression string, block_encoding string")
    cells = _store_scan(cs, list(copies.values())).groupBy("table_name", "family").agg(F.count(F.lit(1)).alias("cells"))
    return declared.join(cells, ["table_name", "family"], "left").fillna(0, ["cells"])


def table_recreate_job(
    spark: SparkSession, root: str, names: Mapping[str, str] | None = None, table: str = MEMBERS, store: str | None = None
) -> DataFrame:
    """Drop a table and create it anew with other column families, carrying every current cell over.

    ``names`` gives families their new names; by default, members' ``basicInfo``
    becomes ``b`` and ``moreInfo`` becomes ``m``.
    """
    cs = _loaded(spark, root, store, [table])
    cs.rename_families(table, {"basicInfo": "b", "moreInfo": "m"} if names is None else names)
    return cs.scan(table).select("row_key", "family", "qualifier", "value")


def member_purge_job(spark: SparkSession, root: str, at: str = "2026-12-01 00:00:00", store: str | None = None) -> DataFrame:
    """Delete the members who owned no account at ``at``, and return the members' cells with all later writes.

    Writes up to ``at`` stay hidden even if they arrive later; newer ones bring a
    row back. ``CellStore.deleted_rows`` lists the deleted members.
    """
    cs = _store(spark, store)
    for table in STORE_TABLES:
        cs.ensure(table, _families_of(spark, root, table))
    valid = _valid(spark, root).where(F.col("table_name").isin(list(STORE_TABLES)))
    state = cl.resolve(hs.as_of(valid, at))
    owner = (F.col("table_name") == ACCOUNTS) & (F.col("family") == "f1") & (F.col("qualifier") == "owner")
    owners = state.where(owner).select(F.col("value").alias("row_key")).distinct()
    unused = state.where(F.col("table_name") == MEMBERS).select("row_key").distinct().join(owners, "row_key", "left_anti")
    micros = (dt.datetime.fromisoformat(at) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    cs.delete_rows(MEMBERS, unused, micros)
    cs.put_many(STORE_TABLES, valid.withColumn("batch", F.date_format("loaded_at", "yyyy-MM-dd")))
    return cs.scan(MEMBERS).select("row_key", "family", "qualifier", "value")


def store_bulk_load_job(spark: SparkSession, root: str, regions: int = 16, output: str | None = None) -> DataFrame:
    """Write every table's current cells as sorted files over even ranges of row keys, with each range's first key."""
    output = output or work_path(spark, "bulk_load")
    cells = cl.resolve(_valid(spark, root)).drop("seq")
    return write_regions(cells, row_regions(cells, regions, f"{output}/row_sizes"), output).select(
        "table_name", "region", "row_key", "family", "qualifier", "value"
    )


def cell_table_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One printable record per current members cell, written as text to a new folder.

    Records keep tabs and newlines, so the returned DataFrame is the computed
    records rather than a line-by-line read of the text.
    """
    output = output or work_path(spark, "members_export")
    records = _table(spark, root, MEMBERS).select(cl.cell_record().alias("record"))
    write_lines(records, F.col("record"), output)
    return records


def inverted_index_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Index members by age, appending the cells to ``members_age`` without clearing it."""
    cs = _store(spark, store)
    cs.ensure(AGE_INDEX_TABLE, _families_of(spark, root, AGE_INDEX_TABLE) or [ix.INDEX_FAMILY])
    index = ix.inverted_index(_table(spark, root, MEMBERS), AGE_FAMILY, AGE_QUALIFIER)
    cs.put(AGE_INDEX_TABLE, index.withColumn("seq", ix.run_seq()))
    return index


def _index_tables() -> list[str]:
    return [f"{ACCOUNTS}-{q}" for q in ACCOUNT_INDEX_QUALIFIERS]


def secondary_index_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the accounts name and city indexes in one pass and append them to
    their own tables ``accounts-<qualifier>`` (never cleared)."""
    cs = _store(spark, store)
    for table in _index_tables():
        cs.ensure(table, _families_of(spark, root, table) or [ix.INDEX_FAMILY])
    index = _accounts_index(_table(spark, root, ACCOUNTS))
    cs.put_many(_index_tables(), index.withColumn("seq", ix.run_seq()))
    return index


def secondary_index_rebuild(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace both accounts index tables with a fresh build (a new generation each)."""
    cs = _store(spark, store)
    for table in _index_tables():
        cs.ensure(table, _families_of(spark, root, table) or [ix.INDEX_FAMILY])
    index = _accounts_index(_table(spark, root, ACCOUNTS))
    cs.replace_many(_index_tables(), index.withColumn("seq", ix.run_seq()))
    out = None
    for table in _index_tables():
        part = cs.scan(table).select(F.lit(table).alias("table_name"), "row_key", "family", "qualifier", "value")
        out = part if out is None else out.unionByName(part)
    return out
