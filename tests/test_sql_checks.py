"""Every job with check SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from cellwright.jobs import pipes, store, store_sql, text, text_sql, wordcount_tables

TABLES = ["file_blocks", "cell_puts", "store_families", "goods", "documents"]

CHECKS = {
    text.documents_word_count: text_sql.DOCUMENTS_WORD_COUNT,
    text.word_count_job: text_sql.WORD_COUNT_JOB,
    text.word_count_by_file: text_sql.WORD_COUNT_BY_FILE,
    text.top_words: text_sql.TOP_WORDS,
    text.numbered_line_scan: text_sql.NUMBERED_LINE_SCAN,
    text.text_scan: text_sql.TEXT_SCAN,
    text.multi_input_union: text_sql.MULTI_INPUT_UNION,
    text.repeated_lines: text_sql.REPEATED_LINES,
    text.item_totals_by_source: text_sql.ITEM_TOTALS_BY_SOURCE,
    text.item_totals_job: text_sql.ITEM_TOTALS_JOB,
    text.dept_totals: text_sql.DEPT_TOTALS,
    text.map_side_join: text_sql.MAP_SIDE_JOIN,
    text.uncataloged_items: text_sql.UNCATALOGED_ITEMS,
    text.item_totals_quarantine: text_sql.ITEM_TOTALS_QUARANTINE,
    text.malformed_line_report: text_sql.MALFORMED_LINE_REPORT,
    text.field_audit_job: text_sql.FIELD_AUDIT_JOB,
    text.distinct_sort_job: text_sql.DISTINCT_SORT_JOB,
    text.range_bucket_counts: text_sql.RANGE_BUCKET_COUNTS,
    text.line_parity_job: text_sql.LINE_PARITY_JOB,
    text.file_line_stats: text_sql.FILE_LINE_STATS,
    text.directory_listing_job: text_sql.DIRECTORY_LISTING_JOB,
    text.block_audit: text_sql.BLOCK_AUDIT,
    text.file_reassembly: text_sql.FILE_REASSEMBLY,
    text.block_index: text_sql.BLOCK_INDEX,
    text.word_pairs_job: text_sql.WORD_PAIRS_JOB,
    text.tf_idf_job: text_sql.TF_IDF_JOB,
    text.item_ledger_job: text_sql.ITEM_LEDGER_JOB,
    text.text_index_job: text_sql.TEXT_INDEX_JOB,
    wordcount_tables.word_count_table_job: text_sql.WORD_COUNT_TABLE_JOB,
    wordcount_tables.word_count_table_refresh: text_sql.WORD_COUNT_TABLE_REFRESH,
    wordcount_tables.word_count_table_growth: text_sql.WORD_COUNT_TABLE_GROWTH,
    wordcount_tables.word_count_lookup: text_sql.WORD_COUNT_LOOKUP,
    pipes.pipe_word_count_job: text_sql.WORD_COUNT_JOB,
    pipes.pipe_map_reduce: text_sql.PIPE_MAP_REDUCE,
    store.table_scan: store_sql.TABLE_SCAN,
    store.row_get: store_sql.ROW_GET,
    store.row_regex_filter: store_sql.ROW_REGEX_FILTER,
    store.cell_project: store_sql.CELL_PROJECT,
    store.cell_flatten: store_sql.CELL_FLATTEN,
    store.cell_store_load_job: store_sql.CELL_STORE_LOAD_JOB,
    store.store_backup_job: store_sql.STORE_BACKUP_JOB,
    store.table_recreate_job: store_sql.TABLE_RECREATE_JOB,
    store.table_compact: store_sql.TABLE_COMPACT,
    store.cell_table_export: store_sql.CELL_TABLE_EXPORT,
    store.family_usage: store_sql.FAMILY_USAGE,
    store.row_width_report: store_sql.ROW_WIDTH_REPORT,
    store.put_quarantine: store_sql.PUT_QUARANTINE,
    store.table_scan_as_of: store_sql.TABLE_SCAN_AS_OF,
    store.cell_upsert_batch: store_sql.CELL_UPSERT_BATCH,
    store.cell_changes: store_sql.CELL_CHANGES,
    store.late_puts: store_sql.LATE_PUTS,
    store.cell_history_job: store_sql.CELL_HISTORY_JOB,
    store.write_conflicts: store_sql.WRITE_CONFLICTS,
    store.inverted_index_job: store_sql.INVERTED_INDEX_JOB,
    store.inverted_index_list_view: store_sql.INVERTED_INDEX_LIST_VIEW,
    store.secondary_index_job: store_sql.SECONDARY_INDEX_JOB,
    store.secondary_index_rebuild: store_sql.SECONDARY_INDEX_REBUILD,
    store.index_collisions: store_sql.INDEX_COLLISIONS,
    store.index_lookup: store_sql.INDEX_LOOKUP,
    store.index_drift: store_sql.INDEX_DRIFT,
    store.reduce_side_join: store_sql.REDUCE_SIDE_JOIN,
    store.owner_history_job: store_sql.OWNER_HISTORY_JOB,
    store.member_purge_job: store_sql.MEMBER_PURGE_JOB,
    store.store_bulk_load_job: store_sql.STORE_BULK_LOAD_JOB,
}


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(data_root, request):
    # "odd" holds nulls, repeated rows and repeated keys.
    root = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("job", list(CHECKS), ids=lambda f: f.__name__)
def test_job_matches_sql(spark, duck, job):
    root, con = duck
    expected = sorted((_norm(r) for r in con.sql(CHECKS[job]).fetchall()), key=repr)
    got = sorted((_norm(r) for r in job(spark, root).collect()), key=repr)
    assert got == expected
