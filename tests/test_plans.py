"""Plan properties: pushed filters, no Python in the hot path, bounded windows."""

from __future__ import annotations

import os

from cellwright.jobs import store, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_filter_reaches_the_scan(spark, data_root):
    plan = _plan(store.row_get(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(table_name), IsNotNull(row_key), EqualTo(table_name,members)" in plan or (
        "EqualTo(row_key,u000000000000)" in plan
    )


def test_directory_filter_reaches_the_scan(spark, data_root):
    plan = _plan(text.word_count(spark, os.path.join(data_root, "sf0.001")))
    assert "StringStartsWith(path,/data/wc/)" in plan


def test_text_jobs_have_no_python_udf(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    for job in (text.word_count, text.numbered_line_scan, text.text_scan, store.late_puts):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_file_windows_are_segmented(spark, data_root):
    plan = _plan(text.numbered_line_scan(spark, os.path.join(data_root, "sf0.001")))
    # Windows over a file are partitioned by (path, segment), never by path over all blocks.
    assert "_seg" in plan


def test_no_cross_products_or_python_rows_in_read_jobs(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    jobs = [
        text.word_count_by_file, text.top_words, text.approx_top_words, text.repeated_lines,
        text.file_line_stats, text.item_totals_by_source, text.map_side_join, text.dept_totals,
        text.uncataloged_items, text.malformed_line_report, text.range_bucket_counts, text.block_audit,
        store.table_scan, store.cell_project, store.cell_flatten, store.cell_changes, store.write_conflicts,
        store.family_usage, store.row_width_report, store.reduce_side_join, store.index_drift,
        store.index_lookup, store.inverted_index_list_view,
    ]
    for job in jobs:
        plan = _plan(job(spark, root))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)
