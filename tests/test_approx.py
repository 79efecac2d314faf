"""Estimates stay inside their stated error bounds against exact DuckDB answers."""

from __future__ import annotations

import os

import duckdb
import pytest

from cellwright.jobs import store, text, text_sql

TABLES = ["file_blocks", "cell_puts", "store_families"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def duck(data_root, request):
    root = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_distinct_words_within_five_percent(spark, duck):
    root, con = duck
    exact = con.sql(f"SELECT count(*) FROM ({text_sql.WORD_COUNT_JOB})").fetchall()[0][0]
    estimate = text.approx_distinct_words(spark, root).collect()[0].distinct_words
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_hitters_within_bounds(spark, duck):
    root, con = duck
    counts = dict(con.sql(text_sql.WORD_COUNT_JOB).fetchall())
    n = sum(counts.values())
    got = {r.word: r.cnt for r in text.approx_top_words(spark, root).collect()}
    assert {w for w, c in counts.items() if c >= n / 1000} <= set(got)
    assert all(counts.get(w, 0) >= n / 2000 for w in got)
    assert all(abs(c - counts[w]) <= n / 10000 for w, c in got.items())


def test_row_counts_within_two_percent(spark, duck):
    root, con = duck
    exact = dict(con.sql(
        "SELECT p.table_name, count(DISTINCT p.row_key) FROM cell_puts p "
        "JOIN (SELECT DISTINCT table_name, family FROM store_families) f USING (table_name, family) "
        "WHERE p.row_key <> '' AND p.qualifier IS NOT NULL AND p.value IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.table_name: r.rows for r in store.approx_row_counts(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[t] - exact[t]) <= 0.02 * exact[t] for t in exact)
