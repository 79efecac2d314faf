"""Small hand-written inputs with known answers, one case per rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwright.operators import cells as cl
from cellwright.operators import fields as fld
from cellwright.operators import indexes as ix
from cellwright.operators import records as rec
from cellwright.operators import wordcount as wc
from cellwright.operators.stitch import file_lines
from cellwright.sinks.text import read_tab_lines, tab_line, write_bucketed, write_lines

LINES = "path string, line string"
CELLS = "row_key string, family string, qualifier string, value string, seq bigint"


def _blocks(spark, files: dict[str, list[str]]):
    rows = [(p, i, d) for p, parts in files.items() for i, d in enumerate(parts)]
    return spark.createDataFrame(rows, "path string, block_no bigint, data string")


def test_word_count_three_lines(spark):
    blocks = _blocks(spark, {"/wc.txt": ["c++ java hel", "lo\r\nworld java hello\nyou me too\n"]})
    got = {r.word: r.cnt for r in wc.word_count(blocks).collect()}
    assert got == {"c++": 1, "hello": 2, "java": 2, "me": 1, "too": 1, "world": 1, "you": 1}


def test_token_delimiters_are_exact(spark):
    df = spark.createDataFrame([("a\x0bb c\xa0d\fe",), (" A a, ",), ("",), (None,)], "text string")
    got = sorted((r.word, r.cnt) for r in wc.text_word_count(df, "text").collect())
    assert got == sorted([("A", 1), ("a,", 1), ("a\x0bb", 1), ("c\xa0d", 1), ("e", 1)])


def test_item_totals_and_routing(spark, scratch):
    lines = spark.createDataFrame(
        [("a", "shoes 10"), ("a", "hat 3"), ("a", "coat 7"),
         ("b", "shoes 5"), ("b", "coat\t1 extra"), ("b", "Hat 2"), ("b", "hat 3")], LINES)
    totals = fld.item_totals(fld.strict_items(lines))
    routed = totals.select(fld.route_by_key("item").alias("bucket"), "item", "total")
    out = f"{scratch}/items"
    write_bucketed(routed, "bucket", [F.col("item")], tab_line("item", "total"), out)
    back = sorted(tuple(r) for r in read_tab_lines(spark, out, "item", "total").select("bucket", "item", "total").collect())
    assert back == [(0, "hat", 6), (0, "shoes", 15), (1, "Hat", 2), (1, "coat", 8)]
    with open(f"{out}/bucket=1/" + sorted(__import__("os").listdir(f"{out}/bucket=1"))[-1]) as fh:
        assert fh.read() in ("Hat\t2\ncoat\t8\n", "coat\t8\n")


@pytest.mark.parametrize("bad", ["hat", " hat 1", "hat 5.0", "hat 2147483648"])
def test_malformed_item_line_fails(spark, bad):
    lines = spark.createDataFrame([("a", bad)], LINES)
    with pytest.raises(Exception):
        fld.item_totals(fld.strict_items(lines)).collect()


def test_totals_do_not_wrap(spark):
    lines = spark.createDataFrame([("a", "hat 2147483647"), ("a", "hat 1")], LINES)
    assert fld.item_totals(fld.strict_items(lines)).collect()[0].total == 2147483648


def test_parity_sums_and_distinct_sort(spark):
    blocks = _blocks(spark, {"/r.txt": ["12\n3\n1", "0\n3\n-5\n11\n100\n"]})
    numbered = file_lines(blocks, numbered=True)
    got = sorted(tuple(r) for r in rec.line_parity_sums(numbered).collect())
    assert got == [(0, "odd", 117), (1, "even", 17)]
    one = file_lines(_blocks(spark, {"/one": ["7\n"]}), numbered=True)
    assert [tuple(r) for r in rec.line_parity_sums(one).collect()] == [(0, "odd", 7)]
    values = rec.first_field_longs(file_lines(blocks))
    got = sorted(tuple(r) for r in rec.distinct_sorted(values).collect())
    assert got == [(-5, 0), (3, 0), (10, 0), (11, 1), (12, 1), (100, 1)]


def test_field_audit_counts(spark):
    lines = spark.createDataFrame(
        [("f", x) for x in ["a 1", "a\t1", "a 1 ", " a", "a", "", "  ", " a 1", "a 1 x"]], LINES)
    row = fld.field_audit(lines).collect()[0]
    assert (row.lines, row.too_few, row.too_many) == (9, 3, 2)
    observed, observation = fld.observed_field_audit(lines)
    assert observed.count() == 9
    assert (observation.get["too_few"], observation.get["too_many"]) == (3, 2)


def test_text_sink_does_not_escape(spark, scratch):
    df = spark.createDataFrame([('"hi"', 1)], "k string, v bigint")
    write_lines(df, tab_line("k", "v"), f"{scratch}/out")
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ['"hi"\t1']
    with pytest.raises(Exception):
        write_lines(df, tab_line("k", "v"), f"{scratch}/out")


def _students(spark):
    rows = [
        ("Tom", "basicInfo", "age", "27", 1), ("Tom", "moreInfo", "tel", "111", 1),
        ("Jim", "basicInfo", "age", "28", 1), ("Jim", "moreInfo", "tel", "112", 1),
        ("Tom", "moreInfo", "tel", "999", 2), ("Ann", "basicInfo", "age", "27", 2),
        ("MaryJane", "moreInfo", "tel", "113", 2), ("J", "basicInfo", "age", "9", 2),
    ]
    return cl.resolve(spark.createDataFrame(rows, CELLS), ["row_key", "family", "qualifier"])


def test_cell_reads(spark):
    cells = _students(spark)
    assert cells.count() == 7
    tom = sorted((r.qualifier, r.value) for r in cl.row_get(cells, "Tom").collect())
    assert tom == [("age", "27"), ("tel", "999")]
    assert cl.row_get(cells, "Nobody").count() == 0
    hits = sorted(r.row_key for r in cl.row_regex_filter(cells, r"J\w+").collect())
    assert hits == ["Jim", "Jim", "MaryJane"]
    wide = cl.cell_project(cells, {"age": ("basicInfo", "age")})
    assert {r.row_key: r.age for r in wide.collect()} == {"Tom": "27", "Jim": "28", "Ann": "27", "MaryJane": None, "J": "9"}


def test_inverted_index_skips_absent_values(spark):
    got = sorted(tuple(r) for r in ix.inverted_index(_students(spark), "basicInfo", "age").collect())
    assert got == [("27", "f1", "Ann", "Ann"), ("27", "f1", "Tom", "Tom"), ("28", "f1", "Jim", "Jim"), ("9", "f1", "J", "J")]


def test_secondary_index_keeps_greatest_row(spark):
    rows = [("r1", "f1", "name", "ann", 1), ("r2", "f1", "name", "bob", 1),
            ("r3", "f1", "name", "ann", 1), ("r4", "f1", "city", "oslo", 1)]
    cells = spark.createDataFrame(rows, CELLS)
    got = sorted(tuple(r) for r in ix.secondary_index(cells, "indexbuilder1", "f1", ["name", "city"]).collect())
    assert got == [
        ("indexbuilder1-city", "oslo", "f1", "ID", "r4"),
        ("indexbuilder1-name", "ann", "f1", "ID", "r3"),
        ("indexbuilder1-name", "bob", "f1", "ID", "r2"),
    ]


def test_put_validation_reasons(spark):
    families = spark.createDataFrame([("t", "f", "gz", "diff")], "table_name string, family string, compression string, block_encoding string")
    # Made-up puts covering each rule once.
    puts = spark.createDataFrame(
        [(1, "x", "r", "f", "q", "v", 1), (2, "t", "r", None, "q", "v", 1), (3, "t", "r", "F", "q", "v", 1),
         (4, "t", "", "f", "q", "v", 1), (5, "t", "r", "f", None, "v", 1), (6, "t", "r", "f", "q", None, 1),
         (7, "t", "r", "f", "", "", 1), (6, "t", "r", "f", "q", None, 1)],
        "put_id bigint, table_name string, row_key string, family string, qualifier string, value string, seq bigint",
    )
    got = sorted(tuple(r) for r in cl.quarantined_puts(puts, families).collect())
    assert got == [(1, "undeclared_table"), (2, "null_family"), (3, "undeclared_family"),
                   (4, "empty_row_key"), (5, "null_qualifier"), (6, "null_value")]
    assert [r.put_id for r in cl.valid_puts(puts, families).collect()] == [7]


def test_latest_value_tie_goes_to_greatest(spark):
    cells = spark.createDataFrame([("r", "f", "q", "a", 5), ("r", "f", "q", "b", 5), ("r", "f", "q", "z", 4)], CELLS)
    assert [r.value for r in cl.resolve(cells, ["row_key", "family", "qualifier"]).collect()] == ["b"]


def test_file_sources_read_lines_and_sizes(spark, scratch):
    import os

    from cellwright.sources.files import list_directory, read_lines

    folder = os.path.join(scratch, "txt")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write(b"one\r\ntwo\rthree\n")
    lines = sorted((os.path.basename(r.path), r.line) for r in read_lines(spark, folder).collect())
    assert lines == [("a.txt", "one"), ("a.txt", "three"), ("a.txt", "two")]
    assert [(r.name, r.size) for r in list_directory(spark, folder).collect()] == [("a.txt", 15)]


def test_reassembled_files_hold_exact_bytes(spark, scratch):
    import os

    from cellwright.operators.files import reassemble_files

    files = {"/d/a.txt": ["héllo\r", "\nwörld", " end"], "/d/_SUCCESS": [""], "/d/.a.crc": ["xy"]}
    out = os.path.join(scratch, "tree")
    sizes = {r.path: (r.size, r.blocks) for r in reassemble_files(_blocks(spark, files), out).collect()}
    for path, parts in files.items():
        with open(out + path, "rb") as fh:
            data = fh.read()
        assert data == "".join(parts).encode("utf-8")
        assert sizes[path] == (len(data), len(parts))
