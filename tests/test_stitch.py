"""Lines and tokens across block cuts, checked against plain Python on whole texts."""

from __future__ import annotations

import random
import re

import pytest

from cellwright.operators.stitch import file_lines, file_tokens

SCHEMA = "path string, block_no bigint, data string"


def _texts_to_blocks(texts: dict[str, str], rng: random.Random, gaps: bool) -> list[tuple]:
    rows = []
    for path, text in texts.items():
        if text == "":
            rows.append((path, 0, ""))
            continue
        cuts = sorted(rng.sample(range(1, len(text)), min(len(text) - 1, rng.randint(0, 12)))) if len(text) > 1 else []
        bounds = [0, *cuts, len(text)]
        no = rng.randint(0, 3)
        for a, b in zip(bounds, bounds[1:]):
            rows.append((path, no, text[a:b]))
            no += rng.randint(1, 40) if gaps else 1
    return rows


def _lines_of(text: str) -> list[tuple[int, int, str]]:
    out, offset, n = [], 0, 0
    pieces = re.split(r"(\r\n|\r|\n)", text)
    for k in range(0, len(pieces), 2):
        line = pieces[k]
        term = pieces[k + 1] if k + 1 < len(pieces) else ""
        if k == len(pieces) - 1 and line == "":
            break
        n += 1
        out.append((n, offset, line))
        offset += len(line.encode()) + len(term.encode())
    return out


def _random_text(rng: random.Random) -> str:
    # Made-up text for the test: words, every kind of line end and delimiter,
    # and characters that are not delimiters (VT, no-break space, em space, BOM).
    alphabet = ["ab", "c", "Zé", "ж", "日本", "\x0b", "\xa0", " ", "﻿", " ", "\t", "\f",
                "\n", "\r", "\r\n", "\n\n", "\r\r\n", "x" * 30]
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("seg_bits", [1, 16])
def test_lines_and_tokens_match_whole_text(spark, seed, seg_bits):
    rng = random.Random(seed)
    texts = {f"/d/f{i}": _random_text(rng) for i in range(12)}
    texts["/d/empty"] = ""
    texts["/d/crlf"] = "a\r\nb\r\n\r\nc\r"
    rows = _texts_to_blocks(texts, rng, gaps=seed % 2 == 1)
    # A CRLF cut between its CR and LF, and a token cut across three blocks.
    rows += [("/d/cut", 5, "one\r"), ("/d/cut", 9, "\ntw"), ("/d/cut", 10, "o"), ("/d/cut", 12, "o three")]
    texts["/d/cut"] = "one\r\ntwoo three"
    blocks = spark.createDataFrame(rows, SCHEMA)

    expected_lines = sorted(
        (p, n, off, line) for p, t in texts.items() for n, off, line in _lines_of(t)
    )
    got = file_lines(blocks, numbered=True, offsets=True, seg_bits=seg_bits)
    assert sorted(tuple(r) for r in got.select("path", "line_no", "offset", "line").collect()) == expected_lines

    plain = file_lines(blocks, seg_bits=seg_bits)
    assert sorted((r.path, r.line) for r in plain.collect()) == sorted((p, l) for p, _, _, l in expected_lines)

    expected_tokens = sorted(
        (p, w) for p, t in texts.items() for w in re.split(r"[ \t\n\r\f]+", t) if w
    )
    got_tokens = sorted(tuple(r) for r in file_tokens(blocks, seg_bits=seg_bits).collect())
    assert got_tokens == expected_tokens


def test_token_flag_marks_tokens_touching_flagged_blocks(spark):
    blocks = spark.createDataFrame(
        [("/f", 0, "ab c", False), ("/f", 1, "d e", True), ("/f", 2, "f", False)],
        "path string, block_no bigint, data string, new boolean",
    )
    got = sorted((r.word, r.new) for r in file_tokens(blocks, flag="new").collect())
    assert got == [("ab", False), ("cd", True), ("ef", True)]


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("seg_bits", [1, 16])
def test_parity_sums_match_numbered_lines(spark, seed, seg_bits):
    from pyspark.sql import functions as F

    from cellwright.operators.stitch import numbered_line_parity

    rng = random.Random(seed)
    texts = {}
    for i in range(8):
        ends = ["\n", "\r", "\r\n"]
        body = "".join(f"{rng.randint(-50, 500)}{rng.choice(ends)}" for _ in range(rng.randint(0, 25)))
        if body and rng.random() < 0.5:
            body = body.rstrip("\r\n")
        texts[f"/r/f{i}"] = body
    texts["/r/cut"] = "7\r\n8\r\n9"
    rows = _texts_to_blocks({k: v for k, v in texts.items() if k != "/r/cut"}, rng, gaps=True)
    rows += [("/r/cut", 0, "7\r"), ("/r/cut", 3, "\n8\r"), ("/r/cut", 4, "\n"), ("/r/cut", 8, "9")]
    blocks = spark.createDataFrame(rows, SCHEMA)
    expected: dict[bool, list[int]] = {True: [0, 0], False: [0, 0]}
    for text in texts.values():
        for n, _, line in _lines_of(text):
            expected[n % 2 == 1][0] += 1
            expected[n % 2 == 1][1] += int(line)
    got = {
        r.odd: [r.lines, r.total]
        for r in numbered_line_parity(blocks, F.col("line").cast("bigint"), seg_bits=seg_bits).collect()
    }
    assert {k: v for k, v in got.items() if v[0]} == {k: v for k, v in expected.items() if v[0]}


def test_lines_and_tokens_of_many_small_segments(spark):
    rng = random.Random(9)
    texts = {f"/m/f{i}": _random_text(rng) for i in range(6)}
    blocks = spark.createDataFrame(_texts_to_blocks(texts, rng, gaps=True), SCHEMA)
    expected = sorted((p, n, off, line) for p, t in texts.items() for n, off, line in _lines_of(t))
    got = file_lines(blocks, numbered=True, offsets=True, seg_bits=2)
    assert sorted(tuple(r) for r in got.select("path", "line_no", "offset", "line").collect()) == expected
    tokens = sorted(tuple(r) for r in file_tokens(blocks, seg_bits=2).collect())
    assert tokens == sorted((p, w) for p, t in texts.items() for w in re.split(r"[ \t\n\r\f]+", t) if w)
