"""Document fingerprints: exact edits, known entropies and how well texts are told apart."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from cellwright.llm import digests
from cellwright.llm.digests import LEVELS, NEIGHBOURS, WINDOW, Texts, likeness, overlap

DOCS = "doc_id long, text string, region int, last boolean, fingerprint string"


def texts(n, seed=3):
    """Texts of invented words, a few to a few thousand characters long."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwéß日", k=rng.randrange(2, 11))) for _ in range(3000)]
    return [" ".join(rng.choices(words, k=rng.choice([3, 20, 100, 600]))) for _ in range(n)]


def test_entropy_levels_equal_their_definition():
    data = np.frombuffer((texts(1)[0] * 9 + "a" * 90).encode(), np.uint8)
    found = digests.entropy_levels(data)
    for i, level in enumerate(found):
        share = np.unique(data[i : i + WINDOW], return_counts=True)[1] / WINDOW
        assert abs(level - -(share * np.log2(share)).sum() / np.log2(WINDOW) * (LEVELS - 1)) <= 1.01


def test_features_equal_a_search_of_every_neighbourhood(monkeypatch):
    monkeypatch.setattr(digests, "BLOCK", 97)  # long texts are handled in blocks
    rank = np.random.default_rng(1).permutation(LEVELS)
    own = [text.encode() for text in texts(12)] + [b"", b"short", b"x" * 3000]
    whole = Texts(own)
    for number, text in enumerate(own):
        if len(text) <= 8 * digests.SHORT_TEXT:
            continue
        levels = digests.entropy_levels(np.frombuffer(text, np.uint8))
        wins = np.zeros(len(levels), int)
        for start in range(1 - NEIGHBOURS, len(levels)):
            near = range(max(0, start), min(len(levels), start + NEIGHBOURS))
            wins[min(near, key=lambda i: (rank[levels[i]], i))] += 1
        windows = dict.fromkeys(text[i : i + WINDOW] for i in np.flatnonzero(wins >= digests.WINS))
        assert (whole.features(rank)[0] == number).sum() == len(windows)
    alone = [Texts([text]).fingerprints(rank)[0] for text in own]
    assert all(np.array_equal(a, b) for a, b in zip(alone, whole.fingerprints(rank)))


def test_edited_texts_are_exact_and_recognised(spark):
    rows = [(i * 7, text) for i, text in enumerate(texts(200))]
    rows += [(3, None), (2, ""), (5, rows[9][1]), (5, "again"), (5, "again"), (1, "é" * 50_000), (None, "no id")]
    table = spark.createDataFrame([(i, text, 0, True, "x") for i, text in rows], DOCS)
    found = digests.edit_survival(table).collect()
    order = sorted(((i, text or "") for i, text in rows), key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    expected = []
    for (i, text), (_, other) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 3
        expected.append((i, len(text), hashlib.sha256((text[: len(text) - cut] + other[:cut]).encode()).hexdigest()))
    assert sorted(map(str, expected)) == sorted(str((r["doc_id"], r["n_chars"], r["edited_sha256"])) for r in found)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[63]["fingerprint"] in {r["fingerprint"] for r in found if r["doc_id"] == 5}
    usual = [r for r in found if r["n_chars"] > 20 and r["doc_id"] != 1]
    assert np.mean([r["near_edited"] > 0.4 for r in usual]) > 0.95
    assert np.mean([r["near_next"] < 0.2 for r in usual]) > 0.95
    assert all(r["near_edited"] == likeness(r["fingerprint"], r["edited_fingerprint"]) for r in found)


def test_one_document_follows_itself(spark):
    (row,) = digests.edit_survival(spark.createDataFrame([(1, "one text of some words", 0, False, "")], DOCS)).collect()
    assert row["near_next"] == 1


def test_empty_table_gives_no_fingerprints(spark):
    empty = spark.createDataFrame([], DOCS)
    assert digests.edit_survival(empty).collect() == digests.fingerprints(empty).collect() == []


def test_equal_and_empty_fingerprints():
    rank = np.arange(LEVELS)
    a, b, none = Texts([t.encode() for t in texts(2, seed=8)] + [b""]).fingerprints(rank)
    assert overlap(a, a) == overlap(none, none) == 1 and overlap(a, none) == 0 and 0 <= overlap(a, b) == overlap(b, a) < 1
