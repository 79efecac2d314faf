"""Source divergence against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cellwright.llm import source_divergence
from cellwright.llm.source_divergence import Block, terms

DOCS = "doc_id long, text string, lang string, source string, term string, n long"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def divergence(rows, least, top):
    rows = [tuple(x or "" for x in row) for row in rows]
    out = []
    for lang in {row[1] for row in rows}:
        seen, counts = Counter(), {}
        for text, _, source in [row for row in rows if row[1] == lang]:
            found = TERM.findall(lower(text))
            seen.update(set(found))
            counts.setdefault(source, Counter()).update(found)
        kept = [t for t, n in seen.items() if n >= least]
        everything = sum(counts.values(), Counter())

        def shares(own):
            size = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // size for t in kept}

        whole, own = shares(everything), {source: shares(n) for source, n in counts.items()}
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), item.encode()) for item, q in own.items() if item != source]
            marks = [(whole[t] - p[t], t.encode()) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture
def rows():
    rng = random.Random(5)
    words = ["Cat", "cat", "dog", "naïve", "É", "é", "日本", "x", "don't", "a1b", "tail", " ", "zoo"]
    rows = [
        (" ".join(rng.choices(words[: 4 + i % 9], k=rng.randrange(40))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ç", None]))
        for i in range(300)
    ]
    rows += [("cat dog", "en", "hot")] * 150  # one source with a third of the rows
    return rows + [(None, "en", "blank"), ("", "only", "one"), ("12 !", "none", "p"), ("rare", "none", "q"), ("tail " * 3000, "de", "a")]


def test_divergence_equals_plain_counts(spark, rows):
    table = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], DOCS).repartition(7)
    found = source_divergence.source_divergence(table, least=20, top=3).collect()
    assert sorted(map(tuple, found)) == divergence(rows, 20, 3)


def test_empty_table_gives_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE", 10)
    text = "Überlang and-some MORE words, ein " * 20 + "wordwithoutanyendwhatsoever"
    assert [t.decode() for part in terms(text.encode()) for t in part] == TERM.findall(lower(text))


def test_full_blocks_merge_to_the_counts_of_one(rows, monkeypatch):
    def merged(limit):
        monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", limit)
        texts = [tuple(x or "" for x in row) for row in rows]
        batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*texts)], ["text", "lang", "source"])
        runs = pa.Table.from_batches(source_divergence._index(iter([batch]))).sort_by([("lang", "ascending"), ("term", "ascending")])
        kept = pa.Table.from_batches(source_divergence._merge(20)(iter(runs.to_batches(max_chunksize=3))))
        return [(row["lang"], row["term"], row["documents"], sorted(zip(row["sources"], row["counts"]))) for row in kept.to_pylist()]

    assert merged(5) == merged(10**6) != []
    assert list(Block().run()) == []
