"""Published word counts against recounts of all files after every day."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from cellwright.streaming.snapshots import WordCountSnapshots

BLOCK = "path string, block_no long, data string, landed_at timestamp_ntz"


@pytest.mark.parametrize("days_a_batch", [1, 4])
def test_published_changes_equal_recounts(spark, scratch, days_a_batch):
    rng = random.Random(days_a_batch)
    first = dt.datetime(2026, 11, 1)
    # Blocks of growing files land in any order, so words are completed and taken apart later.
    rows = [
        (f"/data/wc/f{rng.randrange(4)}", i, "".join(rng.choices(["ab", "c", " ", "\n", "d"], k=rng.randrange(7))), first + dt.timedelta(days=rng.randrange(8), hours=i % 24))
        for i in range(90)
    ]
    expected, before, full = [], Counter(), {}
    for day in sorted({row[3].date() for row in rows}):
        texts = {}
        for path, _, data, at in sorted(rows, key=lambda row: row[1]):
            if at.date() <= day:
                texts[path] = texts.get(path, "") + data
        now = Counter(word for text in texts.values() for word in re.findall(r"[^ \t\n\r\f]+", text))
        expected += [(day, word, now[word]) for word in now | before if now[word] != before[word]]
        before = full[day] = now
    state = WordCountSnapshots(spark, f"{scratch}/state")
    for number in [*range(0, 8, days_a_batch), 8 - days_a_batch]:  # the last batch is replayed
        part = [row for row in rows if number <= (row[3] - first).days < number + days_a_batch]
        state.apply(spark.createDataFrame(part, BLOCK), number // days_a_batch)
    assert sorted(map(tuple, state.published().collect())) == sorted(expected)
    for day in list(full)[::3]:
        assert {r["word"]: r["cnt"] for r in state.counts(str(day)).collect()} == full[day]
    assert {r["word"]: r["cnt"] for r in state.counts().collect()} == before
