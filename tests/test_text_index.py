"""Words and phrases found in a stored index, against whole texts cut at random."""

from __future__ import annotations

import random
import re

from cellwright.jobs import text
from cellwright.operators.text_index import phrase_places, read_places

BLOCK = "path string, block_no long, data string, landed_at timestamp_ntz"
LINE_END, TOKEN = re.compile("\r\n|\r|\n"), re.compile("[^ \t\n\r\f]+")


def test_words_and_phrases_across_block_cuts(spark, scratch):
    # Made-up texts of few words, so that phrases recur.
    rng = random.Random(6)
    pool = ["ab", "Zé", "日本", "\x0b", "﻿", " ", " ", "\t", "\n", "\r", "\r\n"]
    texts, rows = {f"/data/wc/f{i}": "".join(rng.choices(pool, k=rng.randrange(90))) for i in range(20)}, []
    for path, whole in texts.items():
        cuts = sorted(rng.choices(range(len(whole) + 1), k=rng.randrange(30)))
        rows += [(path, 3 * i, whole[a:b], None) for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(whole)]))]
    rng.shuffle(rows)
    spark.createDataFrame(rows, BLOCK).write.parquet(f"{scratch}/file_blocks.parquet")
    text.text_index_job(spark, scratch, f"{scratch}/index")
    index = read_places(spark, f"{scratch}/index")
    words = {path: [(m.group(), len(LINE_END.findall(whole[: m.start()])) + 1) for m in TOKEN.finditer(whole)] for path, whole in texts.items()}
    expected = [(word, path, i, line) for path, found in words.items() for i, (word, line) in enumerate(found, 1)]
    assert sorted(map(tuple, index.collect())) == sorted(expected)
    for phrase in (["ab"], ["ab", "日本"], ["ab", "Zé", "ab"], ["ab", "ab"]):
        starts = [
            (path, i + 1, found[i][1]) for path, found in words.items() for i in range(len(found) - len(phrase) + 1)
            if [word for word, _ in found[i : i + len(phrase)]] == phrase
        ]
        assert sorted(map(tuple, phrase_places(index, phrase).collect())) == sorted(starts)


def test_a_word_is_searched_by_the_first_and_last_words_of_files(spark, scratch):
    spark.createDataFrame([("/data/wc/a", 0, "b a\nc", None)], BLOCK).write.parquet(f"{scratch}/file_blocks.parquet")
    found = text.text_index_job(spark, scratch).where("word = 'a'")
    assert "EqualTo(word,a)" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in found.collect()] == [("a", "/data/wc/a", 2, 1)]
