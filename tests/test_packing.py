"""Packed files lie where the index says, and archives are few and within their limit."""

from __future__ import annotations

import random

import pytest

from cellwright.jobs import text

BLOCK = "path string, block_no long, data string, landed_at timestamp_ntz"


@pytest.mark.parametrize("limit", [40, 1000, 10**6])
def test_files_are_found_again_in_their_archives(spark, scratch, limit):
    rng = random.Random(limit)
    texts = {f"/data/d{i % 3}/f{i}": "".join(rng.choices("aé日\n ", k=rng.choice([0, 1, 5, 30]))) for i in range(120)}
    texts |= {"/data/large": "x" * 5000, "/data/empty": ""}
    rows = [("/data/_hidden", 0, "no", None)]
    for path, whole in texts.items():
        cut = rng.randrange(len(whole) + 1)
        rows += [(path, 7, whole[cut:], None), (path, 2, whole[:cut], None)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, BLOCK).write.parquet(f"{scratch}/file_blocks.parquet")
    index = text.small_file_pack_job(spark, scratch, f"{scratch}/packed", limit).collect()
    assert sorted(r["path"] for r in index) == sorted(texts)
    archives = {}
    for row in index:
        if row["archive"] not in archives:
            try:
                with open(f"{scratch}/packed/archives/{row['archive']}", "rb") as file:
                    archives[row["archive"]] = file.read()
            except FileNotFoundError:
                pytest.fail(f"no archive {row['archive']}")
        assert archives[row["archive"]][row["offset"] : row["offset"] + row["size"]] == texts[row["path"]].encode()
    total = sum(len(whole.encode()) for whole in texts.values())
    assert sum(map(len, archives.values())) == total
    assert len(archives) <= 1 + 2 * total / limit
    for name, data in archives.items():
        assert len(data) <= limit or sum(r["archive"] == name for r in index) == 1
