"""Document operators against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cellwright.llm import language, mixing, passages, simhash, toxicity
from cellwright.llm.components import _large_star, _small_star, connected_components
from cellwright.llm.tables import fresh_rows

#: Two further columns clash with names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, shard string, fp string"


def _docs(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], "x", None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, near copies, shared passages and odd texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=50))
    out = []
    for i in range(60):
        text = rng.choices(words, k=rng.choice([1, 2, 30, 200]))
        if i % 5 == 0:
            text[len(text) // 2 : len(text) // 2] = passage.split()
        out.append(" ".join(text))
    out += out[:6]
    for text in out[:12]:
        parts = text.split()
        parts[rng.randrange(len(parts))] = "changed"
        out.append("\n".join(parts))
    out += [None, "", " \t\n", "Éa b c", "same " * 100, passage]
    return list(enumerate(out))


def _hamming_groups(fps, most):
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= most and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def test_simhash_groups_equal_brute_force(spark, texts):
    def fingerprint(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        if not words:
            return 0
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    fps = {i: fingerprint(t) for i, t in texts}
    for most in (3, 8):
        found = {r["doc_id"]: r for r in simhash.near_duplicates(_docs(spark, texts), max_bits=most).collect()}
        assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{fp:016x}" for i, fp in fps.items()}
        assert {i: r["component_id"] for i, r in found.items()} == _hamming_groups(fps, most)


def test_near_fingerprints_are_found_in_crowded_groups(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    fps = (np.uint64(0x1234567890ABCDEF) ^ np.array([sum(1 << int(b) for b in rng.choice(64, 2, False)) for _ in range(300)], np.uint64))
    links = simhash._links_of_large_group(fps, np.ones(len(fps), bool), 3)
    assert len(links) < len(fps)
    group = list(range(len(fps)))
    for a, b in links:
        assert (int(fps[a]) ^ int(fps[b])).bit_count() <= 3
        group = [group[a] if g == group[b] else g for g in group]
    expected = _hamming_groups({i: int(fp) for i, fp in enumerate(fps)}, 3)
    assert len(set(group)) == len(set(expected.values()))


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 30])
def test_passages_equal_brute_force(spark, texts, shard_bytes):
    words = {i: (t or "").encode().split() for i, t in texts}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(_docs(spark, texts), shard_bytes=shard_bytes).collect()}
    assert len(found) == len(texts)
    for i, own in words.items():
        gone = {j for s in range(len(own) - 34) if seen[tuple(own[s : s + 35])] > 1 for j in range(s, s + 35)}
        assert found[i]["n_words"] == len(own) and found[i]["n_removed"] == len(gone)
        assert found[i]["kept"] == b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
        assert {j for span in found[i]["removed"] for j in range(span["first"], span["after"])} == gone


def test_mixture_meets_targets_and_reruns_agree(spark, texts):
    docs = _docs(spark, texts)
    found = mixing.mix(docs, shard_words=1000).collect()
    sizes = {i: len((t or "").encode().split()) for i, t in texts}
    assert {r["doc_id"]: r["size"] for r in found} == sizes
    by_target = Counter()
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["taken"] == sum(p["after"] - p["first"] for p in r["pieces"])
        by_target[r["target"]] += r["taken"]
    assert sum(by_target) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(taken == pytest.approx(target, rel=0.02) for target, taken in by_target.items())
    shards = Counter()
    for r in found:
        for p in r["pieces"]:
            shards[p["shard"]] += p["after"] - p["first"]
    assert len(shards) > 5 and max(shards.values()) < 1.5 * min(shards.values())
    again = mixing.mix(docs.repartition(3), shard_words=1000).collect()
    assert {r["doc_id"]: r["pieces"] for r in again} == {r["doc_id"]: r["pieces"] for r in found}
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(r["text"].encode().split()) for r in mixed) == sum(r["taken"] for r in found)


def test_targets_share_what_exceeds_the_limit():
    assert mixing.targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.targets([0, 10], [3, 1], 1.5, 2) == [0.0, 15.0]


def test_language_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)
    # Invented languages and an invented insult, made up for this test.
    syllables = {"en": ["the", "ing", "er"], "de": ["ich", "sch", "ung"]}
    rows = []
    for i in range(400):
        lang = ("en", "de")[i % 2]
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(40)]
        if i % 4 == 0:
            for at in (3, 20):
                words[at] = "blorgwit"
        rows.append((i, " ".join(words), lang, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 34 !?")], "doc_id long, text string")
    train, test = docs.where("doc_id % 3 <> 0"), docs.where("doc_id % 3 = 0").select("doc_id", "text").union(odd)
    found = {r["doc_id"]: r for r in language.predict(test, language.train(train)).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang, _ in rows if i in found)
    assert {found[i]["lang_pred"] for i in (1000, 1001, 1002)} == {"und"}
    scored = {r["doc_id"]: r for r in toxicity.score(test, toxicity.train(train)).collect()}
    for i, text, _, toxic in rows:
        if i in scored:
            assert (scored[i]["score"] >= 0.7) == bool(toxic)
            assert [text[s["first"] : s["after"]] for s in scored[i]["spans"]] == ["blorgwit"] * 2 * toxic
    assert all(scored[i]["score"] < 0.5 and not scored[i]["spans"] for i in (1000, 1001, 1002))


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate("½ ² ① Ⅷ é ж 猫".split())], "doc_id long, text string")
    train = docs.selectExpr("text", "'xx' AS lang")
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, language.train(train)).collect()}
    assert found == {i: "und" if i < 4 else "xx" for i in range(7)}


def test_a_rare_language_is_learned_beside_a_text_with_many_copies(spark):
    # Invented words, made up for this test.
    hot = spark.range(20_000).select(F.lit("sulo melo sulo nimo").alias("text"), F.lit("aa").alias("lang"))
    common = spark.range(5_000).select(F.format_string("sulo melo %d nimo selo", "id").alias("text"), F.lit("aa").alias("lang"))
    rare = spark.createDataFrame([(f"krzt vrchk {i} pschk", "bb") for i in range(5)], "text string, lang string")
    model = language.train(hot.union(common).union(rare), sample=200)
    test = spark.createDataFrame([(1, "vrchk krzt"), (2, "melo sulo")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict(test, model).collect()} == {1: "bb", 2: "aa"}
    assert language.quotas({"a": 10_000, "b": 5, "c": 60}, 200) == {"b": 5, "c": 60, "a": 135}
    batches = [pa.RecordBatch.from_pydict({"text": ["x", "x", "y"], "lang": ["aa", "bb", "aa"]})] * 2
    assert [b.num_rows for b in fresh_rows(iter(batches), 0, 1)] == [3, 0]


def test_offsets_of_toxic_words_count_characters(spark):
    # An invented insult, made up for this test.
    rows = [(f"é猫 {i} sulo {'blorgwit ' * (i % 2)}𝄞 melo nimo", i % 2) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    text = "猫𝄞é sulo blorgwit é " * 20_000
    (found,) = toxicity.score(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).collect()
    assert {text[s["first"] : s["after"]] for s in found["spans"]} == {"blorgwit"} and len(found["spans"]) == 20_000


def test_marginals_equal_enumeration():
    import itertools

    import numpy as np

    rng = np.random.default_rng(0)
    scores, starts = rng.normal(size=9), np.array([0, 4])
    first, change = np.tile([0.7, 0.3], (2, 1)), np.array([[0.9, 0.1], [0.4, 0.6]])
    total, toxic = 0.0, np.zeros(9)
    for states in itertools.product((0, 1), repeat=9):
        weight = 1.0
        for t, state in enumerate(states):
            weight *= (first if t in starts else change)[states[t - 1] if t else 0, state] * np.exp(scores[t] * state)
        total, toxic = total + weight, toxic + weight * np.array(states)
    assert np.allclose(toxicity.marginals(scores, starts, first, change)[0], toxic / total)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (3, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_links_of_a_hub_are_followed_by_several_tasks(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in small}
    nodes = spark.range(1, 180_000, 1, 8)
    least, most = nodes.selectExpr("id AS a", "0L AS b"), nodes.selectExpr("1000000L AS a", "id AS b")
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        for found in (_small_star(most), _large_star(least)):
            tasks = found.select("a", "b", F.spark_partition_id().alias("task")).where("a <> b").groupBy("task").count().collect()
            assert sum(row["count"] for row in tasks) >= 179_998
            assert max(row["count"] for row in tasks) < 100_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_empty_tables(spark):
    docs = _docs(spark, [(0, "x")]).where("doc_id < 0")
    assert simhash.near_duplicates(docs).count() == 0
    assert passages.remove_repeated_passages(docs).count() == 0
    assert mixing.mix(docs).count() == 0 and mixing.mixed_documents(docs).count() == 0
    assert language.predict(docs, language.train(docs)).count() == 0
    model = toxicity.train(docs.selectExpr("text", "1 AS toxic"))
    assert toxicity.score(docs, model).count() == 0
