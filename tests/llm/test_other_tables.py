"""Vector, page, token and piece operators against brute force and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwright.llm import html_text, top_scores, vector_graph
from cellwright.llm import pieces as pieces_module
from cellwright.llm.pieces import MARK, OWN_MARK, Pieces, decoded, encode, model_path
from cellwright.llm.token_counts import document_lengths

VECTORS = "vec_id long, embedding array<float>, label int, vector string"


@pytest.fixture(scope="module")
def vectors():
    """Random directions, a crowd of near copies, exact copies and unusable rows."""
    rng = np.random.default_rng(6)
    centre = rng.normal(size=16)
    rows = [*rng.normal(size=(300, 16)), *(centre + 0.05 * rng.normal(size=(200, 16)))]
    rows += [rows[3]] * 4
    out = [(i, [float(np.float32(x)) for x in row / 4], 0, "x") for i, row in enumerate(rows)]
    return out + [(9000, None, 0, None), (9001, [float("nan")] * 16, 0, None), (9002, [0.0] * 16, 0, None), (9003, [None] * 16, 0, None)]


def test_top_scores_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(top_scores, "CANDIDATES", 150)
    found = top_scores.top_k(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 50 == 0, k=5).collect()
    usable = {i: np.floor(256 * np.array(v)) for i, v, *_ in vectors if i < 9000 or i == 9002}
    expected = []
    for q in usable:
        if q % 50 == 0:
            best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_repeated_rows_take_one_rank(spark):
    table = [(i, [float(i), 1.0], 0, "x") for i in (1, 2, 3, 4, 5, 5, 5)] + [(5, [2.0, 2.0], 0, "x"), (4, [9.0, 1.0], 0, "x"), (4, [8.0, 1.0], 0, "x")]
    found = top_scores.top_k(spark.createDataFrame(table, VECTORS), F.col("vec_id") == 5, k=3, scale=1).collect()
    assert sorted(map(tuple, found)) == [(5, 1, 4, 46), (5, 2, 3, 16), (5, 3, 2, 11)]


def test_vector_links_equal_brute_force(spark, vectors):
    found = {r["vec_id"]: r for r in vector_graph.near_duplicate_vectors(spark.createDataFrame(vectors, VECTORS), least=0.95).collect()}
    ids = [i for i, *_ in vectors if i < 9000]
    rows = np.array([v for i, v, *_ in vectors if i < 9000])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    links = rows @ rows.T >= 0.95
    np.fill_diagonal(links, False)
    counts = np.array([found[i]["n_links"] for i in ids])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.9 * links.sum()
    assert {found[i]["component_id"] for i in range(300, 500)} == {300}
    assert [found[i]["component_id"] for i in (3, 500, 503)] == [3, 3, 3]
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (9000, 9001, 9002, 9003))
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def link_counts(spark, rows, least=0.95):
    """Links found for each row, and those that brute force finds."""
    table = [(i, [float(x) for x in row], 0, "x") for i, row in enumerate(rows)]
    found = {r["vec_id"]: r["n_links"] for r in vector_graph.near_duplicate_vectors(spark.createDataFrame(table, VECTORS), least).collect()}
    rows = np.float32(rows).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return np.array([found[i] for i in range(len(rows))]), (rows @ rows.T >= least).sum(axis=1) - 1


def test_links_of_a_crowd_that_draws_many_centres(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 50)
    rng = np.random.default_rng(9)
    crowd = rng.normal(size=32) + 0.1 * rng.normal(size=(1000, 32))
    found, expected = link_counts(spark, np.concatenate([crowd, rng.normal(size=(300, 32))]))
    assert expected[:1000].min() > 900
    assert (found <= expected).all() and found.sum() >= 0.99 * expected.sum()


def test_search_widens_until_enough_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 20)
    # Links of this even spread of directions cross the borders of many shards.
    found, expected = link_counts(spark, np.random.default_rng(4).normal(size=(1500, 6)), least=0.9)
    assert (found <= expected).all() and found.sum() >= 0.9 * expected.sum()


def test_vectors_meet_those_of_their_length(spark):
    table = [(i, [1.0, float(i // 2)], 0, "x") for i in range(4)] + [(4, [1.0, 1.0, 1.0], 0, "x"), (5, [2.0, 2.0, 2.0], 0, "x"), (6, [1.0] * 4, 0, "x")]
    rows = spark.createDataFrame(table, VECTORS)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_graph.near_duplicate_vectors(rows).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2), 4: (1, 4), 5: (1, 4), 6: (0, 6)}
    best = top_scores.top_k(rows, F.col("vec_id").isin(2, 4, 6), k=2, scale=1).collect()
    assert sorted(map(tuple, best)) == [(2, 1, 3, 2), (2, 2, 0, 1), (4, 1, 5, 6)]


def test_empty_vector_tables(spark, vectors):
    empty = spark.createDataFrame(vectors[:1], VECTORS).where("vec_id < 0")
    assert top_scores.top_k(empty, F.col("vec_id") % 2 == 0).count() == 0
    assert vector_graph.near_duplicate_vectors(empty).count() == 0


def test_pages(spark):
    menu = "Home News Sport Weather Travel Money Arts"
    page = (
        "<html><head><title>t</title></head><body><nav>menu</nav><p>{0}</p><article><h1>A &amp; B</h1>"
        "<p>one <b>two</b>\n three<br>four<p>{0}<div class='comments'>no</div></article><p>only {1}</p><footer>f</footer></body>"
    )
    rows = [(i, f"https://h.example/{i}", page.format(menu, f"page {i}"), "x") for i in range(3)]
    rows += [(7, None, None, "x"), (8, "https://other.example", "", "x"), (9, "https://other.example/a", f"<p>{menu}", "x")]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    expected = {i: f"A & B\none two three four\n{menu}\nonly page {i}" for i in range(3)}
    assert found == expected | {7: "", 8: "", 9: menu}


def test_anchors_inside_articles_stay():
    page = (
        "<div id='related-links'>no</div><article><h2 id='related-work'>Related work</h2><section class='social-history'>History</section>"
        "<div class='box related'>no</div></article>"
    )
    assert html_text.page_blocks(page) == [("Related work", True), ("History", True)]


def test_comments_and_adverts_inside_articles_go():
    parts = ['section id="comments"', 'div class="comments-section"', 'div class="ad-slot"', 'div class="related-posts"', 'div class="AdSlot wide"']
    page = "<article><p>Text</p>" + "".join(f"<{part}><p>no</p></{part.split()[0]}>" for part in parts) + "<h3 class='comments'>Heading</h3></article>"
    assert html_text.page_blocks(page) == [("Text", True), ("Heading", True)]


def test_a_page_under_two_addresses_keeps_its_text(spark):
    menu = "Home News Sport Weather Travel Money Arts"
    stories = [" ".join(f"{word}{i // 2}" for word in "this page alone tells its own long story".split()) for i in range(12)]
    pages = [f"<p>{menu}</p><p>{story}</p>" for story in stories]
    rows = spark.createDataFrame([(i, f"https://h.example/{i}", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    for size in (500, 2):
        found = {r["page_id"]: r["text"] for r in html_text.main_text(rows, group_pages=size).collect()}
        assert found == dict(enumerate(stories))
    assert html_text.main_text(rows.where("page_id < 0")).count() == 0


def test_text_shared_by_few_pages_of_a_large_host(spark):
    shared = "this notice stands on two pages of the host"
    quoted = "these words are the article of another page only"
    pages = [f"<p>only page {i} says this</p><article>article {i}</article>" for i in range(40)]
    for i in (3, 21, 34):
        pages[i] += f"<p>{shared}</p>"
    pages[5] += f"<p>{quoted}</p>"
    pages[30] = f"<article>{quoted}</article>"
    rows = spark.createDataFrame([(i, "https://h.example/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    one, many = ({r["page_id"]: r["text"] for r in html_text.main_text(rows, group_pages=n).collect()} for n in (500, 2))
    assert one == many == {i: f"only page {i} says this\narticle {i}" for i in range(40)} | {30: quoted}


def test_token_counts_of_blocks_cut_anywhere(spark):
    rng = np.random.default_rng(8)
    lengths = {"a": [5, 0, 900, 1, 0], "b": [3], "c": []}
    rows, expected = [(("d"), 1, None)], []
    for name, docs in lengths.items():
        ids = np.concatenate([np.empty(0, "<u2"), *(np.append(rng.integers(0, 99, n), 99) for n in docs), np.full(4 if name == "a" else 0, 1)]).astype("<u2")
        cuts = np.sort(rng.integers(0, len(ids) + 1, 12))
        rows += [(name, 3 * i, part.tobytes()) for i, part in enumerate(np.split(ids, cuts))]
        expected += [(name, i, n) for i, n in enumerate(docs + ([4] if name == "a" else []))]
    found = document_lengths(spark.createDataFrame(rows, "file string, block_no long, data binary"), 99)
    assert sorted((r["file"], r["doc_no"], r["n_tokens"]) for r in found.collect()) == sorted(expected)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_best_segmentations_and_round_trip(spark):
    pieces = Pieces(model_path())

    def every(text, start=0, score=0):
        if start == len(text):
            yield score
        for end in range(start + 1, len(text) + 1):
            if text[start:end] in pieces.pieces:
                yield from every(text, end, score + pieces.pieces[text[start:end]][0])
            elif end == start + 1:
                yield from every(text, end, score + pieces.fallback)

    texts = ["", "hello wor", "  a\n b", f"naïve {MARK}x", "的人 ☃ 12²", "\n\n", "ab, cd"]
    for text in texts:
        marked = MARK + text.replace(MARK, OWN_MARK).replace(" ", MARK)
        found = pieces.encode(text, 5)
        assert [score for score, _ in found] == sorted(every(marked), reverse=True)[:5]
        assert len({tuple(ids) for _, ids in found}) == len(found)
        assert all(pieces.decode(ids) == text for _, ids in found)
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    back = encode(docs, pieces).select("doc_id", decoded(F.col("segmentations")[0]["ids"], pieces).alias("text"))
    assert {r["doc_id"]: r["text"] for r in back.collect()} == dict(enumerate(texts)) | {99: ""}
    whole = encode(docs, pieces, n_best=2, decode=True).select("doc_id", "decoded")
    assert dict(map(tuple, whole.collect())) == dict(enumerate(texts)) | {99: ""}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_remembered_segmentations_are_few_and_right(monkeypatch):
    monkeypatch.setattr(pieces_module, "_known", {})
    monkeypatch.setattr(pieces_module, "REMEMBERED", 60)
    pieces = Pieces(model_path())
    for i in range(500):
        text = f"frequent word{chr(97 + i % 26)}{chr(97 + i % 7)} {'x' * i}"
        assert pieces.encode(text, 2)[0][0] == sum(pieces.search(s, 1)[0][0] for s in pieces.stretches(text, 1)[0])
    (known,) = [known for (_, n), known in pieces_module._known.items() if n == 2]
    assert f"{MARK}frequent" in known.found and len(known.found) == 60
