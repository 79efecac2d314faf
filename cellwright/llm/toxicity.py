"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so words are labelled first: a word counts as
toxic where its stem (its first bytes) is much more frequent in toxic than in
other documents and the document itself is toxic. The field tags every word as
clean or toxic from hashed features of the word, its stem and its neighbours.
Forward-backward marginals give each word a probability; a logistic function
of their sum, density and maximum, fitted to the document labels, is the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import as_bytes, fresh_rows, mixed, text_slices
from cellwright.llm.words import word_hashes, word_spans

COLUMNS = 1 << 18
#: Bytes of a word that make its stem.
STEM = 5
#: Labelled documents the field is fitted on, about, half of them toxic if there are enough.
SAMPLE_DOCS = 1600
#: Words tagged at a time; a longer run of documents is cut between documents.
STEP = 1 << 19


def _column(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def word_columns(text: bytes) -> np.ndarray:
    """Every word's hashed column times ``COLUMNS`` plus its stem's, with A-Z lower-cased."""
    lower = text.lower()
    return _column(word_hashes(lower, letters=True)) * COLUMNS + _column(word_hashes(lower, letters=True, stem=STEM))


def _features(columns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Columns of each word's features: itself, its stem, and its stem with those before and after."""
    whole, words = columns // COLUMNS, columns % COLUMNS
    before, after = np.roll(words, 1), np.roll(words, -1)
    before[starts] = COLUMNS
    after[starts - 1] = COLUMNS
    pair = lambda a, b, salt: _column(mixed(a.astype(np.uint64) * np.uint64(COLUMNS + 1) + b.astype(np.uint64) + np.uint64(salt)))
    return np.stack([_column(mixed(whole + (1 << 52))), words, pair(words, before, 1 << 50), pair(words, after, 1 << 51)])


def marginals(scores: np.ndarray, starts: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact forward-backward marginals of a two-state chain for many documents in a row.

    ``scores`` is each word's log-odds of being toxic and ``starts`` the first
    word of each document; ``first`` and ``change`` are the start and
    transition potentials. Returns the probability of the toxic state and, per
    word, the joint probabilities of the states before and at the word.

    The words are laid out in rows of equal length. Products of transition
    matrices carry the state from row to row, so the words of all rows are
    worked through side by side.
    """
    n = len(scores)
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    steps = np.tile(change, (rows * width, 1, 1))
    steps[starts] = first
    steps[n:] = np.eye(2)
    odds = np.exp(np.clip(scores, -30, 30))
    steps[:n, :, 1] *= odds[:, None]
    steps /= steps.sum(axis=(1, 2), keepdims=True)
    steps = steps.reshape(rows, width, 2, 2)
    whole = np.tile(np.eye(2), (rows, 1, 1))
    for t in range(width):
        whole = whole @ steps[:, t]
        whole /= whole.sum(axis=(1, 2), keepdims=True)
    ahead, behind = np.full((rows, 2), 0.5), np.full((rows, 2), 0.5)
    for r in range(1, rows):
        ahead[r] = ahead[r - 1] @ whole[r - 1]
        ahead[r] /= ahead[r].sum()
        back = rows - r - 1
        behind[back] = whole[back + 1] @ behind[back + 1]
        behind[back] /= behind[back].sum()
    forward, backward = np.empty((rows, width, 2)), np.empty((rows, width, 2))
    before = np.empty((rows, width, 2))
    for t in range(width):
        before[:, t] = ahead
        ahead = np.einsum("ri,rij->rj", ahead, steps[:, t])
        ahead /= ahead.sum(axis=1, keepdims=True)
        forward[:, t] = ahead
    for t in reversed(range(width)):
        backward[:, t] = behind
        behind = np.einsum("rij,rj->ri", steps[:, t], behind)
        behind /= behind.sum(axis=1, keepdims=True)
    joint = before[..., :, None] * steps * backward[..., None, :]
    joint = joint.reshape(-1, 2, 2)[:n]
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    single = (forward * backward).reshape(-1, 2)[:n]
    return single[:, 1] / single.sum(axis=1), joint


def _document_features(p: np.ndarray) -> np.ndarray:
    """One, the expected toxic words and their number in 100 words (logs of one more), and the likeliest word."""
    return np.array([1.0, np.log1p(p.sum()), np.log1p(100 * p.mean()) if len(p) else 0.0, p.max(initial=0.0)])


@dataclass
class Model:
    weights: np.ndarray
    first: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    change: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    #: Weights of the document's features.
    document: np.ndarray = field(default_factory=lambda: np.array([-2.0, 0.0, 0.0, 0.0]))

    def tag(self, docs: list[np.ndarray]) -> list[np.ndarray]:
        """Each word's probability of being toxic, per document."""
        out, group, held = [], [], 0
        for i, doc in enumerate(docs):
            group.append(doc)
            held += len(doc)
            if held >= STEP or i == len(docs) - 1:
                lengths = np.array([len(d) for d in group])
                ends = np.cumsum(lengths)
                words = np.concatenate(group)
                starts = (ends - lengths)[lengths > 0]
                p = marginals(self.weights[_features(words, starts)].sum(axis=0), starts, self.first, self.change)[0] if held else words
                out += np.split(np.asarray(p, float), ends[:-1])
                group, held = [], 0
        return out

    def score(self, p: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-_document_features(p) @ self.document)))


def fit(docs: list[np.ndarray], toxic: np.ndarray, seeds: np.ndarray, rounds: int = 30, rate: float = 0.5, penalty: float = 1e-3) -> Model:
    """Fit the field to words labelled by ``seeds`` and the document score to ``toxic``."""
    model = Model(np.zeros(COLUMNS, np.float32))
    full = [i for i, doc in enumerate(docs) if len(doc)]
    if not full:
        return model
    docs, toxic = [docs[i] for i in full], toxic[full]
    lengths = np.array([len(doc) for doc in docs])
    starts = np.cumsum(lengths) - lengths
    words = np.concatenate(docs)
    features = _features(words, starts)
    labels = seeds[words % COLUMNS] & np.repeat(toxic, lengths)
    # Start and transition potentials are the smoothed shares of the labels; word weights are learned by gradient.
    begins = np.zeros(len(words), bool)
    begins[starts] = True
    pairs = np.ones((2, 2))
    at = np.flatnonzero(~begins)
    np.add.at(pairs, (labels[at - 1].astype(int), labels[at].astype(int)), 1)
    model.change = pairs / pairs.sum(axis=1, keepdims=True)
    share = (labels[starts].sum() + 1) / (len(starts) + 2)
    model.first = np.tile([1 - share, share], (2, 1))
    squares = np.full(COLUMNS, 1e-6)
    for _ in range(rounds):
        gap = labels - marginals(model.weights[features].sum(axis=0), starts, model.first, model.change)[0]
        slope = np.bincount(features.ravel(), np.tile(gap, len(features)), minlength=COLUMNS) - penalty * model.weights
        squares += slope**2
        model.weights += (rate * 2 * slope / np.sqrt(squares)).astype(np.float32)
    p = model.tag(docs)
    found = np.array([_document_features(q) for q in p])
    at = np.array([-2.0, 0.0, 0.0, 0.0])
    for _ in range(25):  # Newton steps of a logistic regression with a small ridge
        guess = 1 / (1 + np.exp(-found @ at))
        curve = (found * (guess * (1 - guess))[:, None]).T @ found + 0.1 * np.eye(len(at))
        at = at + np.linalg.solve(curve, found.T @ (toxic - guess) - 0.1 * at)
    model.document = at
    return model


def _frequencies(rows: DataFrame) -> np.ndarray:
    """For clean and toxic documents: in how many each stem occurs, with their number last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, COLUMNS + 1), np.int64)
        for batch in text_slices(batches):
            for text, toxic in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                seen[int(toxic), np.unique(word_columns(text) % COLUMNS)] += 1
                seen[int(toxic), -1] += 1
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(seen.ravel()[cells])], ["cell", "n"])

    found = rows.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(2 * (COLUMNS + 1))
    out[found["cell"].to_numpy(np.int64)] = found["n"]
    return out.reshape(2, -1)


def seed_words(counts: np.ndarray) -> np.ndarray:
    """Stems that mark toxic documents.

    They are in at least 2% of these, four times as frequent there as in
    others, and by more than six standard errors more frequent than chance.
    """
    (clean, toxic), (n_clean, n_toxic) = counts[:, :-1], np.maximum(counts[:, -1], 1)
    share = (clean + toxic + 1) / (n_clean + n_toxic + 2)
    beyond = (toxic - n_toxic * share) / np.sqrt(n_toxic * share * (1 - share) + 1e-9)
    return (beyond > 6) & (toxic > 0.02 * n_toxic) & ((toxic + 0.5) / n_toxic > 4 * (clean + 0.5) / n_clean)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE_DOCS) -> Model:
    """Fit a model on the rows whose label is 0 or 1.

    Word frequencies are counted over all of them. The field is fitted on
    about ``sample`` texts, chosen by a hash, or fewer if many rows repeat a
    text, which counts once for each label. Only hashed words reach the driver.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = _frequencies(rows)
    seeds = seed_words(counts)
    shares = [min(1.0, sample / 2 / max(n, 1)) for n in counts[:, -1]]
    limit = F.when(F.col("toxic") == 1, F.lit(int(shares[1] * 1_000_000) + 1)).otherwise(F.lit(int(shares[0] * 1_000_000) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fresh_rows(text_slices(batches), 1, 2):
            words = [word_columns(text) for text in as_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.int64())), *batch.columns[1:]], ["words", "toxic", "key"])

    # The second condition needs only the text, so rows outside the sample are left out before labels are joined.
    key = F.xxhash64("text", F.lit("sample"))
    drawn = F.pmod(key, F.lit(1_000_000))
    chosen = rows.where((drawn < limit) & (drawn < int(max(shares) * 1_000_000) + 1))
    found = chosen.select("text", "toxic", key.alias("key")).mapInArrow(run, "words array<long>, toxic int, key long")
    found = found.dropDuplicates(["toxic", "key"]).toArrow()
    pairs = sorted(zip(found["toxic"].to_pylist(), found["words"].to_pylist()))
    return fit([np.array(words, np.int64) for _, words in pairs], np.array([toxic == 1 for toxic, _ in pairs], bool), seeds)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``doc_id, score, spans`` for every row, from its whole text.

    ``spans`` are the code-point offsets, first and after, of the words whose
    probability is at least ``least``. A null or empty text has no words and
    gets the score of a text without toxic words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = as_bytes(batch.column(1))
            scores, spans = [], []
            for text, p in zip(texts, model.tag([word_columns(text) for text in texts])):
                scores.append(model.score(p))
                found, hits = [], np.flatnonzero(p >= least)
                if len(hits):
                    firsts, lasts = word_spans(text, letters=True)
                    # Code points up to each byte: all bytes but those that continue a character.
                    points = np.cumsum(np.frombuffer(b"\x80" + text, np.uint8) & 0xC0 != 0x80)
                    found = [{"first": a, "after": b} for a, b in zip(points[firsts[hits]].tolist(), points[lasts[hits]].tolist())]
                spans.append(found)
            kind = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)], ["doc_id", "score", "spans"]
            )

    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"doc_id {id_type}, score double, spans array<struct<first: long, after: long>>")
