"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character bigrams and trigrams, hashed into a fixed number
of columns. The weights are learned by the follow-the-regularised-leader rule
with an elastic-net penalty, which leaves most columns at zero, and a
temperature fitted on rows set apart calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import fresh_rows, mixed, text_slices

COLUMNS = 1 << 15
#: Distinct labelled texts the weights are fitted on, at most, shared evenly by the languages.
SAMPLE_DOCS = 3000
#: Characters counted at a time; a longer text is counted in steps.
STEP = 1 << 19
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed bigram and trigram occurs in the lower-cased text."""
    counts = np.zeros(COLUMNS, np.int64)
    for start in range(0, len(text), STEP):
        # Two characters of the step before complete the grams that cross the cut.
        piece = text[max(0, start - 2) : start + STEP].lower()
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        pairs = codes[:-1] * np.uint64(0x1F123BB5) + codes[1:]
        triples = pairs[:-1] * np.uint64(0x2545F491) + codes[2:] + np.uint64(1 << 40)
        for grams in (pairs, triples):
            counts += np.bincount((grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64), minlength=COLUMNS)
    return counts


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns of a text and their TF-IDF weights, scaled to length 1."""
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        return at, values / max(np.linalg.norm(values), 1e-12)

    def logits(self, counts: np.ndarray) -> np.ndarray:
        at, values = self.features(counts)
        return values @ self.weights[at]

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = np.exp((logits - logits.max(axis=-1, keepdims=True)) / self.temperature)
        return scaled / scaled.sum(axis=-1, keepdims=True)


def fit(
    model: Model, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, rounds: int = 3,
) -> None:
    """Learn ``model.weights`` row by row, then the temperature from every fifth row, which is held back."""
    classes = len(model.languages)
    z, n = np.zeros((COLUMNS, classes)), np.zeros((COLUMNS, classes))

    def current(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((1 + np.sqrt(n[at])) / rate + l2))

    held = np.arange(len(rows)) % 5 == 4
    order = np.random.default_rng(11)
    for _ in range(rounds):
        for i in order.permutation(np.flatnonzero(~held)):
            at, values = rows[i]
            own = current(at)
            scores = values @ own
            gap = np.exp(scores - scores.max())
            gap /= gap.sum()
            gap[labels[i]] -= 1
            slope = values[:, None] * gap
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate
            z[at] += slope - step * own
            n[at] += slope**2
    model.weights = current(np.arange(COLUMNS)).astype(np.float32)
    if held.any():
        logits = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in np.flatnonzero(held)])

        def loss(temperature: float) -> float:
            model.temperature = temperature
            p = model.probabilities(logits)[np.arange(len(logits)), labels[held]]
            return -np.log(np.maximum(p, 1e-12)).sum()

        model.temperature = min(np.geomspace(0.25, 5, 40), key=loss)


def _statistics(text: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many each column occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COLUMNS + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                seen[:-1] += gram_counts(value.as_py() or "") > 0
                seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COLUMNS + 1)), pa.array(seen)], ["cell", "n"])

    out = np.zeros(COLUMNS + 1)
    for cell, n in text.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return int(out[-1]), out[:-1]


def quotas(sizes: dict[str, int], total: int) -> dict[str, int]:
    """Share ``total`` evenly, but give none more than its size nor less than one; what small ones leave goes to the others."""
    found, left = {}, total
    for i, name in enumerate(sorted(sizes, key=lambda name: (sizes[name], name))):
        found[name] = max(1, min(sizes[name], left // (len(sizes) - i)))
        left = max(0, left - found[name])
    return found


def _limit(wanted: int, texts: int) -> int:
    """A 64-bit hash that somewhat more than ``wanted`` of about ``texts`` distinct hashes don't exceed."""
    share = 1.1 * (wanted + 4 * wanted**0.5 + 10) / max(texts, 1)
    return (1 << 63) - 1 if share >= 1 else int(share * 2.0**64) - (1 << 63)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_DOCS) -> Model:
    """Fit a model on ``docs``.

    Document frequencies are counted over all rows. The weights are fitted on at
    most ``sample`` labelled texts, but one of each language at least, which a
    hash of the text chooses. A repeated text counts once for each of its
    languages. Languages with few texts give all of them, and the others fill
    the rest. Only counted features reach the driver.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    total, seen = _statistics(known.select("text"))
    labelled = known.where("lang is not null").withColumn("key", F.xxhash64("text", F.lit("sample")))
    texts = dict(map(tuple, labelled.groupBy("lang").agg(F.approx_count_distinct("key", 0.02)).collect()))
    names, quota = sorted(texts), quotas(texts, sample)
    model = Model(names, np.log((1 + total) / (1 + seen)) + 1, np.zeros((COLUMNS, max(1, len(names))), np.float32))
    if not names:
        return model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fresh_rows(text_slices(batches), 1, 2):
            found = [model.features(gram_counts(value.as_py() or "")) for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1),
                    batch.column(2),
                    pa.array([at.astype(np.int32) for at, _ in found], pa.list_(pa.int32())),
                    pa.array([values.astype(np.float32) for _, values in found], pa.list_(pa.float32())),
                ],
                ["lang", "key", "at", "weights"],
            )

    # Texts with the lowest hashes are drawn: somewhat more than the quota, so that the exact cut below can fill it.
    limits = [x for name in names for x in (F.lit(name), F.lit(_limit(quota[name], texts[name])))]
    chosen = labelled.where(F.col("key") <= F.create_map(*limits)[F.col("lang")]).select("text", "lang", "key")
    drawn = chosen.mapInArrow(run, "lang string, key long, at array<int>, weights array<float>").dropDuplicates(["lang", "key"])
    rows = drawn.toArrow()
    number, left, pairs = {name: i for i, name in enumerate(names)}, dict(quota), []
    for lang, _, at, values in sorted(zip(*(rows[c].to_pylist() for c in rows.column_names)), key=lambda row: row[:2]):
        if left[lang]:
            left[lang] -= 1
            pairs.append((number[lang], at, values))
    pairs = [pairs[i] for i in np.random.default_rng(5).permutation(len(pairs))]
    fit(model, [(np.array(at, np.int64), np.array(v)) for _, at, v in pairs], np.array([label for label, _, _ in pairs], np.int64))
    return model


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text.

    ``lang_pred`` is ``und``, with score 0, if the text is null or has no
    letter. The score is the calibrated probability of the language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, scores = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                if not any(map(str.isalpha, text)) or not model.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                p = model.probabilities(model.logits(gram_counts(text)))
                names.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number of each id: CRC-32 of its decimal text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))
