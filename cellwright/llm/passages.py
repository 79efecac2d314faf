"""Removal of passages that repeat across or within documents.

A window of ``width`` consecutive words recurs if the same words also start
anywhere else. Every word inside a recurring window is removed.

Documents are dealt into shards of bounded size by their id.

1. Each shard hashes all its windows and sends every distinct hash once to the
   bucket that owns it. A passage with very many copies thus sends one hash
   per shard, and no bucket grows with the copies.
2. Each bucket confirms the hashes that more than one shard holds, and answers
   with one bit for every hash it was sent.
3. Each shard tiles its recurring passages into phrases of ``width`` words and
   compiles them into an Aho-Corasick automaton over word numbers. All
   documents of the shard are streamed through it, and each occurrence found
   marks its words. An automaton is never larger than its shard's text, and
   each document passes through exactly one.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import as_bytes
from cellwright.llm.words import window_hashes, word_hashes, word_spans

#: Text bytes of a shard. Buckets are as many as shards, so a bucket holds about as many hashes as a shard.
SHARD_BYTES = 4 << 20


def _windows(texts: list[bytes], width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Word hashes of each text, and the window hashes of all texts in a row."""
    words = [word_hashes(text) for text in texts]
    return words, np.concatenate([np.empty(0, np.uint64), *(window_hashes(w, width) for w in words)])


def _span(buckets: int) -> int:
    """How many hash values one bucket owns."""
    return -(-(1 << 64) // buckets)


def _send(width: int, buckets: int):
    """A shard's distinct window hashes, cut by bucket."""

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        hashes = np.unique(_windows(as_bytes(table["text"].combine_chunks()), width)[1])
        owner = (hashes // np.uint64(_span(buckets))).astype(np.int64) if buckets > 1 else np.zeros(len(hashes), np.int64)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        return pa.table(
            {
                "bucket": pa.array(owner[starts]),
                "shard": pa.array(np.full(len(starts), shard), pa.int64()),
                "hashes": pa.array([h.tobytes() for h in np.split(hashes, starts[1:])][: len(starts)], pa.binary()),
            }
        )

    return run


def _confirm(table: pa.Table) -> pa.Table:
    """For every hash sent to a bucket, whether another shard sent it too."""
    sent = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
    _, place, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split((count > 1)[place], np.cumsum([len(h) for h in sent])[:-1])
    return pa.table(
        {
            "shard": table["shard"],
            "bucket": table["bucket"],
            "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary()),
        }
    )


def _phrases(numbers: np.ndarray, recurs: np.ndarray, width: int) -> set[tuple[int, ...]]:
    """Phrases of ``width`` words that cover every maximal run of recurring windows."""
    edge = np.diff(np.concatenate([[0], recurs.astype(np.int8), [0]]))
    found = set()
    for first, after in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        for start in (*range(first, after - 1, width), after - 1):
            found.add(tuple(numbers[start : start + width].tolist()))
    return found


def _covered(numbers: list[np.ndarray], recurs: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Stream all documents through the automaton of the shard's phrases; mark the words found."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for doc, flags in zip(numbers, recurs):
        if flags.any():
            for phrase in _phrases(doc, flags, width):
                automaton.add_word(phrase, 1)
    marks = [np.zeros(len(doc), bool) for doc in numbers]
    if not len(automaton):
        return marks
    automaton.make_automaton()
    for doc, mark in zip(numbers, marks):
        if len(doc) >= width:
            ends = np.fromiter((end for end, _ in automaton.iter(tuple(doc.tolist()))), np.int64)
            depth = np.zeros(len(doc) + 1, np.int64)
            np.add.at(depth, ends - width + 1, 1)
            np.add.at(depth, ends + 1, -1)
            mark[:] = np.cumsum(depth[:-1]) > 0
    return marks


def _without(text: bytes, mark: np.ndarray, keep_space: bool) -> bytes:
    """The text without its marked words."""
    if keep_space and not mark.any():
        return text
    firsts, lasts = word_spans(text)
    if not keep_space:
        return b" ".join(text[a:b] for a, b in zip(firsts[~mark].tolist(), lasts[~mark].tolist()))
    lasts = np.append(firsts[1:], len(text))
    return b"".join(text[a:b] for a, b in zip(firsts[~mark].tolist(), lasts[~mark].tolist())).strip()


def _remove(width: int, buckets: int, keep_space: bool):
    """Cut the recurring passages out of a shard's documents."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts = as_bytes(docs["text"].combine_chunks()) if docs.num_rows else []
        words, windows = _windows(texts, width)
        hashes, place, count = np.unique(windows, return_inverse=True, return_counts=True)
        recurring = count > 1
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist()):
            first, last = bucket * _span(buckets), min((bucket + 1) * _span(buckets), 1 << 64) - 1
            start, end = np.searchsorted(hashes, np.uint64(first)), np.searchsorted(hashes, np.uint64(last), "right")
            recurring[start:end] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start).astype(bool)
        known, numbers = np.unique(np.concatenate([np.empty(0, np.uint64), *words]), return_inverse=True)
        lengths = [len(w) for w in words]
        per_doc = np.split(numbers, np.cumsum(lengths)[:-1]) if words else []
        recurs = np.split(recurring[place], np.cumsum([max(0, n - width + 1) for n in lengths])[:-1]) if words else []
        kept, removed, spans = [], [], []
        for text, mark in zip(texts, _covered(per_doc, recurs, width)):
            edge = np.diff(np.concatenate([[0], mark.astype(np.int8), [0]]))
            removed.append(int(mark.sum()))
            kept.append(_without(text, mark, keep_space))
            spans.append([{"first": int(a), "after": int(b)} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))])
        span = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": pa.array(lengths, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                "removed": pa.array(spans, span),
                **{name: docs[name] for name in docs.column_names[2:-1]},
            }
        )

    return run


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES,
    keep_space: bool = False, carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that recurs anywhere.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept`` (the words left, joined by one space) and ``removed`` (the spans
    taken out, as word numbers from 0). A null text has no words. Repeated rows
    remove each other's text, as any copies do. Texts shorter than a window
    stay whole. With ``keep_space``, ``kept`` keeps the white space between
    words as it is. Columns named in ``carry`` follow under the name
    ``carried_<name>``; others are not read.

    Windows are compared by 64-bit hashes, with a chance of about ``n**2 /
    2**65`` that any two of ``n`` different windows are taken for the same.
    """
    columns = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *(F.col(c).alias(f"carried_{c}") for c in carry)
    )
    size = columns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // shard_bytes
    dealt = columns.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    sent = dealt.groupBy("shard").applyInArrow(_send(width, shards), "bucket long, shard long, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(_confirm, "shard long, bucket long, shared binary")
    doc_type = columns.schema["doc_id"].dataType.simpleString()
    carried = "".join(f", `{field.name}` {field.dataType.simpleString()}" for field in columns.schema[2:])
    return (
        dealt.groupBy("shard")
        .cogroup(answers.groupBy("shard"))
        .applyInArrow(
            _remove(width, shards, keep_space),
            f"doc_id {doc_type}, n_words long, n_removed long, kept string, removed array<struct<first: long, after: long>>{carried}",
        )
    )
