"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks come from rounds of Lloyd's algorithm on integers, so every sum is
exact and every run gives the same codes. The parts of all vectors are its
members, and each is stored with the owner of its entry: a slice of the key
``(position, entry, salt)``, so an entry that attracts a large share of all
parts has many slices. A round reads the members where they are. An owner adds
up those that stay, and only parts whose nearest entry changed are shuffled,
to their new owner. Stored members are never rewritten: whether one has left
since it came follows from the codebooks of the rounds in between.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwright.llm.tables import mixed, stored
from cellwright.llm.vectors import matrix, usable

#: Members that one slice of an owner holds on average.
SLICE_MEMBERS = 100_000
#: Largest scaled component; what lies beyond counts as this.
LARGEST = 1 << 31
OWNER = ["length", "position", "entry", "salt"]
MEMBERS = "length int, position int, entry int, salt int, members long, part array<long>, resident boolean"

#: For every vector length, the codebook of each position: ``[entry, component]``.
Codebooks = dict[int, list[np.ndarray]]


def bounds(length: int, parts: int) -> list[slice]:
    """The consecutive parts of a vector; they are equal if ``parts`` divides its length."""
    ends = [length * i // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _integers(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(scale * vectors), -LARGEST, LARGEST).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest entry (ties to the lower one) and the squared distance to it."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) >= 1 << 24:
        parts = parts.astype(object)  # squares that 64 bits can't hold
    index, least = np.zeros(len(parts), np.int64), ((parts - entries[0]) ** 2).sum(axis=1)
    for i, entry in enumerate(entries[1:], 1):
        distance = ((parts - entry) ** 2).sum(axis=1)
        closer = distance < least
        index[closer], least[closer] = i, distance[closer]
    return index, least


def _by_length(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each vector length: the length, the row numbers and the scaled vectors."""
    column = batch.column("vector")
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, _integers(matrix(column.take(pa.array(rows))), scale)


def _members(length, position: int, entry, salt, members, parts: np.ndarray, resident: bool) -> pa.RecordBatch:
    n, width = parts.shape
    offsets = np.arange(0, (n + 1) * width, width) if width else np.zeros(n + 1, int)
    whole = [np.broadcast_to(np.asarray(x, np.int32), n) for x in (length, position, entry, salt)]
    return pa.RecordBatch.from_arrays(
        [
            *[pa.array(x) for x in whole],
            pa.array(np.broadcast_to(np.asarray(members, np.int64), n)),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(parts.astype(np.int64).reshape(-1))),
            pa.array(np.full(n, resident)),
        ],
        [*OWNER, "members", "part", "resident"],
    )


def _settle(first: Codebooks, scale: float, salts: int) -> Callable:
    """Every part of every vector, for the owner of its nearest entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salt = mixed(batch.column("vec_id").fill_null(0).to_numpy().view(np.uint64)) % np.uint64(salts)
            for length, rows, vectors in _by_length(batch, scale):
                for position, part in enumerate(bounds(length, len(first[length]))):
                    entry, _ = nearest(vectors[:, part], first[length][position])
                    yield _members(length, position, entry, salt[rows], 1, vectors[:, part], True)

    return run


def _migrate(history: list[Codebooks], salts: int) -> Callable:
    """Members that leave for another entry, and for each owner the sums of those that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stay = defaultdict(lambda: [0, 0])
        for batch in batches:
            length, position, came = (batch.column(name).to_numpy() for name in ("length", "position", "came"))
            keys, which = np.unique(np.stack([length, position, came]), axis=1, return_inverse=True)
            for number, (size, place, since) in enumerate(keys.T.tolist()):
                own = batch.take(pa.array(np.flatnonzero(which.reshape(-1) == number)))
                entry, salt, parts = own.column("entry").to_numpy(), own.column("salt").to_numpy(), matrix(own.column("part"))
                parts = parts.astype(np.int64).reshape(len(entry), -1)
                for books in history[since + 1 : -1]:
                    here = nearest(parts, books[size][place])[0] == entry
                    entry, salt, parts = entry[here], salt[here], parts[here]
                now, _ = nearest(parts, history[-1][size][place])
                moves = now != entry
                if moves.any():
                    yield _members(size, place, now[moves], salt[moves], 1, parts[moves], True)
                for kept in np.unique(entry[~moves]).tolist():
                    here = parts[~moves & (entry == kept)]
                    total = stay[size, place, kept]
                    total[0] += len(here)
                    total[1] = total[1] + here.sum(axis=0)
        salt = TaskContext.get().partitionId() % salts
        for (size, place, kept), (count, total) in stay.items():
            yield _members(size, place, kept, salt, count, total.reshape(1, -1), False)

    return run


def _updated(books: Codebooks, arrived: DataFrame) -> Codebooks:
    """Replace every entry by the floored mean of its members; entries without members stay."""
    sums = (
        arrived.select("length", "position", "entry", "members", F.posexplode("part").alias("at", "x"))
        .groupBy("length", "position", "entry", "at")
        .agg(F.sum("members").alias("members"), F.sum("x").alias("total"))
    )
    new = {length: [book.copy() for book in own] for length, own in books.items()}
    for row in sums.collect():  # one row for each component of the codebooks
        new[row["length"]][row["position"]][row["entry"], row["at"]] = row["total"] // row["members"]
    return new


def _seeds(rows: DataFrame, parts: int, entries: int, scale: float) -> Codebooks:
    """The vectors of the smallest ids of each length, cut into parts."""
    ids = rows.select(F.size("vector").alias("length"), "vec_id").distinct()
    rank = F.row_number().over(Window.partitionBy("length").orderBy(F.col("vec_id").asc_nulls_last()))
    chosen = ids.withColumn("rank", rank).where(F.col("rank") <= entries)
    same = (F.size(rows["vector"]) == chosen["length"]) & rows["vec_id"].eqNullSafe(chosen["vec_id"])
    found = rows.join(F.broadcast(chosen), same).groupBy("length", "rank").agg(F.min("vector").alias("vector"))
    books = defaultdict(list)
    for row in found.orderBy("length", "rank").collect():
        books[row["length"]].append(row["vector"])
    return {
        length: [_integers(np.array(own), scale)[:, part] for part in bounds(length, parts)] for length, own in books.items()
    }


def train(rows: DataFrame, parts: int, entries: int, rounds: int, scale: float) -> Codebooks:
    """Codebooks for the vectors of ``vec_id, vector`` after ``rounds`` rounds."""
    history = [_seeds(rows, parts, entries, scale)]
    salts = 1 + rows.count() // (SLICE_MEMBERS * entries)
    moved, members = rows.select("vec_id", "vector").mapInArrow(_settle(history[0], scale, salts), MEMBERS), None
    for number in range(rounds):
        arrived = stored(moved.repartition(*OWNER).sortWithinPartitions(*OWNER), f"members-{number}")
        history.append(_updated(history[-1], arrived))
        came = arrived.where("resident").withColumn("came", F.lit(number))
        members = came if members is None else members.union(came)
        moved = members.mapInArrow(_migrate(history, salts), MEMBERS)
    return history[-1]


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of a length's codebooks: all components by position and entry, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.reshape(-1).tolist()).encode()).hexdigest()


def encode(rows: DataFrame, books: Codebooks, scale: float) -> DataFrame:
    """Add ``code, error, codebook`` to ``rows``, which have a column ``vector``, and drop the vector."""
    digests = {length: digest(own) for length, own in books.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.drop_columns(["vector"])
            for length, at, vectors in _by_length(batch, scale):
                found = [nearest(vectors[:, part], book) for part, book in zip(bounds(length, len(books[length])), books[length])]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                error = np.minimum(sum(distance for _, distance in found), (1 << 63) - 1)
                new = [pa.array([code.tobytes().hex() for code in codes]), pa.array(error.astype(np.int64)), pa.array([digests[length]] * len(at))]
                own = kept.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*own.columns, *new], [*own.schema.names, "code", "error", "codebook"])

    schema = rows.drop("vector").schema.add("code", "string").add("error", "long").add("codebook", "string")
    return rows.mapInArrow(run, schema)


def vector_codes(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: float = 4096,
    id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
) -> DataFrame:
    """Code every vector by the nearest codebook entries of its parts.

    Components become integers, ``floor(scale * x)``, at most 2**31 from zero.
    The codebook of each position starts as that part of the vectors with the
    ``entries`` (up to 256) smallest ids. In each round, parts join their nearest
    entry by squared distance (ties to the lower index) and entries become the
    floored mean of their parts; an entry without parts stays.

    Returns ``vec_id``, the columns of ``keep``, ``code`` (two hex digits a
    part), ``error`` (squared distances summed over the parts; at most the
    largest 64-bit integer) and ``codebook``, the digest of the codebooks used.
    Vectors that are null or empty or hold null or non-finite components are
    left out, so an empty table gives an empty one. Repeated rows are coded each,
    and count each; a repeated id starts one entry, from its least vector.
    Vectors of another length have codebooks of their own. Other columns are
    not read.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = usable(vectors, id_col, vector_col, *keep)
    return encode(rows, train(rows, parts, entries, rounds, scale), scale)
