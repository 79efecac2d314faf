"""SentencePiece encoding with the n best segmentations, and decoding.

The text's piece lattice has an arc for every piece that matches. A forward
Viterbi pass gives the best score of reaching each position. Those scores are
exact heuristics for an A-star search from the end back to the start, which
therefore finds segmentations in order of their score and opens no path
that can't lead to the next one.

No piece has a word-start mark after another character or mixes letters with
other characters, so the lattice narrows to one point wherever a text does.
Stretches between such points are searched once for each distinct one and the
n best of the whole text put together from theirs.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import struct
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import text_slices

MARK = "▁"
#: Stands for a mark that the text itself holds, which is encoded as bytes. No valid text has this code point.
OWN_MARK = "\ud800"
#: Letters, or other characters, after any marks. The superscript two counts as a sign, not a letter.
STRETCH = re.compile(rf"{MARK}*[^\W\d_²]+|{MARK}*(?:(?!{MARK})[\W\d_²])+|{MARK}+")
#: Scores are whole millionths, so that sums and ties are exact.
UNIT = 1_000_000
#: Stretches that a worker remembers, at most, and the longest of them; one takes about 240 bytes.
REMEMBERED, REMEMBERED_CHARS = 700_000, 64
#: A remembered segmentation: its score, what the second choice loses, and the ids.
HEAD = "<qq"
HEAD_SIZE = struct.calcsize(HEAD)
NO_CHOICE = (1 << 62) - 1


class Remembered:
    """Packed best segmentations of stretches.

    All are kept until half of the room is taken, and from then on those that
    come up again, so words that occur once leave room for others.
    """

    def __init__(self):
        self.found: dict[str, bytes] = {}
        self.met = bytearray(1 << 22)

    def offer(self, stretch: str, found: bytes) -> None:
        slot, taken = hash(stretch) & (len(self.met) - 1), len(self.found)
        if len(stretch) <= REMEMBERED_CHARS and (taken < REMEMBERED // 2 or self.met[slot] and taken < REMEMBERED):
            self.found[stretch] = found
        self.met[slot] = 1


#: By model and number of choices. They outlive a task, as Spark reuses its Python workers.
_known: dict[tuple[str, int], Remembered] = {}


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Pieces:
    """The pieces of a SentencePiece model with byte fallback, and searches over them.

    A unigram model's scores are log-probabilities and are used as they are. A
    BPE model only has the order of its merges; as frequent pairs merge first,
    a piece counts as likely as the inverse of its rank.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(score <= 0 and score == int(score) for score in scores.values()):
            scores = {i: -math.log(2 + min(-score, size)) for i, score in scores.items()}
        self.pieces = {model.id_to_piece(i): (round(scores[i] * UNIT), (i,)) for i in plain}
        if any(STRETCH.fullmatch(piece) is None for piece in self.pieces):
            raise ValueError("a piece goes on past a word start or mixes letters with other characters")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fallback = min(score for score, _ in self.pieces.values()) - 10 * UNIT
        self.starts = {piece[:end]: None for piece in self.pieces for end in range(1, len(piece))} | self.pieces
        self.texts = {i: piece.replace(MARK, " ").encode() for piece, (_, (i,)) in self.pieces.items()}
        self.texts |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.path = path

    def search(self, text: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` best segmentations of a stretch as ``(score, ids)``, best first."""
        size, match = len(text), self.starts.get
        best = [0] + [-(1 << 62)] * size
        into: list[list] = [[] for _ in range(size + 1)]
        for start in range(size):
            here, end = best[start], start + 1
            found = match(text[start:end], 0)
            if not found:
                raw = (MARK if text[start] == OWN_MARK else text[start]).encode()
                into[end].append((start, (self.fallback, tuple(self.bytes[b] for b in raw))))
                best[end] = max(best[end], here + self.fallback)
            while found != 0:  # None: the characters only start a piece
                if found:
                    into[end].append((start, found))
                    if here + found[0] > best[end]:
                        best[end] = here + found[0]
                end += 1
                found = match(text[start:end], 0) if end <= size else 0
        out, order, push, pop = [], 0, heapq.heappush, heapq.heappop
        todo = [(-best[size], 0, size, 0, ())]
        while todo:
            bound, _, at, behind, path = pop(todo)
            while at:  # follow the best arc, and keep the others for later
                arcs = into[at]
                if len(arcs) == 1:
                    ((at, piece),) = arcs
                    behind, path = behind + piece[0], (piece[1], path)
                    continue
                after, on = None, -bound - behind
                for start, piece in arcs:
                    if after is None and best[start] + piece[0] == on:
                        after = start, piece
                    elif n > 1:
                        order += 1
                        push(todo, (-(best[start] + piece[0] + behind), order, start, behind + piece[0], (piece[1], path)))
                at, piece = after
                behind, path = behind + piece[0], (piece[1], path)
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            out.append((-bound, tuple(ids)))
            if len(out) == n:
                break
        return out

    def stretches(self, text: str, n: int) -> tuple[list[str], list[bytes]]:
        """The stretches of a text with their packed segmentations."""
        marked = MARK + text.replace(MARK, OWN_MARK).replace(" ", MARK)
        parts = STRETCH.findall(marked)
        key = self.path, min(n, 2)
        known = _known.get(key) or _known.setdefault(key, Remembered())
        found = list(map(known.found.get, parts))
        if None in found:
            for i, part in enumerate(parts):
                if found[i] is None:
                    choices = self.search(part, min(n, 2))
                    loss = choices[0][0] - choices[1][0] if len(choices) > 1 else NO_CHOICE
                    found[i] = struct.pack(HEAD, choices[0][0], loss) + array("i", choices[0][1]).tobytes()
                    known.offer(part, found[i])
        return parts, found

    def encode(self, text: str, n: int = 1) -> list[tuple[int, array]]:
        """The ``n`` best segmentations of a text as ``(score, ids)``, best first; fewer if there are no more."""
        parts, found = self.stretches(text, n)
        best, losses = np.frombuffer(b"".join([own[:HEAD_SIZE] for own in found]), "<i8").reshape(-1, 2).T
        score = int(best.sum())
        first = array("i", b"".join([own[HEAD_SIZE:] for own in found]))
        out = [(score, first)]
        if n > 1:
            # Only the n - 1 stretches that lose least by their second choice can differ from the best.
            differ = [int(losses.argmin())] if n == 2 else sorted(np.argsort(losses, kind="stable")[: n - 1].tolist())
            options = {i: self.search(parts[i], n) for i in differ}
            choices: list[tuple[int, tuple[tuple[int, int], ...]]] = [(0, ())]
            for i in differ:
                top = int(best[i])
                choices = heapq.nsmallest(n, ((loss + top - s, (*picks, (i, k))) for loss, picks in choices for k, (s, _) in enumerate(options[i])))
            ends = np.cumsum([(len(own) - HEAD_SIZE) // first.itemsize for own in found])
            for loss, picks in choices[1:]:
                own = first[:]
                for i, k in reversed(picks):
                    own[ends[i - 1] if i else 0 : ends[i]] = array("i", options[i][k][1])
                out.append((score - loss, own))
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a segmentation; control and unknown ids have none."""
        return b"".join(map(self.texts.get, ids, [b""] * len(ids)))[1:].decode("utf-8", "replace")


class Decoder:
    """Texts of many segmentations at once."""

    def __init__(self, pieces: Pieces):
        size = max(pieces.texts) + 1
        self.lengths = np.array([len(pieces.texts.get(i, b"")) for i in range(size)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(pieces.texts.get(i, b"") for i in range(size)), np.uint8)

    def texts(self, column: pa.ListArray) -> list[str | None]:
        """The text of each list of ids; null for null."""
        out = []
        for start in range(0, len(column), 256):
            part = column.slice(start, 256)
            ids = part.flatten().to_numpy()
            own = self.lengths[ids]
            ends = np.cumsum(own)
            text = self.letters[np.repeat(self.starts[ids] - ends + own, own) + np.arange(own.sum())].tobytes()
            cuts = np.concatenate([[0], ends])[np.cumsum([0, *(n or 0 for n in pc.list_value_length(part).to_pylist())])].tolist()
            found = [text[a + 1 : b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            out += [None if null else value for null, value in zip(part.is_null().to_pylist(), found)]
        return out


def encode(
    docs: DataFrame, pieces: Pieces, n_best: int = 1, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """``doc_id, segmentations`` for every row: the ``n_best`` highest scores with their ids, best first.

    With ``decode``, the text that the best ids give back follows as ``decoded``. A
    null or empty text has one segmentation: the word-start mark alone.
    """
    decoder = Decoder(pieces) if decode else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            ends, scores, lengths, ids = [0], [], [0], array("i")
            for value in batch.column(1):
                for score, own in pieces.encode(value.as_py() or "", n_best):
                    scores.append(score / UNIT)
                    ids.extend(own)
                    lengths.append(len(ids))
                ends.append(len(scores))
            lists = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
            found = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), lists], ["score", "ids"])
            columns = [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)]
            if decoder:
                columns.append(pa.array(decoder.texts(lists.take(pa.array(ends[:-1], pa.int32()))), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "segmentations", "decoded"][: len(columns)])

    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, segmentations array<struct<score: double, ids: array<int>>>"
    return columns.mapInArrow(run, schema + (", decoded string" if decode else ""))


def decoded(ids: Column, pieces: Pieces) -> Column:
    """The text of a column of ids; null for null."""
    decoder = Decoder(pieces)

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(decoder.texts(column), pa.string())

    return run(ids)
