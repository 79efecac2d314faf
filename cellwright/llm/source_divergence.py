"""How far the word use of each source lies from that of the other sources of its language.

Terms are indexed in a single pass over the texts. A task builds postings in
memory until its block is full, and then spills them as a run sorted by term.
Runs are shuffled into hash shards, where Spark's external sorter merges them
through a heap, and equal terms, now neighbours, are added up as they stream
by. Distances between sources start from the value that terms absent from both
would give, and a pass over the frequencies adds corrections for the terms that
do occur.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwright.llm.tables import as_bytes, stored, text_slices
from cellwright.plans.joins import broadcast_if_small

#: Postings that a task holds before it spills them; about 130 bytes each.
BLOCK_POSTINGS = 600_000
#: Bytes of a text that are cut into terms at a time.
SLICE = 1 << 20
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000
#: Added to every count.
SMOOTHING = 5
POSTINGS = "lang string, term string, documents long, sources array<string>, counts array<long>"

# Letters are A-Z in either case and everything outside ASCII; the rest parts terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, about a megabyte at a time."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class Block:
    """Postings of the texts read since the last spill."""

    def __init__(self):
        self.documents, self.counts, self.size = defaultdict(Counter), defaultdict(Counter), 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        documents, counts = self.documents[lang], self.counts[lang, source]
        before, seen = len(documents) + len(counts), set()
        for found in terms(text):
            counts.update(found)
            seen.update(found)
        documents.update(seen)
        self.size += len(documents) + len(counts) - before

    def run(self, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
        """One row for each language and term, in their order, with its counts by source."""
        for lang in sorted(self.documents):
            found = sorted(self.documents[lang])
            place = {term: i for i, term in enumerate(found)}
            sources = sorted(source for own, source in self.counts if own == lang)
            at = [np.fromiter(map(place.__getitem__, self.counts[lang, s]), np.int64) for s in sources]
            by = np.repeat(np.arange(len(sources)), [len(x) for x in at])
            n = np.concatenate([np.fromiter(self.counts[lang, s].values(), np.int64) for s in sources])
            at = np.concatenate(at)
            order = np.lexsort((by, at))
            offsets = np.searchsorted(at[order], np.arange(len(found) + 1))
            names = pa.array(sources, pa.string()).take(pa.array(by[order]))
            n = pa.array(n[order])
            for start in range(0, len(found), rows):
                end = min(start + rows, len(found))
                lists = pa.array(offsets[start : end + 1] - offsets[start], pa.int32())
                own = slice(offsets[start], offsets[end])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * (end - start)),
                        pa.array(found[start:end], pa.binary()).cast(pa.string()),
                        pa.array([self.documents[lang][term] for term in found[start:end]]),
                        pa.ListArray.from_arrays(lists, names[own]),
                        pa.ListArray.from_arrays(lists, n[own]),
                    ],
                    ["lang", "term", "documents", "sources", "counts"],
                )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = Block()
    for batch in text_slices(batches):
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, as_bytes(batch.column("text"))):
            block.add(lang, source, text)
            if block.size >= BLOCK_POSTINGS:
                yield from block.run()
                block = Block()
    yield from block.run()


def _merge(least: int):
    """Add up neighbouring rows of one term; keep the terms of at least ``least`` documents."""

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*[(lang, term, n, list(by), list(by.values())) for lang, term, n, by in found if n >= least])
        types = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)] or [pa.array([], kind) for kind in types]
        return pa.RecordBatch.from_arrays(arrays, ["lang", "term", "documents", "sources", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            langs, words = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("lang", "term"))
            documents = batch.column("documents").to_numpy()
            starts = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (langs[1:] != langs[:-1])))
            totals, ends, done = np.add.reduceat(documents, starts), np.append(starts[1:], len(words)), []
            # The first and the last term may go on in the batches beside this one.
            for i in np.flatnonzero((totals >= least) | (starts == 0) | (ends == len(words))).tolist():
                a, b = starts[i], ends[i]
                new = (langs[a], words[a])
                if held is None or held[:2] != new:
                    done += [held] if held else []
                    held = (*new, 0, Counter())
                sources, counts = (batch.column(name).slice(a, b - a).flatten().to_pylist() for name in ("sources", "counts"))
                for source, n in zip(sources, counts):
                    held[3][source] += n
                held = (*new, held[2] + int(totals[i]), held[3])
            yield rows(done)
        if held:
            yield rows([held])

    return run


def frequencies(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term, documents, sources, counts`` of all terms in at least ``least`` documents of their language.

    ``docs`` has the columns ``text``, ``lang`` and ``source``; the last two hold no nulls.
    """
    runs = docs.select("text", "lang", "source").mapInArrow(_index, POSTINGS)
    return runs.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merge(least), POSTINGS)


def _share(count: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share of all occurrences of kept terms, exact at any size."""
    above = (count + SMOOTHING).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    below = (total + SMOOTHING * kept).cast("decimal(28,0)")
    return F.when(kept > 0, F.call_function("div", above, below) + 1)


def _corrections(sizes: dict[str, dict[str, int]]):
    """For two sources of a language, what occurring terms change in the distance that absent terms would give.

    ``sizes`` holds what each source's counts are divided by, for every language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: {source: i for i, source in enumerate(own)} for lang, own in sizes.items()}
        absent = {lang: np.array([UNIT * SMOOTHING // size + 1 for size in own.values()]) for lang, own in sizes.items() if all(own.values())}
        totals: dict[str, np.ndarray] = {}

        def add(lang: str, found: list[tuple[list[str], list[int]]]) -> None:
            none, at, size = absent[lang], place[lang], sizes[lang]
            total = totals.setdefault(lang, np.zeros((len(none), len(none)), np.int64))
            share, occurs = np.tile(none, (len(found), 1)), np.zeros((len(found), len(none)), bool)
            for i, (sources, counts) in enumerate(found):
                own = [at[source] for source in sources]
                share[i, own] = [UNIT * (n + SMOOTHING) // size[source] + 1 for source, n in zip(sources, counts)]
                occurs[i, own] = True
            for s in np.flatnonzero(occurs.any(axis=0)):
                here = occurs[:, s]
                change = np.abs(share[here, s, None] - share[here]) - np.abs(none[s] - none)
                total[s] += change.sum(axis=0)
                # Sources without the term don't come by it themselves.
                total[:, s] += (change * ~occurs[here]).sum(axis=0)

        for batch in batches:
            by_lang = defaultdict(list)
            for lang, sources, counts in zip(*(column.to_pylist() for column in batch.columns)):
                by_lang[lang].append((sources, counts))
            for lang, found in by_lang.items():
                for start in range(0, len(found), 1000):
                    add(lang, found[start : start + 1000])
        for lang, total in totals.items():
            a, b = np.nonzero(total)
            names = pa.array(list(sizes[lang]), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(total[a, b])],
                ["lang", "source", "item", "change"],
            )

    return run


def source_divergence(
    docs: DataFrame, least: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Compare the term frequencies of each source with the other sources of its language and with the whole language.

    Terms are runs of ASCII letters, in lower case, and of characters outside
    ASCII. A language keeps the terms found in at least ``least`` of its
    documents; each has a share of all their occurrences, smoothed and in whole
    billionths. Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: each other source of the language, with the differences of
      the shares summed over all kept terms;
    * part ``term``: the ``top`` terms whose share in the source exceeds that in
      the language the most.

    Ranks go from the largest value down, ties by item in binary order. Null
    texts, languages and sources count as empty. A source without terms has
    pairs but no terms, a language without kept terms has distances of 0, and
    an empty table gives no rows. Repeated rows count each. Other columns are
    not read.
    """
    lang, source = (F.coalesce(F.col(name), F.lit("")).alias(to) for name, to in ((lang_col, "lang"), (source_col, "source")))
    docs = docs.select(F.col(text_col).alias("text"), lang, source)
    found = stored(frequencies(docs, least), "term-frequencies")
    counts = found.select("lang", "term", F.inline(F.arrays_zip("sources", "counts"))).toDF("lang", "term", "source", "n")

    kept = found.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .fillna(0, ["total", "kept"])
    )
    groups = stored(groups, "source-totals")
    sizes = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():  # one row a source; the result has one for every two
        sizes[row["lang"]][row["source"]] = row["total"] + SMOOTHING * row["kept"]

    none = _share(F.lit(0), F.col("total"), F.col("kept"))
    own = groups.select("lang", "source", "kept", none.alias("absent"))
    other = groups.select("lang", F.col("source").alias("item"), none.alias("other_absent"))
    changes = found.select("lang", "sources", "counts").mapInArrow(_corrections(sizes), "lang string, source string, item string, change long")
    changes = changes.groupBy("lang", "source", "item").agg(F.sum("change").alias("change"))
    start = F.col("kept") * F.abs(F.col("absent") - F.col("other_absent"))
    pairs = own.join(other, "lang").where("source <> item").join(changes, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce(start, F.lit(0)) + F.coalesce("change", F.lit(0))).alias("value")
    )

    whole = broadcast_if_small(groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.max("kept").alias("kept")))
    usual = found.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("lang_n"), "sources", "counts")
    usual = usual.join(whole, "lang").select(
        "lang", "term", "kept", _share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q"), F.inline(F.arrays_zip("sources", "counts"))
    ).withColumnsRenamed({"sources": "source", "counts": "n"})
    shares = usual.join(broadcast_if_small(groups.select("lang", "source", "total")), ["lang", "source"])
    excess = _share(F.col("n"), F.col("total"), F.col("kept")) - F.col("q")
    typical = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= top))
