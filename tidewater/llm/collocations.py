"""Mine collocations: phrases whose words stand together more often than by chance.

Every run of one to four words gets a Rabin-Karp fingerprint from prefix polynomials over
the words of a text, so that counting moves a number a run and no text:

1. Fingerprints of words and word pairs are counted over the whole corpus.
2. Runs of three and four words are counted where all their pairs are frequent; others
   cannot be frequent themselves.
3. Only runs with a frequent fingerprint are written out as text, one occurrence for all
   that prove equal word by word. They are counted again by their text, so fingerprints
   that collide change no count.

Which fingerprints are frequent travels as a table of ``FILTER_BITS`` bits, whatever the
size of the corpus. A wrong bit lets an infrequent run pass to the exact count, which
drops it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import freed_shuffles, slices, stored, utf8
from tidewater.llm.words import SpanHasher, inverse, lowered, mix, powers, word_spans

LONGEST = 4
FILTER_BITS = 27
#: Counted bits of a fingerprint. Runs that share them are told apart by their text, and
#: shorter numbers make a smaller shuffle.
PRINT_BITS = 40
BATCH_BYTES = 1 << 20
COUNTED_AT_ONCE = 2_000_000
_BASE = np.uint64(0xD1342543DE82EF95)
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
PHRASES = "lang string, phrase string, n_words int, n long, example_id long"


class Runs:
    """Words of many texts and the fingerprints of their runs; runs end at punctuation."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        self.data = lowered(data)
        self.starts, self.ends, first = word_spans(self.data, offsets, _GAP)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        breaks = np.append(0, np.cumsum(_BREAK[self.data]))
        self.piece = breaks[self.starts] + self.text
        self.tokens = SpanHasher(self.data)(self.starts, self.ends)
        self.sums = np.append(np.uint64(0), np.cumsum(self.tokens * powers(len(self.tokens), _BASE)))
        self.back = powers(len(self.tokens) + 1, inverse(_BASE))
        self.seed = seeds[self.text]

    def at(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words."""
        return np.flatnonzero(self.piece[n - 1 :] == self.piece[: len(self.piece) - n + 1])

    def fingerprints(self, first: np.ndarray, n: int) -> np.ndarray:
        return mix((self.sums[first + n] - self.sums[first]) * self.back[first] + self.seed[first] + np.uint64(n))

    def numbers(self) -> np.ndarray:
        """A number for every word, equal only for words with equal bytes."""
        _, first, same = np.unique(self.tokens, return_index=True, return_inverse=True)
        like, size = first[same], self.ends - self.starts
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        differs = self.data[np.repeat(self.starts, size) + step] != self.data[np.minimum(np.repeat(self.starts[like], size) + step, len(self.data) - 1)]
        wrong = size != size[like]
        wrong[np.repeat(np.arange(len(size)), size)[differs]] = True
        return np.where(wrong, len(first) + np.arange(len(size)), same)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    """A single text beyond twice ``BATCH_BYTES`` comes in parts that end at punctuation."""
    for batch in slices(batches, "text", BATCH_BYTES):
        data, offsets = utf8(batch.column("text"))
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        if batch.num_rows > 1 or len(data) <= 2 * BATCH_BYTES:
            yield batch, Runs(data, offsets, seeds)
            continue
        ends = np.flatnonzero(_BREAK[data]) + 1
        a = 0
        while a < len(data):
            k = np.searchsorted(ends, a + BATCH_BYTES)
            b = int(ends[k]) if k < len(ends) else len(data)
            yield batch, Runs(data[a:b], np.array([0, b - a]), seeds)
            a = b


def _marked(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    cell = prints >> np.uint64(64 - FILTER_BITS)
    return (bits[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count(lengths: tuple[int, ...], frequent: Broadcast | None = None):
    """Counts of fingerprints of runs of these lengths, in which every pair is frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            prints, n = np.unique(np.concatenate(waiting) >> np.uint64(64 - PRINT_BITS), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n)], ["print", "n"])

        for _, runs in _runs(batches):
            pairs = np.zeros(len(runs.tokens) + LONGEST, bool)
            if frequent:
                at = runs.at(2)
                pairs[at] = _marked(frequent.value, runs.fingerprints(at, 2))
            for n in lengths:
                at = runs.at(n)
                for k in range(n - 1 if frequent else 0):
                    at = at[pairs[at + k]]
                waiting.append(runs.fingerprints(at, n))
            if sum(map(len, waiting)) > COUNTED_AT_ONCE:
                yield counted()
        if waiting:
            yield counted()

    return count


def _bits(prints: DataFrame) -> np.ndarray:
    """The bit table of these fingerprints."""
    cell = F.shiftright("print", PRINT_BITS - FILTER_BITS)
    marks = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    table = prints.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("at")).agg(F.bit_or(marks).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[table.column("at").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return bits


def _written_out(frequent: Broadcast):
    """Frequent runs as text, with their counts; the row with an empty phrase counts all
    words of a language."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in _runs(batches):
            if not len(runs.tokens):
                continue
            numbers, raw = runs.numbers(), runs.data.tobytes()
            text, words = np.unique(runs.text, return_index=True)
            sizes = np.diff(np.append(words, len(runs.tokens)))
            rows = [(text, [b""] * len(text), np.zeros(len(text), np.int32), sizes)]
            for n in range(1, LONGEST + 1):
                at = runs.at(n)
                prints = runs.fingerprints(at, n)
                kept = _marked(frequent.value, prints)
                at, prints = at[kept], prints[kept]
                _, first, group, count = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
                like = at[first[group]]
                odd = np.zeros(len(at), bool)
                for k in range(n):
                    odd |= numbers[at + k] != numbers[like + k]
                count -= np.bincount(group[odd], minlength=len(count))
                at, count = np.append(at[first], at[odd]), np.append(count, np.ones(odd.sum(), np.int64))
                spans = zip(runs.starts[at].tolist(), runs.ends[at + n - 1].tolist())
                rows.append((runs.text[at], [b" ".join(raw[a:b].split()) for a, b in spans], np.full(len(at), n, np.int32), count))
            texts, phrases, lengths, counts = zip(*rows)
            where = pa.array(np.concatenate(texts))
            columns = [
                batch.column("lang").take(where),
                pa.array([p for group in phrases for p in group], pa.binary()).cast(pa.string()),
                pa.array(np.concatenate(lengths)),
                pa.array(np.concatenate(counts), pa.int64()),
                batch.column("doc_id").take(where),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n_words", "n", "example_id"])

    return write


def frequent_phrases(docs: DataFrame, at_least: int = 30) -> DataFrame:
    """Every run of one to four words that stands ``at_least`` times in a language.

    Columns: ``lang``, ``phrase`` (A-Z lower-cased, words joined by one space), ``n_words``,
    ``n`` (all occurrences, overlaps included) and ``example_id``, the smallest id of a
    document that holds it. Words end at spaces and tabs, runs at ``.,;:!?`` and line ends.
    The row with an empty phrase and no words has the number of all words of the language.
    A NULL language is ``und``; NULL and blank texts hold nothing; repeated rows count.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    context = docs.sparkSession.sparkContext

    def frequent(lengths: tuple[int, ...], pairs: Broadcast | None = None) -> np.ndarray:
        counts = texts.mapInArrow(_count(lengths, pairs), "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
        with freed_shuffles(docs.sparkSession):
            return _bits(counts.where(F.col("n") >= at_least))

    short = frequent((1, 2))
    long = frequent((3, LONGEST), context.broadcast(short))
    found = texts.mapInArrow(_written_out(context.broadcast(short | long)), PHRASES)
    exact = found.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"), F.min("example_id").alias("example_id"))
    return stored(exact.where((F.col("n") >= at_least) | (F.col("n_words") == 0)), "frequent-phrases")


def _part(start: int, size: int):
    """``size`` words of ``phrase`` from its word ``start`` on, counted from 0."""
    return F.array_join(F.slice(F.split("phrase", " "), start + 1, size), " ")


def collocations(docs: DataFrame, at_least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how well they hold
    together.

    A phrase of ``a`` occurrences that is cut in two parts with ``l`` and ``r`` occurrences
    of their own scores ``floor(2000000 * a / (l + r))``; its weakest cut counts, of equal
    ones the first. Phrases inside a longer frequent phrase that has at least ``covered``
    per cent of their occurrences are left out. Ties go to the larger ``a``, then to the
    smaller phrase in UTF-8. Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language), ``score``, ``example_id``. See
    ``frequent_phrases`` for words and odd rows.
    """
    counts = frequent_phrases(docs, at_least)
    phrases = counts.where("n_words > 1")
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    sides = [F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), part.alias("part")) for k in range(1, LONGEST) for side, part in ((0, _part(0, k)), (1, _part(k, LONGEST)))]
    cuts = (
        phrases.select("lang", "phrase", "n", F.explode(F.slice(F.array(*sides), F.lit(1), 2 * F.col("n_words") - 2)).alias("cut"))
        .select("lang", "phrase", "n", "cut.*")
        .join(parts, ["lang", "part"])
        .groupBy("lang", "phrase", "k")
        .agg(F.max("n").alias("a"), F.max(F.when(F.col("side") == 0, F.col("part_n"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("part_n"))).alias("r"))
    )
    score = F.expr("(2000000 * cast(a as decimal(28, 0))) div (cast(l as decimal(28, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    inside = [_part(start, size) for size in (2, 3) for start in range(LONGEST - size + 1)]
    held = F.when(F.col("n_words") == 3, F.array(_part(0, 2), _part(1, 2))).otherwise(F.array(*inside))
    covers = phrases.where("n_words > 2").select("lang", F.explode(held).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = (
        phrases.join(covers, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (F.lit(100).cast("decimal(20,0)") * F.col("longer") < F.lit(covered).cast("decimal(20,0)") * F.col("n")))
        .select("lang", "phrase", "example_id")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "cut.*").join(own, ["lang", "phrase"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("total"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score", "example_id")
