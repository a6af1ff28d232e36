"""Remove passages that stand in more than one place, found by sorting suffixes.

Sorting a suffix from every byte would move the corpus many times over. Here suffixes
start only at anchors: of every ``SPACING`` successive positions, the one whose next
``GRAM`` bytes hash lowest. Equal passages have their anchors at equal places, so all
passages of ``min_bytes`` that share an anchor are settled together:

1. Suffixes are range-partitioned by leading tokens (hashes of the bytes that all
   passages at the anchor share, then of all their bytes), sorted in each partition, and
   compared with their neighbours, also across partition borders.
2. A suffix whose first token is unique repeats nothing. One that agrees in both tokens
   repeats all its passages. Only where neighbours agree in the first token alone are
   single passages hashed, sorted and compared the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import carried, row_key, slices, stored, stored_meanwhile, utf8
from tidewater.llm.words import SpanHasher, mix

SPACING = 160
GRAM = 24
PART_BYTES = 1 << 20
SUFFIX = "head long, tail long, key long, first int, last int"


def _parts(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[tuple]:
    """Texts in parts of about ``PART_BYTES``: batch, bytes, offsets, where the part begins
    in its text, and below which byte of the part passages begin that are its own. A longer
    text comes in several parts that overlap by ``reach``; a passage that begins in the
    overlap belongs to the later one."""
    for batch in slices(batches, "text", PART_BYTES):
        data, offsets = utf8(batch.column("text"))
        if len(data) <= 2 * PART_BYTES or batch.num_rows > 1:
            yield batch, data, offsets, 0, len(data)
            continue
        for a in range(0, max(1, len(data) - reach), PART_BYTES):
            part = data[a : a + PART_BYTES + reach]
            yield batch, part, np.array([0, len(part)]), a, len(part) if a + len(part) == len(data) else PART_BYTES


def _anchors(data: np.ndarray) -> np.ndarray:
    """For every position, the leftmost anchor of the ``SPACING`` positions from it on."""
    n = len(data) - GRAM + 1
    at = np.arange(n)
    low = SpanHasher(data)(at, at + GRAM) >> np.uint64(24) << np.uint64(24) | at.astype(np.uint64)
    width = 1
    while width < SPACING:
        step = min(width, SPACING - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return (low & np.uint64(0xFFFFFF)).astype(np.int64)


def _suffixes(min_bytes: int):
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, base, own in _parts(batches, min_bytes + SPACING):
            ends = offsets[1:]
            whole = np.diff(offsets) >= min_bytes
            if not whole.any():
                continue
            change = np.zeros(len(data) + 1, np.int8)
            change[offsets[:-1][whole]] += 1
            change[ends[whole] - min_bytes + 1] -= 1
            start = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8)[:own])
            anchor = _anchors(data)[start]
            new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            first, last, anchor = start[new], start[np.append(new[1:], len(start)) - 1], anchor[new]
            spans = SpanHasher(data)
            head = spans(anchor, anchor + min_bytes - SPACING + 1)
            shape = ((anchor - first) * 65536 + last - first).astype(np.uint64)
            tail = mix(spans(first, last + min_bytes) + mix(shape + np.uint64(1)))
            text = np.searchsorted(ends, first, "right")
            keys = batch.column("key").to_numpy()[text]
            begin = base - offsets[text]
            columns = [head.view(np.int64), tail.view(np.int64), keys, (first + begin).astype(np.int32), (last + begin).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["head", "tail", "key", "first", "last"])

    return suffixes


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """Multikey quicksort: order by the first column, then only its ties by the next."""
    order = np.argsort(columns[0])
    for level in range(1, len(columns)):
        equal = np.ones(len(order) - 1, bool)
        for c in columns[:level]:
            equal &= c[order[1:]] == c[order[:-1]]
        tied = np.append(equal, False) | np.insert(equal, 0, False)
        run = np.cumsum(~np.insert(equal, 0, False))[tied]
        among = order[tied]
        order[tied] = among[np.lexsort((columns[level][among], run))]
    return order


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one partition's suffixes and compare neighbours. Keeps those that agree with
    one, and the partition's first and last (``edge``)."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    head, tail = table.column("head").to_numpy(), table.column("tail").to_numpy()
    order = multikey_order([head, tail])
    head, tail = head[order], tail[order]
    heads = head[1:] == head[:-1]
    both = heads & (tail[1:] == tail[:-1])
    apart = heads & ~both
    same = np.append(both, False) | np.insert(both, 0, False)
    differs = np.append(apart, False) | np.insert(apart, 0, False)
    edge = np.zeros(len(head), bool)
    edge[[0, -1]] = True
    kept = same | differs | edge
    found = table.take(pa.array(order[kept]))
    for name, flags in (("same", same), ("differs", differs), ("edge", edge)):
        found = found.append_column(name, pa.array(flags[kept]))
    yield from found.to_batches()


def _matched(suffixes: DataFrame) -> DataFrame:
    """Suffixes that agree with another in both tokens (``same``) or stand beside one that
    agrees in the first only (``differs``)."""
    tokens = ["head", "tail", "key", "first"]
    with stored_meanwhile(suffixes, "suffixes") as rows:  # read twice: for the ranges, then to be dealt
        flagged = stored(
            rows.repartitionByRange(*tokens).mapInArrow(_compare, f"{SUFFIX}, same boolean, differs boolean, edge boolean"),
            "compared-suffixes",
        )
    # Two rows per partition: the only ones whose neighbours lie in another partition.
    line = Window.orderBy(*tokens)
    heads = [(f("head").over(line) == F.col("head"), f("tail").over(line) == F.col("tail")) for f in (F.lag, F.lead)]
    same = F.lit(False)
    differs = F.lit(False)
    for head, tail in heads:
        same = same | F.coalesce(head & tail, F.lit(False))
        differs = differs | F.coalesce(head & ~tail, F.lit(False))
    edges = flagged.where("edge").withColumns({"same": F.col("same") | same, "differs": F.col("differs") | differs})
    return flagged.where("not edge").unionByName(edges).where("same or differs")


def _passages(min_bytes: int):
    """Every single passage of the marked suffixes, as a suffix of its own."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, base, own in _parts(batches, min_bytes + SPACING):
            starts, texts = [], []
            for k, marks in enumerate(batch.column("marks").to_pylist()):
                size = offsets[k + 1] - offsets[k]
                for mark in marks:
                    if mark["differs"]:
                        a, b = max(mark["first"] - base, 0), min(mark["last"] - base, size - min_bytes, own - 1)
                        starts.append(np.arange(a, b + 1) + offsets[k])
                        texts.append(np.full(max(b + 1 - a, 0), k))
            if not starts:
                continue
            start, text = np.concatenate(starts), np.concatenate(texts)
            hashes = SpanHasher(data)(start, start + min_bytes).view(np.int64)
            at = (start - offsets[text] + base).astype(np.int32)
            columns = [hashes, np.zeros(len(at), np.int64), batch.column("key").to_numpy()[text], at, at]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["head", "tail", "key", "first", "last"])

    return passages


def _strip(min_bytes: int, min_words: int):
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART_BYTES):
            rows = []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for key, text, marks, more in zip(batch.column("key").to_pylist(), texts, batch.column("marks").to_pylist(), batch.column("more").to_pylist()):
                ranges = sorted([(m["first"], m["last"] + min_bytes) for m in marks if m["same"]] + [(p, p + min_bytes) for p in more or ()])
                if not ranges:
                    continue
                spans = [list(ranges[0])]
                for a, b in ranges[1:]:
                    if a <= spans[-1][1]:
                        spans[-1][1] = max(b, spans[-1][1])
                    else:
                        spans.append([a, b])
                spans = [s for s in spans if len(text[s[0] : s[1]].split()) >= min_words]
                if not spans:
                    continue
                edges = [0, *[x for s in spans for x in s], len(text)]
                left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append(
                    {
                        "key": key,
                        "spans": [{"start": a, "end": b} for a, b in spans],
                        "kept_text": left.decode("utf-8", "ignore"),
                        "kept_sha256": hashlib.sha256(left).hexdigest(),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, STRIPPED)

    return strip


STRIPPED = pa.schema(
    [
        ("key", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("kept_text", pa.string()),
        ("kept_sha256", pa.string()),
    ]
)


def repeated(docs: DataFrame, min_bytes: int = 400, min_words: int = 0) -> DataFrame:
    """Texts that hold passages standing elsewhere too, in the same or another text.

    A passage is any ``min_bytes`` successive bytes of a text in UTF-8 (at least 200). One
    row per text with any: ``key`` (see ``rows.row_key``), ``spans`` (maximal runs of bytes
    covered by such passages, 0-based, end exclusive), ``kept_text`` (what is left, without
    characters cut in two) and ``kept_sha256`` (of the bytes left). Every copy is listed,
    also the first; repeated rows are copies of each other. NULL and short texts have none.
    Runs of fewer than ``min_words`` words, cut ones included, are left out.
    """
    texts = docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    suffixes = texts.mapInArrow(_suffixes(min_bytes), SUFFIX)
    marks = _matched(suffixes).groupBy("key").agg(F.collect_set(F.struct("first", "last", "same", "differs")).alias("marks"))
    marked = stored(texts.join(stored(marks, "marks"), "key"), "marked-texts")
    passages = marked.mapInArrow(_passages(min_bytes), SUFFIX)
    more = _matched(passages).groupBy("key").agg(F.collect_set("first").alias("more"))
    return marked.dropDuplicates(["key"]).join(more, "key", "left").mapInArrow(
        _strip(min_bytes, min_words), "key long, spans array<struct<start:int,end:int>>, kept_text string, kept_sha256 string"
    )


def without_repeats(docs: DataFrame, min_bytes: int = 400, min_words: int = 0) -> DataFrame:
    """The documents with all their columns, without passages (see :func:`repeated`);
    ``n_chars``, where present, follows the text."""
    found = stored(repeated(docs, min_bytes, min_words).select("key", "kept_text"), "stripped")
    text = F.coalesce("kept_text", "row.text")
    new = {"text": text, "n_chars": F.when(F.col("kept_text").isNull(), F.col("row.n_chars")).otherwise(F.length(text)).cast("long") if "n_chars" in docs.columns else None}
    return carried(docs).join(found, "key", "left").select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])
