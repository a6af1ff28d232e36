"""Interpolated Kneser-Ney models of characters, kept in sorted arrays.

A model sees words: runs of letters in lower case, each between two boundaries. An n-gram
of up to four characters is one 64-bit integer of 16 bits per character, so arrays of
n-grams sort, join and search as numbers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import slices

ORDER = 4
DISCOUNT = 0.75
BATCH_BYTES = 2 << 20
EDGE = 32
UNUSED = np.array([0xD800, 0xF900], np.uint64)
_SYMBOLS: list[np.ndarray] = []


def symbols() -> np.ndarray:
    """The model's character for each code point: a lower-case letter, or the boundary.

    Letters beyond U+FFFF share the 16-bit codes of surrogates and private use, which no
    other letter has; letters of one script are close together and stay apart."""
    if not _SYMBOLS:
        points = map(chr, range(sys.maxunicode + 1))
        letters = np.fromiter((ord(c.lower()[0]) if c.isalpha() else EDGE for c in points), np.uint64, sys.maxunicode + 1)
        _SYMBOLS.append(np.where(letters > 0xFFFF, UNUSED[0] + letters % (UNUSED[1] - UNUSED[0]), letters))
    return _SYMBOLS[0]


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The four-character n-grams of all texts, one for each letter and word end, and the
    index of each text's first."""
    lengths = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
    points = np.frombuffer(("\n".join(t or "" for t in texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    now = symbols()[points]
    key, before, open_ = now.copy(), now, None
    for shift in range(1, ORDER):
        before = np.concatenate((np.full(1, EDGE, np.uint64), before[:-1]))
        if open_ is not None:
            before = np.where(open_, before, np.uint64(EDGE))
        open_ = before != EDGE
        key |= before << np.uint64(16 * shift)
    kept = (now != EDGE) | (key >> np.uint64(16) & np.uint64(0xFFFF) != EDGE)
    return key[kept], np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], np.cumsum(lengths)))]


def counted(docs: DataFrame, label: Column) -> DataFrame:
    """How often each n-gram stands in the texts of each label: ``label``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

        for batch in slices(batches, "text", BATCH_BYTES):
            keys, starts = grams(batch.column("text").to_pylist())
            labels = np.array(batch.column("label").to_pylist())
            for name in set(labels.tolist()):
                own = [keys[starts[i] : starts[i + 1]] for i in np.flatnonzero(labels == name)]
                new = np.unique(np.concatenate(own), return_counts=True)
                totals[name] = merged([totals[name], new]) if name in totals else new
        for name, (keys, n) in totals.items():
            columns = [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "gram", "n"])

    parts = docs.select(label.alias("label"), "text").where("label is not null and text is not null")
    return parts.mapInArrow(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))


class CharacterModel:
    """P(character | up to three before it), from the n-grams' counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        self.counts = counts
        self.levels = []
        for n in range(ORDER, 0, -1):
            contexts, at = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(at, counts), np.bincount(at)
            self.levels.append((keys, (counts - DISCOUNT) / total[at], contexts, DISCOUNT * kinds / total))
            # Below the top, an n-gram counts the different characters that come before it.
            keys, kinds = np.unique(keys & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)
            counts = kinds.astype(float)
        self.symbols = len(self.levels[-1][0]) + 1

    def probability(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        if level == ORDER:
            return np.full(len(keys), 1 / self.symbols)
        known, shares, contexts, rest = self.levels[level]
        lower = self.probability(keys & np.uint64((1 << 16 * (ORDER - level - 1)) - 1), level + 1)
        context = keys >> np.uint64(16)
        c = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        k = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(contexts[c] == context, rest[c], 1) * lower + np.where(known[k] == keys, shares[k], 0)


def fitted(counts: DataFrame) -> dict[str, CharacterModel]:
    """A model per label. Only the different n-grams come to the driver: their number is
    that of an alphabet's four-letter combinations in use, not of the texts."""
    table = counts.toArrow()
    labels = np.array(table.column("label").to_pylist())
    keys, n = table.column("gram").to_numpy().view(np.uint64), table.column("n").to_numpy()
    return {name: CharacterModel(keys[labels == name], n[labels == name]) for name in sorted(set(labels.tolist()))}
