"""Pack token streams into training sequences, in order, with little padding.

The documents of an input partition form one stream of ids. Dynamic programming chooses
where to cut it: a sequence of n ids costs ``size - n`` for padding, and its end costs
nothing at a document's end, a little at a sentence's end and more inside a sentence.
With positions p, the cheapest way to end a sequence at p_j is

    cost_j = penalty_j + size - p_j + min(cost_i + p_i  for p_j - size <= p_i < p_j)

so the minimum runs over a sliding window, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import slices
from tidewater.llm.tokenization import WordEncoder

SENTENCE_CUT = 2
INSIDE_CUT = 24
BATCH_BYTES = 2 << 20
COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def cuts(positions: list[int], penalties: list[int], size: int) -> list[int]:
    """The cheapest choice of ``positions`` (ascending, after 0) to end sequences at. The
    last one is always chosen; neighbours lie at most ``size`` apart."""
    # level_i = cost_i + p_i, so that level_j = penalty_j + size + min(level_i).
    at, level, back = [0, *positions], [0], [0]
    queue = deque([0])
    for j, (place, penalty) in enumerate(zip(positions, penalties), 1):
        while at[queue[0]] < place - size:
            queue.popleft()
        i = queue[0]
        now = penalty + size + level[i]
        level.append(now)
        back.append(i)
        while queue and level[queue[-1]] >= now:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = back[j]
    return chosen[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """Positions where a sequence may end, with their penalties: documents' and sentences'
    ends, and in steps of a sixteenth of ``size`` where those lie further apart."""
    penalty = np.full(len(ids) + 1, INSIDE_CUT, np.int16)
    penalty[1:][closes[ids]] = SENTENCE_CUT
    penalty[doc_ends] = 0
    ends = np.flatnonzero(penalty < INSIDE_CUT)
    ends = ends[ends > 0]
    gaps = np.diff(ends, prepend=0)
    step = max(1, size // 16)
    wide = gaps > step
    inside = [np.arange(e - g + step, e, step) for e, g in zip(ends[wide].tolist(), gaps[wide].tolist())]
    if inside:
        ends = np.sort(np.concatenate((ends, *inside)))
    return ends.tolist(), penalty[ends].tolist()


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``size`` ids from all documents, one row per piece.

    A document's ids are its text's, encoded by the tokenizer file, then ``end_id``; a
    NULL or empty text has only that. Each id lies in exactly one piece: ``doc_id``,
    ``start`` and ``length`` in the document's ``doc_tokens`` ids, ``ids_crc32`` of the
    piece as 32-bit integers, and its ``sequence_id`` and ``offset`` there. Documents keep
    the order of the input partition they lie in; sequences do not cross partitions.
    """

    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        words = encoder.tokenizer.get_vocab()
        closes = np.zeros(max([end_id, *words.values()]) + 1, bool)
        closes[[i for w, i in words.items() if w.removesuffix("</w>").endswith((".", "!", "?", "Ċ"))]] = True
        end = np.array([end_id], encoder.dtype).tobytes()
        sequence = TaskContext.get().partitionId() << 40
        left: list[tuple] = []  # pieces not packed yet: doc_id, start, doc_tokens, ids

        def packed(last: bool) -> Iterator[dict]:
            nonlocal left, sequence
            ids = np.concatenate([x[3] for x in left])
            ends = np.cumsum([len(x[3]) for x in left])
            chosen = cuts(*_places(ids, ends, closes, size), size)
            k, a, rest = 0, 0, []
            for number, b in enumerate(chosen, 1):
                carry, offset = number == len(chosen) and not last, 0
                while offset < b - a:
                    doc, start, tokens, own = left[k]
                    first = int(ends[k]) - len(own)
                    lo, hi = a + offset - first, min(b, int(ends[k])) - first
                    piece = own[lo:hi]
                    if carry:
                        rest.append((doc, start + lo, tokens, piece))
                    else:
                        yield (doc, start + lo, hi - lo, zlib.crc32(piece.astype("<u4")), tokens, sequence, offset)
                    offset += hi - lo
                    k += first + hi == int(ends[k])
                a = b
                sequence += not carry
            left = rest

        def table(rows) -> pa.RecordBatch:
            names = [c.split()[0] for c in COLUMNS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for batch in slices(batches, "text", BATCH_BYTES):
            for doc, coded in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids = np.frombuffer(coded + end, encoder.dtype)
                left.append((doc, 0, len(ids), ids))
            if rows := list(packed(last=False)):
                yield table(rows)
        if left:
            yield table(list(packed(last=True)))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack_part, COLUMNS)
