"""Quality classifier: a linear support vector machine on scaled n-gram indicators.

Words are reduced to shapes (repeats the word before, is in capitals, holds symbols or
digits, ...), so the model knows how a text is written and not what it is about. For each
n-gram of one or two shapes, indicators tell whether it makes up at least a given share of
the text. Each indicator is scaled by the logarithm of its classes' count ratio (naive
Bayes), and dual coordinate descent fits a hinge loss to the scaled indicators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import carried, slices, stored, utf8
from tidewater.llm.words import SpanHasher, word_spans

MAX_LABELLED = 20_000
SHARES = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6])
SHAPES = 64
GRAMS = SHAPES + SHAPES * SHAPES
BATCH_BYTES = 2 << 20


def _marked(characters: bytes) -> np.ndarray:
    marks = np.zeros(256, np.int32)
    marks[list(characters)] = 1
    return marks


_KINDS = {
    "symbol": _marked(b"#*$%&|<>=_{}[]~^\\"),
    "upper": _marked(bytes(range(65, 91))),
    "lower": _marked(bytes(range(97, 123))),
    "digit": _marked(bytes(range(48, 58))),
    "shout": _marked(b"!?"),
}


def shape_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The one- and two-shape n-grams that each text has: text, n-gram and how often it
    stands there, in that order; and the words of every text."""
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    text = np.repeat(np.arange(len(words)), words)

    def count(kind: str) -> np.ndarray:
        sums = np.concatenate((np.zeros(1, np.int32), np.cumsum(_KINDS[kind][data], dtype=np.int32)))
        return sums[ends] - sums[starts]

    hashes = SpanHasher(data)(starts, ends)
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    seen = np.ones(len(starts), bool)
    seen[np.unique(hashes ^ (text.astype(np.uint64) << np.uint64(40)), return_index=True)[1]] = False
    shape = (
        again * 1
        + (count("symbol") > 0) * 2
        + ((count("upper") > 1) & (count("lower") == 0)) * 4
        + (count("digit") > 0) * 8
        + (count("shout") > 0) * 16
        + (seen & (ends - starts > 7)) * 32
    )
    pair = text[1:] == text[:-1]
    pairs = text[1:] * GRAMS + SHAPES + shape[:-1] * SHAPES + shape[1:]
    found, times = np.unique(np.concatenate((text * GRAMS + shape, pairs[pair])), return_counts=True)
    return found // GRAMS, found % GRAMS, times, words


def _indicators(text: np.ndarray, gram: np.ndarray, times: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every n-gram that a text has: the text, the n-gram, and the highest share reached."""
    return text, gram, np.searchsorted(SHARES, times / words[text], "left") - 1


@dataclass
class QualityModel:
    """``weights[g, k]``: the sum of the weights of n-gram g's first k + 1 indicators."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, gram, level = _indicators(*shape_counts(data, offsets))
        margin = self.bias + np.bincount(text, self.weights[gram, level], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def dual_coordinate_descent(
    rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: float = 0.1, passes: int = 20
) -> np.ndarray:
    """Weights minimising ``|w|^2 / 2 + cost * sum(hinge loss)``. ``rows`` has each
    example's indicators, whose values are in ``scale``; ``labels`` are -1 or 1."""
    w, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[r] for r in rows]
    norms = np.array([v @ v for v in values])
    shuffled = np.random.default_rng(3)
    for _ in range(passes):
        for i in shuffled.permutation(len(rows)):
            if norms[i]:
                gradient = labels[i] * (w[rows[i]] @ values[i]) - 1
                step = min(max(alpha[i] - gradient / norms[i], 0), cost) - alpha[i]
                if step:
                    alpha[i] += step
                    w[rows[i]] += step * labels[i] * values[i]
    return w


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of good texts."""
    x, theta = np.stack((margins, np.ones(len(margins))), 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta + np.linalg.solve(hessian, x.T @ (good - p) - 1e-3 * theta)
    return float(theta[0]), float(theta[1])


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their id.
    Without labels of both classes every text scores 0.5."""
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label is not null")
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "label").limit(max_labelled), "labelled")

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            text, gram, level = _indicators(*shape_counts(*utf8(batch.column("text"))))
            found = [[] for _ in range(batch.num_rows)]
            for t, g, k in zip(text.tolist(), gram.tolist(), level.tolist()):
                found[t].extend(range(g * len(SHARES), g * len(SHARES) + k + 1))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "found"])

    # At most ``max_labelled`` rows: small enough to send to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    table = texts.mapInArrow(indicators, "label int, found array<int>").toArrow()
    good = table.column("label").to_numpy() > 0 if table.num_rows else np.zeros(0, bool)
    size = GRAMS * len(SHARES)
    if good.all() or not good.any():
        return QualityModel(np.zeros((GRAMS, len(SHARES))), 0.0, 0.0, 0.0)
    rows = [np.array(r, np.int64) for r in table.column("found").to_pylist()]
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side] or [[]]).astype(np.int64), minlength=size) for side in (True, False)]
    ratio = np.log((counts[0] / counts[0].sum()) / (counts[1] / counts[1].sum()))
    scale = np.append(ratio, 1.0)  # the last one is the bias
    w = dual_coordinate_descent([np.append(r, size) for r in rows], scale, np.where(good, 1, -1)) * scale
    slope, shift = _calibrated(np.array([w[r].sum() for r in rows]) + w[size], good)
    return QualityModel(np.cumsum(w[:size].reshape(GRAMS, len(SHARES)), 1), float(w[size]), slope, shift)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``key`` (see ``rows.row_key``) and ``score`` (0 to 1, higher is better)
    of every row. NULL and empty texts get the score of a text without any shapes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            found = pa.array(shared.value.scores(*utf8(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), found], ["doc_id", "key", "score"])

    rows = carried(docs).select(F.col("row.doc_id").cast("long").alias("doc_id"), "key", F.col("row.text").alias("text"))
    return rows.mapInArrow(scores, "doc_id long, key long, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    good = stored(score(docs, model).where(F.col("score") >= least).select("key").distinct(), "good-documents")
    return carried(docs).join(good, "key", "left_semi").select("row.*")
