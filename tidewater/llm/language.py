"""Language of a text by the cross-entropy of character models, one per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.character_models import BATCH_BYTES, CharacterModel, counted, fitted, grams
from tidewater.llm.rows import slices

UNKNOWN = "und"
SHARPNESS = 8
MAX_DEVIATIONS = 6
TOLERANCE = 0.3


class LanguageModels:
    """All languages' models with one common sorted array of n-grams."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.names, self.models = list(models), list(models.values())
        self.keys = np.unique(np.concatenate([m.levels[0][0] for m in self.models])) if models else np.zeros(0, np.uint64)
        self.bits = self._bits(self.keys) if models else np.zeros((0, 0), np.float32)
        #: Mean and spread of each language's bits per character on its own n-grams,
        #: against which unlikely texts are rejected.
        self.usual = []
        for k, m in enumerate(self.models):
            own = self.bits[np.searchsorted(self.keys, m.levels[0][0]), k]
            mean = np.average(own, weights=m.counts)
            self.usual.append((mean, np.sqrt(np.average((own - mean) ** 2, weights=m.counts))))

    def _bits(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probability(keys)) for m in self.models], 1).astype(np.float32)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of every text under every language, and its characters."""
        keys, starts = grams(texts)
        sizes = np.diff(starts)
        out = np.zeros((len(texts), len(self.names)))
        if len(keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            bits = self.bits[at]
            new = self.keys[at] != keys
            if new.any():
                bits[new] = self._bits(keys[new])
            full = sizes > 0
            out[full] = np.add.reduceat(bits, starts[:-1][full], axis=0, dtype=np.float64) / sizes[full, None]
        return out, sizes


def learn(docs: DataFrame, lang: str = "lang") -> LanguageModels:
    """Models of all languages that ``lang`` names, from all texts of ``docs``."""
    return LanguageModels(fitted(counted(docs, F.col(lang))))


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The language under which each text has the fewest bits per character.

    One row per input row: ``doc_id``, ``lang_pred``, ``score`` (0 to 1, the language's
    share among all), ``bits`` per character and ``rejected``: the text is far less likely
    than the language's own texts of that length, so it is probably in none of them. A
    NULL text or one without letters is ``und`` with a score of 0, as is every text when
    no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches, "text", BATCH_BYTES):
            if m.names:
                bits, sizes = m.entropies(batch.column("text").to_pylist())
                best, rows = bits.argmin(1), np.arange(len(bits))
                low = bits[rows, best]
                score = np.where(sizes, 1 / np.exp2(-SHARPNESS * (bits - low[:, None])).sum(1), 0)
                mean, spread = np.array(m.usual)[best].T
                rejected = (low > mean + (MAX_DEVIATIONS / np.sqrt(np.maximum(sizes, 1)) + TOLERANCE) * spread) & (sizes > 0)
                names = [m.names[k] if n else UNKNOWN for k, n in zip(best, sizes)]
            else:
                n = batch.num_rows
                names, score, low, rejected = [UNKNOWN] * n, np.zeros(n), np.zeros(n), np.zeros(n, bool)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(low), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "bits", "rejected"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, bits double, rejected boolean")
