"""Toxic texts, also where words are disguised by digits, symbols, spaces or repetition.

A disguised word is read as a noisy channel's output: each character stands for one of a
few letters, a long run for one or two, a space may stand or be missing between any two
letters, and Viterbi decoding finds the reading that a character model of the corpus finds
likeliest. The restored text is then scored by its
most telling word or beginning of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.character_models import EDGE, CharacterModel, counted, fitted, symbols
from tidewater.llm.rows import slices, stored, utf8
from tidewater.llm.words import _LOWER, SpanHasher, mix, word_spans

MAX_LABELLED = 20_000
DOUBT = 4
CAUTION = 1.5
LONGEST_WORD = 40
BEGINNINGS = (4, 5, 6)
BATCH_BYTES = 2 << 20

#: Letters that a digit or symbol stands for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "*": "aeiou",
}
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*][^\W_]){3,}(?![^\W_])")
_DISGUISED = re.compile(r"[a-zA-Z][0-9@$!|*]+[a-zA-Z]|(?<!\S)[0-9@$!|][a-zA-Z]{2}|[a-zA-Z]{2}[0-9$@](?!\S)|([a-zA-Z])\1\1")
_RUN = re.compile(r"(.)\1*", re.S)
_LONG_RUN = re.compile(r"(.)\1{3,}", re.S)


@dataclass
class Restorer:
    """Restores disguised words; remembers those met before."""

    model: CharacterModel
    known: dict[str, str] = field(default_factory=dict)

    def word(self, word: str) -> str:
        """The likeliest reading of one word; those with more than ``LONGEST_WORD`` runs of
        one letter are no words and stay."""
        short = _LONG_RUN.sub(r"\1\1\1", word.lower())
        return word if len(_RUN.sub(r"\1", short)) > LONGEST_WORD else self.letters(short)

    def letters(self, letters: str) -> str:
        """The likeliest words that these letters make up."""
        if len(letters) > 3 * LONGEST_WORD:
            return self._decoded(letters)
        if letters not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[letters] = self._decoded(letters)
        return self.known[letters]

    def _decoded(self, letters: str) -> str:
        # Paths by their last three characters: the only ones the model looks at.
        paths = {(EDGE, EDGE, EDGE): (0.0, None)}
        for run in _RUN.finditer(letters):
            options = []
            for x in READINGS.get(run[1], run[1]):
                once = [x * n for n in ((1, 2) if len(run[0]) > 2 else (len(run[0]),))]
                options += once + ([f"{x} {x}"] if len(run[0]) > 1 else [])
            paths = self._extended(paths, options + [" " + x for x in options if run.start()])
        _, last = max(self._extended(paths, [" "]).values(), key=lambda p: p[0])
        parts = []
        while last:
            last, part = last
            parts.append(part)
        return "".join(reversed(parts)).strip()

    def _extended(self, paths: dict, options: list[str]) -> dict:
        steps = []
        for past, (likely, text) in paths.items():
            for option in options:
                state, keys = past, []
                for c in option:
                    now = int(symbols()[ord(c)])
                    if now != EDGE or state[2] != EDGE:
                        keys.append(state[0] << 48 | state[1] << 32 | state[2] << 16 | now)
                    state = (state[1], state[2], now) if now != EDGE else (EDGE, EDGE, EDGE)
                steps.append((state, likely, (text, option), keys))
        logs = np.log(self.model.probability(np.array([k for s in steps for k in s[3]], np.uint64)))
        best, at = {}, 0
        for state, likely, text, keys in steps:
            likely += float(logs[at : at + len(keys)].sum())
            at += len(keys)
            if state not in best or likely > best[state][0]:
                best[state] = (likely, text)
        return best

    def text(self, text: str) -> str:
        """The text with its disguised words restored."""
        text = _SPACED.sub(lambda m: self.letters(m[0][::2].lower()), text)
        if not _DISGUISED.search(text):
            return text
        return "\n".join(
            " ".join(self.word(w.rstrip(".,;:!?")) if _DISGUISED.search(w) else w for w in line.split(" "))
            for line in text.split("\n")
        )


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word without closing punctuation and of its first bytes, A-Z
    lower-cased: one row per word; and the index of each text's first word."""
    starts, ends, first = word_spans(data, offsets)
    for _ in range(3):
        ends = ends - (np.isin(data[ends - 1], list(b".,;:!?")) & (ends - starts > 1))
    hashes = SpanHasher(data, _LOWER)
    columns = [hashes(starts, ends)]
    for size in BEGINNINGS:
        begun = np.where(ends - starts >= size, hashes(starts, np.minimum(starts + size, len(data))), np.uint64(0))
        columns.append(mix(begun + np.uint64(size)))
    return np.stack(columns, 1), first


@dataclass
class ToxicityModel:
    """Telling features in ascending order, each with the share of toxic texts among those
    that have it."""

    restorer: Restorer | None
    features: np.ndarray
    shares: np.ndarray
    usual: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        restored = [self.restorer.text(t) if t and self.restorer else t for t in texts]
        found, first = word_features(*utf8(pa.array(restored, pa.string())))
        out = np.full(len(texts), self.usual)
        if len(self.features) and len(found):
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            share = np.where(self.features[at] == found, self.shares[at], 0).max(1)
            full = np.diff(first) > 0
            out[full] = np.maximum(out[full], np.maximum.reduceat(share, first[:-1][full]))
        return out


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """The character model of all texts, and the telling features of at most
    ``max_labelled`` labelled documents, chosen by a hash of their id.

    Near copies would make any of their words telling, so of documents with the same
    lowest word-pair hash only one is learned from."""
    models = fitted(counted(docs, F.lit("all")))
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label is not null")
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "label").limit(max_labelled), "labelled")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            found, first = word_features(*utf8(batch.column("text")))
            marks, rows = [], []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                words = found[a:b, 0]
                marks.append(int(mix(words[1:] + words[:-1] * np.uint64(3)).min() >> np.uint64(1)) if b - a > 1 else a - b)
                rows.append(np.unique(found[a:b]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(marks, pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["label", "mark", "found"]
            )

    # At most ``max_labelled`` rows: small enough to send to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    learned = stored(texts.mapInArrow(features, "label int, mark long, found array<long>").dropDuplicates(["mark", "label"]), "learned")
    toxic = F.sum("label")
    usual = learned.agg((toxic / (F.count("*") + DOUBT)).alias("share")).first()["share"] or 0.0
    seen = F.count("*") + DOUBT
    # What the share is at least, so that few texts do not make a word telling.
    sure = F.col("share") - CAUTION * F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("seen"))
    telling = (
        learned.select("label", F.explode("found").alias("feature"))
        .groupBy("feature")
        .agg(((toxic + DOUBT * usual) / seen).alias("share"), seen.alias("seen"))
        .select("feature", sure.alias("share"))
        .where(F.col("share") > max(usual, 0.3))
        .toArrow()
    )
    keys, shares = telling.column("feature").to_numpy().view(np.uint64), telling.column("share").to_numpy()
    order = np.argsort(keys)
    restorer = Restorer(models["all"]) if models else None
    return ToxicityModel(restorer, keys[order], shares[order].astype(float), min(usual, 0.4))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every row. A text
    without telling words, also a NULL or empty one, gets the usual share of toxic texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            found = pa.array(shared.value.scores(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scores, "doc_id long, score double")
