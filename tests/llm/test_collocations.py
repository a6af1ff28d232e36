"""Collocations against a plain count of all phrases. Small texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidewater.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, seed string"


def expected(rows: list[tuple], at_least: int, top: int) -> list[tuple]:
    """The same report from counts of all phrases in one process."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found, covered = [], Counter()
        frequent = {p: a for p, a in f.items() if a >= at_least and " " in p}
        for phrase, a in frequent.items():
            w = phrase.split(" ")
            for i in range(len(w)):
                for j in range(i + 2, len(w) + 1):
                    if j - i < len(w):
                        part = " ".join(w[i:j])
                        covered[part] = max(covered[part], a)
        for phrase, a in frequent.items():
            if 100 * covered[phrase] >= 80 * a:
                continue
            w = phrase.split(" ")
            sides = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(sides))
            found.append((-score, -a, phrase.encode(), phrase, l, r))
        for rank, (score, a, _, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase, -a, l, r, totals[lang], -score))
    return sorted(out)


def mined(docs, **settings) -> list[tuple]:
    found = collocations.collocations(docs, **settings)
    return sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def made_up(rng: random.Random) -> list[tuple]:
    words = ["Sea", "sea", "é", "wind", "of", "the", "north", "cape", "ice"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\x0b"]
    texts = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(200)]
    return texts + [(None, "en"), ("", None), (" \t\n", "fr"), ("one", "fr"), (texts[0][0], texts[0][1])] * 2


def test_equals_a_plain_count(spark):
    rows = made_up(random.Random(3))
    docs = spark.createDataFrame([(i, t, l, "x", 1, None) for i, (t, l) in enumerate(rows)], SCHEMA)
    assert mined(docs, at_least=5, top=40) == expected(rows, 5, 40) != []


def test_equals_a_plain_count_on_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert mined(docs) == expected(rows, 30, 2000)


def test_long_texts_in_parts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BATCH_BYTES", 500)
    text = "a long way home, and back. " * 200
    parts = collocations._runs(iter(spark.createDataFrame([(text, 5)], "text string, seed long").toArrow().to_batches()))
    found = [r for _, r in parts]
    assert len(found) > 5 and sum(len(r.tokens) for r in found) == 1200 and sum(len(r.at(4)) for r in found) == 200


def test_colliding_fingerprints_change_no_count(spark, monkeypatch):
    """All pairs get the same few fingerprints, so only their text can tell them apart."""
    own = collocations.Runs.fingerprints
    monkeypatch.setattr(collocations.Runs, "fingerprints", lambda self, first, n: own(self, first, n) % np.uint64(7) << np.uint64(60))
    text = "b a b a c a b a"
    batch = spark.createDataFrame([(1, text, "en", 5)], "doc_id long, text string, lang string, seed long").toArrow().to_batches()
    full = type("Bits", (), {"value": np.full(1 << (collocations.FILTER_BITS - 6), 2**64 - 1, np.uint64)})
    counts = Counter()
    for b in collocations._written_out(full)(iter(batch)):
        for r in b.to_pylist():
            counts[r["phrase"]] += r["n"]
    words = text.split()
    assert counts == Counter([" ".join(words[i : i + n]) for n in range(1, 5) for i in range(9 - n)]) + Counter({"": 8})


def test_no_rows(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
