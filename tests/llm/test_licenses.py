"""Licence scans against trying every rule in one process. Texts are made up here."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import license_rules, licenses

SCHEMA = "doc_id long, text string, key string, words int, found string"


def expected(text: str | None, rules: list[dict]) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    spaced = f" {' '.join(words)} "
    found = []
    for r in rules:
        for m in re.finditer(f"(?<= )(?:{r['pattern']})(?= )", spaced):
            start = spaced[: m.start()].count(" ") - 1
            found.append((start, start + m[0].count(" ") + 1, r["rank"], r["priority"], r["label"]))

    def hidden(a):
        """Another detection covers it: of higher priority, or as high and longer or first."""
        around = [b for b in found if b is not a and b[0] <= a[0] and b[1] >= a[1]]
        return any(b[3] > a[3] or b[3] == a[3] and (b[:2] != a[:2] or b[2] < a[2]) for b in around)

    judged = sorted((*f, hidden(f)) for f in found)
    left = [f for f in judged if not f[5]]
    return len(words), judged, sorted({f[4] for f in left}), max([licenses.CERTAINTY[f[3] - 1] for f in left], default=0.0)


def scanned(spark, texts: list, rules=None) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, "k", 1, "f") for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(licenses.scan(docs, rules).collect(), key=lambda r: r.doc_id)
    return [(r.n_words, [tuple(f) for f in r.found], r.labels, r.score) for r in rows]


def samples(rng: random.Random) -> list[str]:
    """Texts of notices, with optional parts of the patterns in or out, and other words."""
    phrases = []
    for r in license_rules.rules():
        plain = re.sub(r"\[cs\]", "s", r["pattern"])
        plain = re.sub(r"\.\{.*?\}\?", "some one", plain.replace("[0-9][0-9]", "07"))
        while re.search(r"\(", plain):
            plain = re.sub(r"\(([^()]*)\)(\??)", lambda m: "" if m[2] and rng.random() < 0.5 else rng.choice(m[1].split("|")), plain)
        phrases.append(re.sub(r"(.)\?", lambda m: rng.choice([m[1], ""]), plain))
    texts = phrases + [rng.choice([" ", ", ", "\n-- ", " other "]).join(rng.choice(phrases) for _ in range(rng.randint(2, 9))) for _ in range(150)]
    return [t.title() if rng.random() < 0.3 else t for t in texts]


def test_equals_trying_every_rule(spark):
    odd = [None, "", " \n--", "é© Cc-By", "CC BY cc by CC-BY-NC 4.0", "the mit licensed", "word " * 50_000 + "All rights reserved. " * 3000]
    texts = samples(random.Random(6)) + odd + odd[:5]
    rules = license_rules.rules()
    for text, got in zip(texts[:-6], scanned(spark, texts)):
        assert got == expected(text, rules), text


def test_every_rule_finds_its_own_sample(spark):
    rules, texts = license_rules.rules(), samples(random.Random(1))
    assert len(rules) > 200
    for rule, (_, found, _, _) in zip(rules, scanned(spark, texts)):
        assert rule["rank"] in {f[2] for f in found}, rule


def test_keywords_stand_in_every_match():
    for rule in license_rules.rules():
        assert rule["keyword"] in re.sub(r"\([^()]*\)\?", "", rule["pattern"]), rule


def test_longer_and_stronger_signatures_win(spark):
    text = "Licensed under the GNU General Public License, version 3. Copyright 2020 A. B. All rights reserved."
    (n, found, labels, score), empty = scanned(spark, [text, "no notice"])
    assert labels == ["gpl-3.0", "reserved"] and score == 1.0 and n == 16
    assert {f[4] for f in found if f[5]} == {"gpl", "copyright", "reserved"}
    assert empty == (2, [], [], 0.0)


def test_no_rows(spark):
    assert scanned(spark, []) == []
