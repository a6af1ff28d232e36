"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>, leaf string, score int"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    sound = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, own in sound:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, l) for i, l, v in sound if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, l in scored if l != label and -50 * score <= -100 * s <= -95 * score][:3]
            out += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows: list[tuple], every: int) -> list[tuple]:
    df = spark.createDataFrame([(i, l, v, "x", 1) for i, l, v in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine(df, F.col("id") % every == 0).collect())


def made_up(n: int, width: int, spread: float) -> list[tuple]:
    """Rows around a few centres, many of them equal, some of them unfit."""
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, rng.randrange(4), [c + rng.gauss(0, spread) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, rng.randrange(4), centres[0]) for i in range(n // 3)]
    odd = [[float("nan")] * width, [None] * width, [float("inf")] + [0.0] * (width - 1), None, [0.0] * width, [1.0], []]
    return rows + [(2 * n + i, 1, v) for i, v in enumerate(odd)] + [(5 * n, None, centres[1]), (None, 1, centres[1])]


def test_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SMALLEST_SPLIT", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    for width, spread in ((3, 0.2), (12, 1.0)):
        rows = made_up(400, width, spread)
        assert mined(spark, rows, 9) == expected(rows, 9) != []


def test_distance_ranges_rule_out_leaves():
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.normal(c, 1, (300, 4)) for c in (-60, 0, 60, 120)])
    length = float(np.sqrt((rows**2).sum(1).max()))
    tree = hard_negatives.grow(rows, length)

    def seen(node, branch, away):
        tree.ranges[node][:, branch] = np.stack((away.min(0), away.max(0)), 1)

    leaves = tree.place(tree.lifted(rows), seen)
    anchors = rows[::40]
    scores = anchors @ rows.T
    best = np.sort(scores, 1)[:, -5]
    points = tree.lifted(anchors, anchors=True)
    far = np.sqrt((points**2).sum(1) + length**2 - 2 * best)
    reached = {(leaf, int(a)) for leaf, own in tree.reached(points, np.zeros(len(points)), far) for a in own}
    assert {(int(leaves[j]), i) for i, j in zip(*np.nonzero(scores >= best[:, None]))} <= reached
    assert len(reached) < len(set(leaves.tolist())) * len(anchors) / 2


def test_without_rows_or_partners(spark):
    assert mined(spark, [], 5) == []
    assert mined(spark, [(0, 1, [1.0, 2.0])], 5) == []
    assert mined(spark, [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9]), (3, 2, [-1.0])], 5) == [(0, 1, 1, 2, 65536, 58880)]
