"""Mine hard negatives: rows that score close to a positive but carry another label.

Rows are placed in a multiway hyperplane tree. Each inner node has up to ``FANOUT`` split
points, and a row descends to the nearest. Every split point stores the range of distances
from it to the rows under each of its siblings, so a search whose distances must lie in a
given ring can rule out a sibling without looking at its rows. Rows of the leaves that
remain are compared exactly, in blocks of bounded size.

Scores are inner products. With one more coordinate that gives all rows the same length,
a higher score is a smaller distance, so a range of scores is a ring around the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import stored

FANOUT = 12
SAMPLE = 8_192
SMALLEST_SPLIT = 256
BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 2_048
ANY = 1 << 61
SLACK = 1e-6


@dataclass
class Tree:
    """``centres[i]`` are node i's split points, ``below[i]`` the node (or ``~leaf``) under
    each, ``ranges[i][p, s]`` the least and greatest distance from point p to rows under s."""

    length: float
    centres: list[np.ndarray]
    below: list[list[int]]
    ranges: list[np.ndarray]

    def lifted(self, vectors: np.ndarray, anchors: bool = False) -> np.ndarray:
        """The vectors with their last coordinate: 0 for anchors, else what makes every
        row as long as the longest."""
        squares = (vectors**2).sum(1)
        last = np.zeros(len(vectors)) if anchors else np.sqrt(np.maximum(self.length**2 - squares, 0))
        return np.column_stack((vectors, last))

    def distances(self, node: int, points: np.ndarray) -> np.ndarray:
        centres = self.centres[node]
        squares = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
        return np.sqrt(np.maximum(squares, 0))

    def place(self, points: np.ndarray, seen=lambda node, branch, distances: None) -> np.ndarray:
        """The leaf of every point; ``seen`` gets the distances on the way down."""
        leaves, todo = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))] if self.centres else []
        while todo:
            node, rows = todo.pop()
            away = self.distances(node, points[rows])
            nearest = away.argmin(1)
            for branch in np.unique(nearest).tolist():
                own = nearest == branch
                seen(node, branch, away[own])
                if self.below[node][branch] < 0:
                    leaves[rows[own]] = ~self.below[node][branch]
                else:
                    todo.append((self.below[node][branch], rows[own]))
        return leaves

    def reached(self, points: np.ndarray, near: np.ndarray, far: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold rows between ``near`` and ``far`` from the points, each with
        the points that must look there."""
        todo = [(0, np.arange(len(points)))] if self.centres else []
        if not todo:
            yield 0, np.arange(len(points))
        while todo:
            node, rows = todo.pop()
            away = self.distances(node, points[rows])[:, :, None]
            least, most = self.ranges[node][None, :, :, 0], self.ranges[node][None, :, :, 1]
            closest = np.maximum(away - most, least - away).max(1)
            furthest = (away + most).min(1)
            slack = SLACK * (self.length + 1)
            open_ = (closest <= far[rows, None] + slack) & (furthest >= near[rows, None] - slack)
            for branch, child in enumerate(self.below[node]):
                if (own := rows[open_[:, branch]]).size:
                    if child < 0:
                        yield ~child, own
                    else:
                        todo.append((child, own))


def grow(sample: np.ndarray, length: float) -> Tree:
    """A tree over the sample, without distance ranges. Split points lie far apart: each
    next one is the row furthest from those chosen."""
    tree = Tree(length, [], [], [])
    points = tree.lifted(sample)
    leaves, todo = 0, [(np.arange(len(points)), None)]
    while todo:
        rows, parent = todo.pop(0)
        chosen, away = [], np.full(len(rows), np.inf)
        while len(rows) >= SMALLEST_SPLIT and len(chosen) < FANOUT and away.max() > 0:
            chosen.append(rows[away.argmax()])
            away = np.minimum(away, ((points[rows] - points[chosen[-1]]) ** 2).sum(1))
        if len(chosen) < 2:
            if parent:
                tree.below[parent[0]][parent[1]] = ~leaves
            leaves += 1
            continue
        node = len(tree.centres)
        if parent:
            tree.below[parent[0]][parent[1]] = node
        tree.centres.append(points[chosen])
        tree.below.append([0] * len(chosen))
        tree.ranges.append(np.tile([np.inf, -np.inf], (len(chosen), len(chosen), 1)))
        nearest = tree.distances(node, points[rows]).argmin(1)
        todo += [(rows[nearest == branch], (node, branch)) for branch in range(len(chosen))]
    return tree


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _placed(tree: Tree):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.place(tree.lifted(_matrix(batch.column("vector")).astype(float)))
                yield batch.append_column("leaf", pa.array(leaves))

    return place


def _ranges(tree: Tree):
    """Distance ranges of one partition's rows."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}

        def seen(node: int, branch: int, away: np.ndarray) -> None:
            now = np.stack((away.min(0), away.max(0)), 1)
            old = found.get((node, branch), now)
            found[node, branch] = np.stack((np.minimum(old[:, 0], now[:, 0]), np.maximum(old[:, 1], now[:, 1])), 1)

        for batch in batches:
            if batch.num_rows:
                tree.place(tree.lifted(_matrix(batch.column("vector")).astype(float)), seen)
        rows = [(node, point, branch, *pair) for (node, branch), pairs in found.items() for point, pair in enumerate(pairs.tolist())]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "point", "branch", "least", "most"])

    return measure


def index(rows: DataFrame) -> tuple[Tree, DataFrame]:
    """The tree over ``(id, label, vector)`` and the rows with their ``leaf``, stored.

    Split points come from the ``SAMPLE`` rows whose ids hash lowest; every row is placed,
    and the distance ranges cover them all. The tree has a bounded size."""
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    length = rows.agg(F.sqrt(F.max(square))).first()[0] or 0.0
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    tree = grow(_matrix(sample.column("vector")).astype(float), length)
    placed = stored(rows.mapInArrow(_placed(tree), "id long, label long, vector array<long>, leaf int"), "placed-vectors")
    measured = placed.mapInArrow(_ranges(tree), "node long, point long, branch long, least double, most double")
    for r in measured.groupBy("node", "point", "branch").agg(F.min("least"), F.max("most")).toArrow().to_pylist():
        tree.ranges[r["node"]][r["point"], r["branch"]] = r["min(least)"], r["max(most)"]
    return tree, placed


def _routed(tree: Tree, home: bool):
    """Each anchor with the leaves it must look in: its own (``home``), or all others that
    may hold rows with a score in any of its windows."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = tree.lifted(_matrix(batch.column("vector")).astype(float), anchors=True)
            own = tree.place(points)
            if home:
                yield batch.append_column("leaf", pa.array(own))
                continue
            low, high = (_matrix(batch.column(c)).astype(float) for c in ("low", "high"))
            ring = (points**2).sum(1) + tree.length**2
            near, far = (np.sqrt(np.maximum(ring - 2 * s, 0)) for s in (high.max(1), low.min(1)))
            for leaf, rows in tree.reached(points, near, far):
                rows = np.sort(rows[own[rows] != leaf])
                if rows.size:
                    yield batch.take(pa.array(rows)).append_column("leaf", pa.array(np.full(len(rows), leaf, np.int32)))

    return route


def _exact(count: int, same: bool):
    """The first ``count`` rows of a block in every window of every anchor."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            own, vectors = _matrix(anchors.column("vector")), _matrix(rows.column("vector"))
            if np.abs(own).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * own.shape[1] < 2**53:
                scores = (own.astype(float) @ vectors.T.astype(float)).astype(np.int64)
            else:
                scores = own @ vectors.T
            ids, anchor_ids = rows.column("id").to_numpy(), anchors.column("anchor").to_numpy()
            fits = (anchors.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()) == same
            fits &= anchor_ids[:, None] != ids
            low, high = _matrix(anchors.column("low")), _matrix(anchors.column("high"))
            for window in range(low.shape[1]):
                a, b = np.nonzero(fits & (scores >= low[:, window, None]) & (scores <= high[:, window, None]))
                score = scores[a, b]
                order = np.lexsort((ids[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                place = np.arange(len(a)) - np.searchsorted(a, a)
                top = place < count
                found.append((anchor_ids[a[top]], np.full(top.sum(), window), ids[b[top]], score[top]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "window", "id", "score"])

    return compare


def _compared(routed: DataFrame, placed: DataFrame, count: int, same: bool) -> DataFrame:
    """Anchors against the rows of their leaves, a block of either at a time."""
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    chunks = routed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("chunks"))
    sizes = stored(blocks.join(chunks, "leaf"), "leaf-sizes")

    def spread(df: DataFrame, name: str, own: str, other: str, others: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        mine = F.pmod(F.xxhash64(F.lit(own), name), F.col(f"{own}s")).alias(own)
        return df.join(F.broadcast(sizes), "leaf").select(*df.columns, mine, F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other))

    keys = ["leaf", "block", "chunk"]
    left = spread(routed, "anchor", "chunk", "block", "blocks").groupBy(*keys)
    right = spread(placed, "id", "block", "chunk", "chunks").groupBy(*keys)
    return left.cogroup(right).applyInArrow(_exact(count, same), "anchor long, window long, id long, score long")


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def first_in_windows(anchors: DataFrame, tree: Tree, placed: DataFrame, count: int, same: bool) -> DataFrame:
    """The ``count`` rows of highest score in every window ``low[i]..high[i]`` of each
    anchor, among rows of the same label or of other labels: ``(anchor, window, rank, id,
    score)``, ties by id.

    An anchor looks in its own leaf first. What it finds there raises the lower ends of its
    windows, which rules out more of the other leaves."""
    columns = "anchor long, label long, vector array<long>, low array<long>, high array<long>"
    home = anchors.mapInArrow(_routed(tree, home=True), f"{columns}, leaf int")
    first = stored(_ranked(_compared(home, placed, count, same), count), "own-leaf")
    full = first.where(F.col("rank") == count).groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least"))
    raised = F.transform("low", lambda x, i: F.greatest(x, F.coalesce(F.try_element_at("least", i.cast("long")), x)))
    narrowed = anchors.join(full, "anchor", "left").select("anchor", "label", "vector", raised.alias("low"), "high")
    away = stored(narrowed.mapInArrow(_routed(tree, home=False), f"{columns}, leaf int"), "routed-anchors")
    return stored(_ranked(first.drop("rank").unionByName(_compared(away, placed, count, same)), count), "first-in-windows")


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``rows`` has ``id``, ``label`` and ``vector``; ``is_anchor`` is a condition on them.
    Components count as ``floor(scale * x)``, and a row's score is its inner product with
    the anchor, so results are exact. An anchor's positives are its ``positives`` best
    other rows of the same label. Its negatives for a positive are the ``negatives`` best
    rows of other labels whose score lies within ``window`` per cent of the positive's.
    Ties go to the smaller id. One row per anchor, positive and negative: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, a label or a vector, and those with a NULL, NaN or infinite
    component take no part. Shorter vectors count as filled up with zeros. An id that
    stands twice is two rows, never partners of each other, and one anchor: the lesser by
    label and vector. Scores must fit 63 bits.
    """
    number = F.col("vector").cast("array<double>")
    sound = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(number, lambda x: F.floor(x * scale).cast("long"))
    given = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    kept = given.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), sound.alias("sound"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    kept = stored(kept.where("sound").drop("sound"), "vectors")
    width = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    even = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width).alias("vector")
    tree, placed = index(kept.select("id", "label", even))

    def asked(low: Column, high: Column) -> list[Column]:
        return [low.cast("array<long>").alias("low"), high.cast("array<long>").alias("high")]

    chosen = kept.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = chosen.select(F.col("id").alias("anchor"), "row.*").select("anchor", "label", even)
    everything = anchors.select("*", *asked(F.array(F.lit(-ANY)), F.array(F.lit(ANY))))
    best = first_in_windows(everything, tree, placed, positives, same=True)
    near = best.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores"))
    # Ends of the window as whole numbers, rounded inwards.
    floor = F.transform("scores", lambda s: F.ceil(s * window[0] / F.lit(100).cast("decimal(3,0)")))
    roof = F.transform("scores", lambda s: F.floor(s * window[1] / F.lit(100).cast("decimal(3,0)")))
    padded = [F.concat(x, F.array_repeat(F.lit(end).cast("long"), positives - F.size("scores"))) for x, end in ((floor.cast("array<long>"), ANY), (roof.cast("array<long>"), -ANY))]
    hard = first_in_windows(anchors.join(near, "anchor").select("anchor", "label", "vector", *asked(*padded)), tree, placed, negatives, same=False)
    named = best.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(named, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
