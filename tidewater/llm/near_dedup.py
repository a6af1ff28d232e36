"""Near-duplicate documents from MinHash signatures joined on their coordinates.

A signature has ``COORDINATES`` numbers; two texts agree on each with the probability of
their shingles' similarity. Texts are posted under every (coordinate, value) pair. Texts
that agree on at least ``matches`` coordinates must also meet under one of the rarest
``COORDINATES - matches + 1`` pairs of either, so each text is looked for only there and
frequent pairs are skipped. Texts that meet form clusters; inside a cluster, pairs with
enough matches are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import carried, row_key, slices, stored, utf8
from tidewater.llm.words import mix, shingles
from tidewater.operators.graph import connected_components

COORDINATES = 48
MISSED = 1 / 50_000
BATCH_BYTES = 2 << 20
BLOCK_SHINGLES = 2_000_000
_FACTORS = np.random.default_rng(11).integers(1, 2**63, (COORDINATES, 2), np.uint64) | np.uint64(1)


def required_matches(similarity: float) -> int:
    """The most coordinates that may be asked for so that a pair of exactly this similarity
    is missed at most ``MISSED`` of the time."""
    missed = 0.0
    for k in range(COORDINATES):
        missed += math.comb(COORDINATES, k) * similarity**k * (1 - similarity) ** (COORDINATES - k)
        if missed > MISSED:
            return max(k, 1)
    return COORDINATES


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates per non-empty set: the smallest of its hashes under each factor.

    All 64 bits are kept. The smallest hash of a large set starts with many zeros, so its
    upper half alone would be shared by unrelated texts."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((flat ^ b) * a, starts) for a, b in _FACTORS], 1)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row: its set's size, ``body`` (hash of the whole set) and signature; the last
    two are NULL for a text without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            sets = shingles(*utf8(batch.column("text")), width)
            sizes = np.array([len(s) for s in sets])
            bodies = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
            full = np.flatnonzero(sizes)
            coordinates = iter(_signatures([sets[i] for i in full]).view(np.int64)) if len(full) else iter(())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(bodies.view(np.int64), mask=sizes == 0),
                    pa.array([next(coordinates) if n else None for n in sizes], pa.list_(pa.int64())),
                ],
                ["doc_id", "key", "n_shingles", "body", "signature"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"), "text")
    return rows.mapInArrow(sketch, "doc_id long, key long, n_shingles long, body long, signature array<long>")


def _clusters(bodies: DataFrame, matches: int) -> DataFrame:
    """Texts that meet under one of their rarest coordinate-value pairs: ``(node, component)``."""
    posted = bodies.select("body", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    rare = (
        posted.join(shared, ["coordinate", "value"])
        .groupBy("body")
        .agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("pairs"))
        .where(F.size("pairs") >= matches)
    )
    looked_for = stored(
        rare.select("body", F.explode(F.slice("pairs", F.lit(1), F.size("pairs") - matches + 1)).alias("p")).select(
            "body", "p.coordinate", "p.value"
        ),
        "rare-pairs",
    )
    hubs = looked_for.groupBy("coordinate", "value").agg(F.min("body").alias("hub"))
    met = looked_for.join(hubs, ["coordinate", "value"]).where("hub != body").select(F.col("hub").alias("src"), F.col("body").alias("dst"))
    met = stored(met.distinct(), "meetings")
    nodes = met.select(F.col("src").alias("node")).union(met.select("dst"))
    return connected_components(nodes, met)


def _links(similarity: float):
    """Links that join all texts of one cluster (or of two of its blocks) which are
    connected by similar pairs: a spanning forest, so copies do not give all pairs."""
    matches = required_matches(similarity)

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= round(100 * similarity) * (len(a) + len(b) - both)

    def link(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table.column("body").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes, marks = np.array([len(s) for s in sets]), _signatures(sets)
        group, found = np.arange(len(nodes)), []
        for i in range(len(nodes) - 1):
            rest = slice(i + 1, None)
            near = (group[rest] != group[i]) & (np.minimum(sizes[rest], sizes[i]) >= similarity * np.maximum(sizes[rest], sizes[i]) - 1)
            if not near.any():
                continue
            near &= (marks[rest] == marks[i]).sum(1) >= matches
            for j in (np.flatnonzero(near) + i + 1).tolist():
                if group[j] != group[i] and similar(sets[i], sets[j]):
                    found.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
            if (group == group[0]).all():
                break
        src, dst = zip(*found) if found else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return link


def components(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents connected by pairs whose sets of distinct ``width``-word
    shingles have at least this Jaccard similarity (A-Z lower-cased).

    One row per input row: ``doc_id``, ``key`` (see ``rows.row_key``), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``keeper`` (the key of the
    row that stands for the group). A text with fewer words is one shingle; a NULL or
    blank text has none and stays alone. A group in which every id is NULL has a NULL
    ``component_id``.

    Texts with equal sets are one node. A pair exactly at the threshold of 0.8 is missed by
    its signatures about once in 76,000 times, at 0.85 once in 131,000. Large clusters are
    compared in blocks, every block with every other.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            found = shingles(*utf8(batch.column("text")), width)
            columns = [batch.column("component"), batch.column("body"), pa.array([len(s) for s in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([s.tobytes() for s in found], pa.binary())], ["component", "body", "size", "shingles"]
            )

    sketches = stored(_sketches(docs, width), "sketches")
    bodies = sketches.where("body is not null").groupBy("body").agg(
        F.min("key").alias("key"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")
    )
    clusters = _clusters(bodies, required_matches(similarity))
    members = stored(clusters.join(bodies.select(F.col("body").alias("node"), "key", "size"), "node"), "cluster-members")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Members grow with the corpus, so this join shuffles at every size.
    wanted = members.select("key", "component", F.col("node").alias("body")).hint("merge")
    texts = docs.select(row_key().alias("key"), "text").join(wanted, "key")
    loaded = texts.select("component", "body", "text").mapInArrow(sets, "component long, body long, size long, shingles binary")
    own = F.pmod("body", "blocks").cast("int")
    placed = (
        loaded.join(blocks, "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least(own, "other"))
        .withColumn("high", F.greatest(own, "other"))
    )
    links = stored(
        placed.select("component", "low", "high", "body", "shingles")
        .groupBy("component", "low", "high")
        .applyInArrow(_links(similarity), "src long, dst long"),
        "near-links",
    )
    linked = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)
    named = sketches.drop("signature").join(linked.withColumnRenamed("node", "body"), "body", "left")
    named = named.withColumn("component", F.coalesce("component", "body", "key"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    keepers = named.groupBy("component").agg(F.min(order).alias("first"))
    return named.join(keepers, "component").select(
        "doc_id", "key", "n_shingles", F.col("first.doc_id").alias("component_id"), F.col("first.key").alias("keeper")
    )


def without_near_copies(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group, with all its columns; repeated rows stay once."""
    keepers = components(docs, width, similarity).select(F.col("keeper").alias("key")).distinct()
    return carried(docs).join(stored(keepers, "keepers"), "key").dropDuplicates(["key"]).select("row.*")
