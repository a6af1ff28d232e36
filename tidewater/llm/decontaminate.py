"""Find benchmark passages in training documents, tolerating substituted words.

Fixed masks look at six words of a stretch and ignore the ones between (spaced seeds).
For any stretch of ``WINDOW`` words with at most ``WINDOW - AGREE`` words changed, one
of the two masks lies on unchanged words somewhere in it, so a join on the hashes of
the masked words finds every such stretch. Each hit is then verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import carried, row_key, stored

MASKS = ("11101011", "110100111")
WINDOW = 13
AGREE = 11
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(words: Column) -> Column:
    """Hash of the masked words at every word, all of the first mask before the second's."""

    def masked(mask: str) -> Column:
        seen = [k for k, c in enumerate(mask) if c == "1"]
        return F.transform(words, lambda _, i: F.xxhash64(F.lit(len(mask)), *[F.get(words, i + k) for k in seen]))

    return F.concat(*[masked(mask) for mask in MASKS])


def _exploded(df: DataFrame, name: str, at: str) -> DataFrame:
    """One row per seed of ``words`` with the position of its first word."""
    seeded = df.select(name, F.size("words").alias("n"), _seeds(F.col("words")).alias("seeds"))
    # The outer form keeps Spark from adding a filter that would compute the seeds twice.
    spread = seeded.select(name, "n", F.posexplode_outer("seeds").alias(at, "seed"))
    return spread.select(name, "seed", (F.col(at) % F.col("n")).alias(at))


def _places(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Verified places of benchmark items: the row's ``key`` and ``doc_id``, ``item_ids``,
    ``word`` and, for each word of the item, whether it is ``equal`` (1 or 0)."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("item_words")).where(F.size("item_words") >= len(MASKS[0]))
    texts = stored(
        items.groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids"), F.xxhash64("item_words").alias("item")),
        "benchmark-items",
    )
    seeds = stored(_exploded(texts.withColumnRenamed("item_words", "words"), "item", "item_at").distinct(), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    words = docs.select("doc_id", row_key().alias("key"), _words(F.col("text")).alias("words"))
    hits = stored(
        _exploded(words, "key", "doc_at")
        .join(seeds, "seed")
        .select("key", "item", (F.col("doc_at") - F.col("item_at")).alias("word"))
        .distinct(),
        "benchmark-hits",
    )
    equal = F.transform("item_words", lambda w, j: (F.coalesce(F.get("words", F.col("word") + j) == w, F.lit(False))).cast("int"))
    width = F.least(F.lit(WINDOW), F.size("equal"))
    needed = F.when(width == WINDOW, AGREE).otherwise(width)
    dense = F.exists(
        F.sequence(F.lit(1), F.size("equal") - width + 1),
        lambda i: F.aggregate(F.slice("equal", i, width), F.lit(0), lambda s, x: s + x) >= needed,
    )
    placed = stored(hits.join(texts, "item").join(words, "key").select("key", "doc_id", "item_ids", "word", equal.alias("equal")), "benchmark-places")
    return placed.where(dense)


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    One row per ``doc_id`` and ``item_id`` with ``word`` (position in the document's
    words where the item would begin) and ``n_equal`` (item words standing at their
    place). An item is found where 11 of 13 successive words agree. Items of 8 to 12
    words must agree in every word; shorter or NULL items are never found. NULL texts
    hold nothing; repeated rows give equal rows once.

    Hashes of the benchmark are broadcast while there are at most a million of them;
    a larger benchmark joins by shuffling.
    """
    total = F.aggregate("equal", F.lit(0), lambda s, x: s + x)
    return (
        _places(docs, benchmark)
        .select("doc_id", F.explode("item_ids").alias("item_id"), "word", total.alias("n_equal"))
        .groupBy("doc_id", "item_id")
        .agg(F.min("word").alias("word"), F.max("n_equal").alias("n_equal"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.
    Each row is judged by its own text, also where ids are NULL or repeated."""
    found = stored(_places(docs, benchmark).select("key").distinct(), "contaminated")
    return carried(docs).join(found, "key", "left_anti").select("row.*")
