"""Users with similar ratings by cosine similarity, and what they would recommend."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_dir

BLOCK_USERS = 4000
BLOCK_ITEMS = 1024
BLOCK_ROWS = 256
BATCH_PRODUCTS = 1 << 21
DENSE_SHARE = 0.02
PLACES = 9


def latest_ratings(ratings: DataFrame, user="user_id", item="movie_id", value="rating", ts="rated_at") -> DataFrame:
    """One value per (user, item): the latest non-NULL rating, ties to the larger."""
    return (
        ratings.where(F.col(value).isNotNull())
        .groupBy(user, item)
        .agg(F.max_by(F.col(value), F.struct(F.col(ts), F.col(value))).alias("r"))
    )


def most_similar(ratings: DataFrame, probes: list[int], user="user_id", item="movie_id") -> DataFrame:
    """For each probe user, the other user with the highest cosine similarity of
    rating vectors (absent items are 0), ties to the smaller user id.

    Only items the probe rated can contribute to a dot product, so every user's
    ratings are joined to the probes' rows on the item (the probe side is the probes'
    own ratings, a small input) and summed per (probe, user). Users sharing no item
    score 0; the smallest such user id is the fallback when no user scores above 0."""
    vec = latest_ratings(ratings, user=user, item=item)
    norms = vec.groupBy(user).agg(F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm"))
    probe_ids = ratings.sparkSession.createDataFrame([(int(p),) for p in probes], "probe_user_id bigint")
    probe_vec = vec.join(probe_ids, vec[user] == probe_ids["probe_user_id"]).select(
        "probe_user_id", F.col(item).alias("_item"), F.col("r").alias("pr")
    )
    dots = (
        vec.join(probe_vec, vec[item] == probe_vec["_item"])
        .where(F.col(user) != F.col("probe_user_id"))
        .groupBy("probe_user_id", user)
        .agg(F.sum(F.col("r") * F.col("pr")).alias("dot"))
        .where(F.col("dot") > 0)  # others score 0 at most, as do users with only zero ratings
    )
    probe_norm = norms.select(F.col(user).alias("probe_user_id"), F.col("norm").alias("pnorm"))
    scored = dots.join(norms, user).join(probe_norm, "probe_user_id").select(
        "probe_user_id", user, (F.col("dot") / (F.col("pnorm") * F.col("norm"))).alias("sim")
    )
    best = scored.groupBy("probe_user_id").agg(
        F.max_by(F.col(user), F.struct(F.col("sim"), -F.col(user))).alias("u"), F.max("sim").alias("s")
    )
    # Fallback: the smallest other user with a non-zero vector (it scores 0).
    # Two ids reach the driver: enough to skip the probe itself.
    smallest = [r[0] for r in norms.where(F.col("norm") > 0).select(user).orderBy(user).limit(2).collect()]
    other = F.lit(None).cast("bigint")
    if smallest:
        second = F.lit(smallest[1] if len(smallest) > 1 else None).cast("bigint")
        other = F.when(F.col("probe_user_id") == F.lit(smallest[0]), second).otherwise(F.lit(smallest[0]))
    out = probe_ids.join(best, "probe_user_id", "left").join(probe_norm, "probe_user_id", "left")
    usable = F.coalesce(F.col("pnorm") > 0, F.lit(False))
    return out.select(
        "probe_user_id",
        F.when(usable, F.coalesce(F.col("u"), other)).cast("bigint").alias("similar_user_id"),
        F.when(usable & F.col("u").isNotNull(), F.col("s"))
        .when(usable & other.isNotNull(), F.lit(0.0))
        .cast("double")
        .alias("similarity"),
    )


def _product(left: tuple, right: tuple, shape: tuple[int, int]) -> np.ndarray:
    """``left`` times ``right`` transposed, both as arrays of row, column and value.

    A column that most rows fill is multiplied as part of a dense matrix; of the others only
    the values that meet are."""
    out = np.zeros(shape)
    order = np.argsort(right[1], kind="stable")
    other, ranked, weight = (a[order] for a in right)
    columns, first, count = np.unique(ranked, return_index=True, return_counts=True)
    here = np.isin(left[1], columns)
    row, value, at = left[0][here], left[2][here], np.searchsorted(columns, left[1][here])
    full = np.bincount(at, minlength=len(columns)) * count > DENSE_SHARE * out.size
    hot, place = np.flatnonzero(full), np.repeat(np.arange(len(columns)), count)
    for start in range(0, len(hot), BLOCK_ITEMS):
        some = hot[start : start + BLOCK_ITEMS]
        dense = []
        for size, (r, c, v) in zip(shape, ((row, at, value), (other, place, weight))):
            kept = np.isin(c, some)
            matrix = np.zeros((size, len(some)))
            np.add.at(matrix, (r[kept], np.searchsorted(some, c[kept])), v[kept])
            dense.append(matrix)
        out += dense[0] @ dense[1].T
    row, value, at = row[~full[at]], value[~full[at]], at[~full[at]]
    total = np.cumsum(count[at])
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, BATCH_PRODUCTS), side="right")
    for low, high in zip(cuts, [*cuts[1:], len(at)]):
        n = count[at[low:high]]
        which = np.repeat(np.arange(low, high), n)
        met = np.arange(n.sum()) + np.repeat(first[at[low:high]] - np.cumsum(n) + n, n)
        np.add.at(out.reshape(-1), row[which] * shape[1] + other[met], value[which] * weight[met])
    return out


def _best_of_rows(scores: np.ndarray, k: int):
    """Row and column of the ``k`` highest scores above 0 of every row, after rounding; ties
    go to the earlier column."""
    for start in range(0, len(scores), BLOCK_ROWS):
        rounded = np.round(scores[start : start + BLOCK_ROWS], PLACES)
        least = np.partition(rounded, -k, 1)[:, -k, None] if rounded.shape[1] > k else 0
        row, column = np.nonzero((rounded >= least) & (rounded > 0))
        order = np.lexsort((column, -rounded[row, column], row))
        row, column = row[order], column[order]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield row[top] + start, column[top]


def _blocks(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
    """Into how many blocks to deal two sides of so many ids and rows: two blocks hold at most
    twice ``BLOCK_USERS`` ids, and as few rows as possible are copied."""
    found = []
    for rows in range(1, 4 * -(-left[0] // BLOCK_USERS) + 2):
        room = 2 * BLOCK_USERS - -(-left[0] // rows)
        if room > 0:
            columns = max(1, -(-right[0] // room))
            found.append((left[1] * columns + right[1] * rows, rows, columns))
    return min(found)[1:]


def best_products(left: DataFrame, right: DataFrame, without: DataFrame, k: int, only_new: bool = False) -> DataFrame:
    """For every ``id`` of ``left`` the ``k`` ids of ``right`` with the highest dot product
    above 0, as ``id``, ``other``, ``score`` and ``rank``.

    Both have one row ``(id, item, value)`` per value that is not 0. The pairs ``(id, other)``
    of ``without`` take no part, nor with ``only_new`` do ids of ``right`` that have the left id
    among their items. Products are compared after rounding to nine decimals, ties go to the
    smaller id.

    Each side is dealt into blocks of about ``BLOCK_USERS`` ids and every pair of blocks is one
    product of sparse matrices, of which the best ``k`` of each row leave the task. So pairs
    are never written, whatever the number of ids that share an item. Where ``right`` is
    ``left``, a product serves the ids of both blocks, so half the pairs of blocks suffice."""
    same = right is left

    def best(pair: pa.Table) -> pa.Table:
        side, first, second, value = (pair.column(c).to_numpy() for c in ("side", "first", "second", "value"))
        one_block = same and pair.column("low")[0] == pair.column("high")[0]
        rows, columns = side == 0, side == (0 if one_block else 1)
        ids, row = np.unique(first[rows], return_inverse=True)
        others, column = np.unique(first[columns], return_inverse=True)
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

        def choose(ids: np.ndarray, others: np.ndarray, scores: np.ndarray, right_rows: np.ndarray, left_out: np.ndarray) -> None:
            a, b = first[left_out], second[left_out]
            if only_new:
                a, b = np.append(a, second[right_rows]), np.append(b, first[right_rows])
            known = np.isin(a, ids) & np.isin(b, others)
            at = np.searchsorted(ids, a[known]), np.searchsorted(others, b[known])
            before, scores[at] = scores[at], 0
            found.extend((ids[r], others[c], scores[r, c]) for r, c in _best_of_rows(scores, k))
            scores[at] = before

        if len(ids) and len(others):
            scores = _product((row, second[rows], value[rows]), (column, second[columns], value[columns]), (len(ids), len(others)))
            choose(ids, others, scores, columns, side == 2)
            if same and not one_block:
                choose(others, ids, scores.T, rows, side == 3)
        return pa.table(dict(zip(("id", "other", "score"), map(np.concatenate, zip(*found)))))

    def block(name: str, blocks: int):
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def size(values: DataFrame) -> tuple[int, int]:
        return tuple(values.groupBy("id").count().agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first())

    if same:
        blocks = max(1, -(-size(left)[0] // BLOCK_USERS))
        own, other = F.col("own"), F.col("beside")
        place = [F.least(own, other).alias("low"), F.greatest(own, other).alias("high")]
        dealt = left.select("*", block("id", blocks).alias("own"), every(blocks).alias("beside"))
        known = without.select("*", block("id", blocks).alias("own"), block("other", blocks).alias("beside"))
        # The smaller block gives the rows of a product, the larger one its columns.
        parts = [
            dealt.select((own > other).cast("int").alias("side"), F.col("id").alias("first"), F.col("item").alias("second"), "value", *place),
            known.select((own > other).cast("int") + 2, "id", "other", F.lit(0.0), *place),
        ]
    else:
        rows, columns = _blocks(size(left), size(right))
        parts = [
            left.select(F.lit(0).alias("side"), F.col("id").alias("first"), F.col("item").alias("second"), "value", block("id", rows).alias("low"), every(columns).alias("high")),
            right.select(F.lit(1), "id", "item", "value", every(rows), block("id", columns)),
            without.select(F.lit(2), "id", "other", F.lit(0.0), block("id", rows), block("other", columns)),
        ]
    near = reduce(DataFrame.union, parts).groupBy("low", "high").applyInArrow(best, "id long, other long, score double")
    order = Window.partitionBy("id").orderBy(F.round("score", PLACES).desc(), "other")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_users(vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` other users with the highest cosine similarity above 0 of every user.

    ``vectors`` has one row ``(user_id, movie_id, r)`` per user and item. Similarities are
    compared after rounding to nine decimals, ties go to the smaller id. Returns
    ``(user_id, neighbour, similarity)``."""
    rated = vectors.where("r != 0")
    norms = rated.groupBy("user_id").agg(F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm"))
    scaled = rated.join(norms, "user_id").select(F.col("user_id").alias("id"), F.col("movie_id").alias("item"), (F.col("r") / F.col("norm")).alias("value"))
    itself = norms.select(F.col("user_id").alias("id"), F.col("user_id").alias("other"))
    near = best_products(scaled, scaled, itself, k)
    return near.select(F.col("id").alias("user_id"), F.col("other").alias("neighbour"), F.col("score").alias("similarity"))


def recommend(ratings: DataFrame, items: DataFrame, neighbours: int = 20, n: int = 10) -> DataFrame:
    """For every user the ``n`` rows of ``items`` that they have not rated and that their
    ``neighbours`` most similar users rated highest, as ``user_id``, ``rank``, ``score`` and
    the columns of ``items``.

    An item's score is the sum of similarity times rating over the neighbours who rated it;
    only scores above 0 count, ties go to the smaller ``movie_id``. NULL, NaN and infinite
    ratings are ignored, as are those without a user or an item, and of a user's ratings of an
    item the latest counts. A user without neighbours gets no row. ``items`` has one row per
    ``movie_id``."""
    spark, path = ratings.sparkSession, run_dir(ratings.sparkSession, "rating-vectors")
    finite = ratings.where(F.abs("rating") < float("inf")).dropna(subset=["user_id", "movie_id"])
    latest_ratings(finite).write.parquet(path)
    vectors = spark.read.parquet(path)
    nearest_users(vectors, neighbours).write.parquet(f"{path}-near")
    near = spark.read.parquet(f"{path}-near").select(F.col("user_id").alias("id"), F.col("neighbour").alias("item"), F.col("similarity").alias("value"))
    # An item's score is the product of the user's similarities and the item's ratings.
    liked = vectors.where("r != 0").join(items.select("movie_id"), "movie_id")
    liked = liked.select(F.col("movie_id").alias("id"), F.col("user_id").alias("item"), F.col("r").alias("value"))
    # All other ratings are among the liked, by which a user's own items are known.
    seen = vectors.where("r = 0").select(F.col("user_id").alias("id"), F.col("movie_id").alias("other"))
    top = best_products(near, liked, seen, n, only_new=True)
    found = top.select(F.col("id").alias("user_id"), "rank", F.col("other").alias("movie_id"), F.round("score", PLACES).alias("score"))
    return found.join(items, "movie_id")
