"""Top-k and ranking operators that never funnel an unbounded input into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; the numbering window then sees only those ``k`` rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_by_value(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """``rank`` = 1 + number of rows with a strictly larger ``value`` (ties share).

    Computed from the histogram of distinct values, which is far smaller than the
    input (a count column has at most about sqrt(2 * total) distinct values): a
    running sum over that histogram gives each value's rank, joined back on the value."""
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # The window runs over distinct values only.
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(ranks, value, "left")
