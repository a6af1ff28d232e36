"""Running totals and order statistics over large inputs without a global window.

A window with no ``partitionBy`` moves every row into one task. Here rows are first
collapsed to distinct ordering values with their counts, those are cut into range
buckets, each bucket is summed in its own task, and per-bucket offsets (one row per
bucket) are added back. A single value holding a third of all rows is one row after
the first aggregate, so hot values cannot skew the buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_dir


def running_totals(
    counts: DataFrame,
    order_col: str,
    measures: list[str],
    group: list[str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``cum_<m>``: the sum of ``m`` over all rows of the same ``group`` whose
    ``order_col`` comes at or before this row's (one row per distinct value expected).

    The bucketed rows are stored once and read twice (for the sums and for the rows), so
    both reads see the same buckets. There are as many buckets as shuffle partitions."""
    group = group or []
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    spark, path = counts.sparkSession, run_dir(counts.sparkSession, "buckets")
    spread = counts.repartitionByRange(*[F.col(g) for g in group], order)
    spread.withColumn("_bucket", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    inner = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for m in measures:
        ranged = ranged.withColumn(f"_in_{m}", F.sum(m).over(inner))
    totals = ranged.groupBy(*group, "_bucket").agg(*[F.sum(m).alias(f"_bt_{m}") for m in measures])
    # One row per bucket: this window is bounded by the bucket count.
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_bucket", *[F.coalesce(F.sum(f"_bt_{m}").over(before), F.lit(0)).alias(f"_off_{m}") for m in measures]
    )
    out = ranged.join(F.broadcast(offsets), [*group, "_bucket"])
    for m in measures:
        out = out.withColumn(f"cum_{m}", F.col(f"_off_{m}") + F.col(f"_in_{m}"))
    return out.drop("_bucket", *[f"_in_{m}" for m in measures], *[f"_off_{m}" for m in measures])


def exact_quantiles(long: DataFrame, group: str, value: str, qs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position ``(n-1)*q``, 0-based), per ``group``, NULL values ignored.

    Input is long: one row per (group, value). Output: ``group``, ``n`` and ``q<i>``
    for each requested quantile."""
    vals = long.where(F.col(value).isNotNull())
    counts = vals.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    cum = running_totals(counts, value, ["c"], group=[group])
    n = counts.groupBy(group).agg(F.sum("c").alias("n"))
    cum = cum.join(F.broadcast(n), group)
    aggs = []
    for i, q in enumerate(qs):
        pos = (F.col("n") - 1) * F.lit(q)
        lo = F.floor(pos)
        # value at 0-based rank r = smallest value whose cumulative count exceeds r
        aggs.append(F.min(F.when(F.col("cum_c") > lo, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("cum_c") > lo + 1, F.col(value))).alias(f"_hi{i}"))
        aggs.append(F.first(pos - lo).alias(f"_fr{i}"))
    stats = cum.groupBy(group, "n").agg(*aggs)
    cols = [group, "n"]
    for i in range(len(qs)):
        hi = F.coalesce(F.col(f"_hi{i}"), F.col(f"_lo{i}"))
        cols.append((F.col(f"_lo{i}") + (hi - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"q{i}"))
    return stats.select(*cols)


def global_row_number(df: DataFrame, order_col: str, name: str = "row_no") -> DataFrame:
    """1-based position by a unique ``order_col`` over the whole frame, computed with
    range buckets and broadcast offsets instead of one global window."""
    one = df.withColumn("_one", F.lit(1))
    out = running_totals(one, order_col, ["_one"])
    return out.withColumnRenamed("cum__one", name).drop("_one")
