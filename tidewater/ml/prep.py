"""Feature preparation: seeded splits, scaling with training statistics, one-hot and
label codes, two-sigma outlier flags.

Statistics are single-row aggregates attached to every row; level tables hold one row
per distinct category value. Neither grows with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.aggregates import attach

SPLIT_BUCKETS = 1_000_000


def split_of(id_col: str, seed: int = 0, test: float = 0.2) -> Column:
    """'test' for about ``test`` of the ids, else 'train'.

    The draw is a hash of (seed, id), so it depends on nothing but those two: the
    same seed gives the same split however the rows are partitioned or ordered."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(SPLIT_BUCKETS)) / F.lit(float(SPLIT_BUCKETS))
    return F.when(u < F.lit(test), F.lit("test")).otherwise(F.lit("train"))


def standardize(train: DataFrame, df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """``(x - mean) / std`` with mean and population deviation of ``train`` only;
    NULL where the deviation is 0."""
    stats = train.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]
    )
    out = attach(df, stats)
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}")))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def level_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, code, size): each column's distinct non-NULL values in
    code-point order, numbered from 0. The numbering window runs over distinct values."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    levels = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    levels = levels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    return levels.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int"))


def one_hot_long(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """One row per (id, column): level count, the value's level index and a 0/1
    vector with one slot per level; a NULL value has no index and all zeros."""
    levels = level_table(df, cols)
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.selectExpr(id_col, f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    sizes = levels.select("column_name", "size").distinct()
    out = long.join(levels.select("column_name", "value", "code"), ["column_name", "value"], "left").join(
        sizes, "column_name", "left"
    )
    size = F.coalesce(F.col("size"), F.lit(0))
    vector = F.transform(
        F.sequence(F.lit(0), size - 1), lambda i: F.when(i == F.col("code"), F.lit(1)).otherwise(F.lit(0))
    )
    vector = F.when(size > 0, vector).otherwise(F.array().cast("array<int>"))
    return out.select(
        id_col, "column_name", size.cast("int").alias("size"), F.col("code").alias("level_index"), vector.alias("vector")
    )


def sigma_bounds(df: DataFrame, cols: list[str], k: float = 2.0) -> DataFrame:
    """One row: ``<c>_lo`` and ``<c>_hi`` = mean -/+ k sample deviations."""
    aggs = []
    for c in cols:
        aggs += [
            (F.avg(c) - k * F.stddev_samp(c)).alias(f"{c}_lo"),
            (F.avg(c) + k * F.stddev_samp(c)).alias(f"{c}_hi"),
        ]
    return df.agg(*aggs)


def flag_outliers(df: DataFrame, bounds: DataFrame, cols: list[str], flag: str = "is_outlier") -> DataFrame:
    """Flag rows with any value strictly outside its column's bounds."""
    out = attach(df, bounds)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce((F.col(c) < F.col(f"{c}_lo")) | (F.col(c) > F.col(f"{c}_hi")), F.lit(False))
    return out.withColumn(flag, cond).drop(*[f"{c}_{s}" for c in cols for s in ("lo", "hi")])


def group_shares(flagged: DataFrame, group: str, flag: str, all_label: str = "all") -> DataFrame:
    """Rows and flagged rows per group plus an all-rows line; shares are the ratio
    rounded to 2 places, then times 100."""
    per = flagged.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(flag)).alias("outliers"))
    total = per.agg(F.sum("rows").alias("rows"), F.sum("outliers").alias("outliers"))
    lines = per.unionByName(total.select(F.lit(all_label).alias(group), "rows", "outliers"))
    tot = total.select(F.col("outliers").alias("_all"))
    out = attach(lines, tot)
    return out.select(
        group,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("outliers").cast("bigint").alias("outliers"),
        (F.round(F.try_divide(F.col("outliers").cast("double"), F.col("rows").cast("double")), 2) * 100).alias("pct_of_group"),
        (F.round(F.try_divide(F.col("outliers").cast("double"), F.col("_all").cast("double")), 2) * 100).alias("pct_of_total"),
    )

