"""Aggregate operators: token counts, shares, histograms, box statistics, kernel
density, correlation matrices and column profiles.

Each is a small number of aggregate passes; only bounded summaries (one row per
column, bin or grid point) are ever joined back or broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import finite
from tidewater.operators.windows import exact_quantiles


def word_counts(df: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """Tokens split on a literal separator, empty tokens dropped, counted as written."""
    tokens = df.select(F.explode(F.split(F.col(col), _literal_regex(sep))).alias("token"))
    return tokens.where(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def _literal_regex(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def counts_with_share(df: DataFrame, key, count_name: str, share_name: str, scale: float = 1.0, places=None) -> DataFrame:
    """Rows per key with the share of all counted rows (the total is one value)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("_total"))
    share = F.try_divide(F.col(count_name).cast("double") * F.lit(scale), F.col("_total").cast("double"))
    if places is not None:
        share = F.round(share, places)
    return attach(counts, total).select(*counts.columns, share.alias(share_name))


def attach(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row summary (a total, a range) to every row.

    The summary is one row by construction, so broadcasting it is always safe."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(single_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def unpivot(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value", keep=()) -> DataFrame:
    """Long form (keep..., name, value) of the listed numeric columns, NaN as NULL."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(cols)}, {pairs}) AS ({name}, {value})")
    return long.withColumn(value, finite(value))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin also holds max; all bins listed."""
    vals = df.select(finite(col).alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = attach(vals, rng).select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    grid = grid.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per column."""
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    q = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # One row per column in q: broadcast back to the values.
    stats = long.join(F.broadcast(q), "column_name").groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("low_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("high_whisker"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers"),
    )
    return q.join(stats, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "low_whisker", "high_whisker", "outliers"
    )


def kernel_density(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's bandwidth.

    The grid has a fixed number of points: each value is paired with every grid
    point inside its task (an array per row, not a join) and summed per point."""
    vals = df.select(finite(col).alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    js = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = attach(vals, st).select(
        "n", "h", "lo", "hi",
        F.posexplode(
            F.transform(js, lambda j: F.exp(-0.5 * F.pow((F.col("lo") + j * step - F.col("v")) / F.col("h"), 2)))
        ).alias("j", "k"),
    )
    dens = contrib.groupBy("j").agg(
        F.sum("k").alias("ks"), F.first("n").alias("n"), F.first("h").alias("h"), F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
    )
    return dens.select(
        F.col("j").cast("int").alias("j"),
        (F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("x"),
        (F.col("ks") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present
    (NaN counts as missing); NULL with fewer than two such rows or a constant column.

    Values are first shifted by their column means (one small aggregate), which keeps
    the sums below free of cancellation. Each row then yields one (pair, x, y) entry
    per unordered pair, summed per pair with map-side partial aggregation, so the
    shuffle holds one row per pair and task whatever the row count."""
    shift = df.agg(*[F.avg(finite(c)).alias(c) for c in cols]).first()  # one row
    vals = {c: finite(c) - F.lit(float(shift[c] if shift[c] is not None else 0.0)) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), vals[a].alias("x"), vals[b].alias("y")) for a, b in pairs]
    )
    long = df.select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    sums = long.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    n = F.col("n").cast("double")
    mx, my = F.col("sx") / n, F.col("sy") / n
    vx = F.col("sxx") / n - mx * mx
    vy = F.col("syy") / n - my * my
    cov = F.col("sxy") / n - mx * my
    # A constant column leaves only rounding noise in its variance.
    varies = (vx > F.col("sxx") / n * 1e-12) & (vy > F.col("syy") / n * 1e-12)
    corr = F.when((F.col("n") >= 2) & varies, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(cov / F.sqrt(vx * vy)))
    stats = sums.select("a", "b", corr.alias("corr"))
    grid = df.sparkSession.createDataFrame(
        [(a, b) for a in cols for b in cols], "col_a string, col_b string"
    )
    key_a = F.when(F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("col_a")) <= F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("col_b")), F.col("col_a")).otherwise(F.col("col_b"))
    key_b = F.when(key_a == F.col("col_a"), F.col("col_b")).otherwise(F.col("col_a"))
    keyed = grid.select("col_a", "col_b", key_a.alias("a"), key_b.alias("b"))
    return keyed.join(F.broadcast(stats), ["a", "b"], "left").select("col_a", "col_b", "corr")


def profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Type, non-null count, mean, sample deviation, min, exact quartiles and max."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = unpivot(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    type_rows = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    out = basic.join(q, "column_name", "left")
    return out.select(
        "column_name",
        type_rows[F.col("column_name")].alias("data_type"),
        "non_null",
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def filtered_total(df: DataFrame, predicate, value: str) -> DataFrame:
    """Sum of the non-negative ``value`` over rows matching ``predicate``; 0 when none."""
    rows = df.where(predicate & (F.col(value) >= 0))
    return rows.agg(F.coalesce(F.sum(value), F.lit(0)).alias("total"))


def component_totals(df: DataFrame, items: str, multiplier=1) -> DataFrame:
    """Quantities of (name, quantity, unit) items over all rows' item arrays, summed
    per name and unit and multiplied; the name gets an upper-case first letter only."""
    flat = df.select(F.inline(items))
    name = F.concat(F.upper(F.substring("name", 1, 1)), F.substring("name", 2, 1 << 30))
    return flat.groupBy(name.alias("name"), "unit").agg((F.sum("quantity") * F.lit(multiplier)).alias("quantity"))


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Values seen more than once, ascending, with their count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1).orderBy(col)
