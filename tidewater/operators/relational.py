"""Join-shaped operators: lookups, last-event joins, term classification, left joins
with defaults, and positional pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup(table: DataFrame, key: str, requested: list, fields: list[str]) -> DataFrame:
    """One row per distinct requested key: ``found`` and the stored fields (NULL when
    absent). The requested keys drive a left join, so a missing key is a row too."""
    key_type = dict(table.dtypes)[key]
    wanted = table.sparkSession.createDataFrame([(k,) for k in dict.fromkeys(requested)], f"{key} {key_type}")
    found = table.select(key, *fields).withColumn("_found", F.lit(True))
    out = wanted.join(found, key, "left")
    return out.select(key, F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *fields)


def last_by_user_join(
    visits: DataFrame,
    purchases: DataFrame,
    user: str = "user_id",
    order: tuple[str, ...] = ("hit_ts", "hit_id"),
    value: str = "category",
) -> DataFrame:
    """Visits of users whose last purchase (by ``order``) has a non-empty ``value``.

    Purchases collapse to one row per user with a partial aggregate before the join,
    so the join key's hot users meet a single row on the purchase side."""
    last = purchases.groupBy(user).agg(F.max_by(F.col(value), F.struct(*[F.col(o) for o in order])).alias(value))
    last = last.where(F.col(value).isNotNull() & (F.col(value) != ""))
    return visits.drop(value).join(last, user, "inner").select(user, F.col("traffic_source").alias("source"), value)


def classify_by_terms(
    df: DataFrame, col: str, labelled_terms: list[tuple[str, list[str]]], out: str, default: str = "undefined"
) -> DataFrame:
    """Label of the first entry whose terms occur in ``col`` (case-sensitive
    substring), else ``default``. A short term list compiles to one ``when`` chain."""
    c = F.col(col)
    expr: Column | None = None
    for label, terms in labelled_terms:
        hit = None
        for t in terms:
            cond = F.instr(c, F.lit(t)) > 0
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return df.withColumn(out, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def left_join_fill(base: DataFrame, other: DataFrame, on: list[str], fill: dict) -> DataFrame:
    """Every base row kept; missing measures from ``other`` take their defaults."""
    return base.join(other, on, "left").fillna(fill)


def latest_before(rows: DataFrame, is_source: Column, key: str, time: str, tie: str, value: str, span: str = "hour") -> DataFrame:
    """The rows that are not sources, each with ``latest``: a struct with the ``value`` of the
    last source row of the same ``key`` at or before its ``time``, ties to the larger
    ``tie``; NULL without one.

    A key may hold a large share of all rows. Its rows are therefore searched one ``span`` of
    time at a time, and what a span ends with is handed on by one row per key and span."""
    value_of = F.when(is_source, F.struct(value))
    marked = rows.withColumn("_span", F.date_trunc(span, time)).withColumn("_source", value_of)
    ends = marked.groupBy(key, "_span").agg(F.max_by("_source", F.when(is_source, F.struct(time, tie))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, "_span", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    # At the same time sources stand first, so they count for the rows beside them.
    within = Window.partitionBy(key, "_span").orderBy(time, F.when(is_source, 0).otherwise(1), tie).rowsBetween(Window.unboundedPreceding, 0)
    found = marked.withColumn("_own", F.last("_source", ignorenulls=True).over(within)).where(~is_source)
    out = found.join(ends, [key, "_span"], "left").withColumn("latest", F.coalesce("_own", "_carried"))
    return out.select(*rows.columns, "latest")


def locate_members(items: DataFrame, key: str, containers: DataFrame, container: str, members: str, order: str) -> DataFrame:
    """Each item with the first container (by ``order``) whose ``members`` array holds
    its key, else NULL. The arrays are exploded and reduced to one row per member
    before the join, so an item meets one candidate row."""
    exploded = containers.select(F.col(container), F.col(order).alias("_order"), F.explode(members).alias(key))
    first = exploded.groupBy(key).agg(F.min_by(F.col(container), F.col("_order")).alias(container))
    return items.join(first, key, "left")


def pair_by_rank(left: DataFrame, right: DataFrame, left_order: str, right_order: str) -> DataFrame:
    """Sort both sides and pair rows by position (``pos`` from 1); no pairs at all
    when the sides differ in size. Positions come from range-bucketed running counts,
    not a global window; ``*_order`` must be unique within each side."""
    from tidewater.operators.windows import global_row_number

    same_size = left.count() == right.count()
    lp = global_row_number(left, left_order, "pos")
    rp = global_row_number(right, right_order, "pos")
    lp = lp.select("pos", *[F.col(c).alias(f"left_{c}") for c in left.columns])
    rp = rp.select("pos", *[F.col(c).alias(f"right_{c}") for c in right.columns])
    paired = lp.join(rp, "pos")
    return paired if same_size else paired.where(F.lit(False))


def align_columns(left: DataFrame, right: DataFrame, id_col: str) -> DataFrame:
    """Side-by-side columns of two projections of the same rows, matched on an id."""
    return left.join(right, id_col, "inner")


def stack_and_sum(frames: list[DataFrame], key: str) -> DataFrame:
    """Union of frames with different measure columns, summed per key; a measure that
    is missing everywhere for a key sums to 0."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    measures = [c for c in out.columns if c != key]
    return out.groupBy(key).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
