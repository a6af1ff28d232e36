"""Feature selection, each returning ``(feature, score, selected)`` (forward selection
returns the chosen order)."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.ml import models
from tidewater.ml.prep import standardize
from tidewater.operators.aggregates import correlation_pairs, unpivot
from tidewater.operators.relational import align_columns

SELECTION_FEATURES = ["age", "schooling_num", "capital_gain", "capital_loss", "hours_per_week", "is_male", "is_married"]
TASK_ROWS = 1_000_000


def census_selection_frame(people: DataFrame) -> DataFrame:
    """Census rows with the numeric features, two 0/1 flags and the income label."""
    return people.select(
        "person_id",
        "income",
        *[F.col(c).cast("double") for c in models.CENSUS_NUMERIC],
        (F.col("sex") == "Male").cast("double").alias("is_male"),
        (F.col("marital_status") == "Married-civ-spouse").cast("double").alias("is_married"),
        models.income_label().alias("label"),
    )


def _rows(spark, rows, score_type="double") -> DataFrame:
    return spark.createDataFrame(rows, f"feature string, score {score_type}, selected boolean")


def by_correlation(df: DataFrame, cols: list[str], label: str, min_abs: float = 0.3) -> DataFrame:
    """|Pearson correlation with the label| of at least ``min_abs``."""
    corr = correlation_pairs(df, cols + [label]).where((F.col("col_b") == label) & (F.col("col_a") != label))
    return corr.select(
        F.col("col_a").alias("feature"),
        F.abs("corr").alias("score"),
        F.coalesce(F.abs("corr") >= min_abs, F.lit(False)).alias("selected"),
    )


def by_variance(df: DataFrame, cols: list[str], threshold: float = 1.2) -> DataFrame:
    """Population variance strictly above ``threshold`` (NaN read as NULL)."""
    long = unpivot(df, cols, "feature", "v")
    v = long.groupBy("feature").agg(F.var_pop("v").alias("score"))
    return v.select("feature", "score", F.coalesce(F.col("score") > threshold, F.lit(False)).alias("selected"))


def by_anova(df: DataFrame, cols: list[str], label: str, k: int = 5) -> DataFrame:
    """One-way ANOVA F per feature against the label's classes; top ``k`` selected,
    ties to the earlier feature. Per-class moments come from one grouped aggregate."""
    long = unpivot(df, cols, "feature", "v", keep=[label]).select("feature", F.col(label).alias("cls"), "v")
    long = long.where(F.col("v").isNotNull())
    g = long.groupBy("feature", "cls").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"), F.var_pop("v").alias("vp")
    )
    rows = g.collect()  # one row per feature and class
    stats: dict[str, list] = {}
    for r in rows:
        stats.setdefault(r["feature"], []).append((r["n"], r["m"], r["vp"]))
    scores = {}
    for f in cols:
        groups = stats.get(f, [])
        n = sum(x[0] for x in groups)
        kk = len(groups)
        if n == 0 or kk < 2 or n - kk <= 0:
            scores[f] = None
            continue
        mean = sum(x[0] * x[1] for x in groups) / n
        between = sum(x[0] * (x[1] - mean) ** 2 for x in groups)
        within = sum(x[0] * x[2] for x in groups)
        scores[f] = None if within == 0 else (between / (kk - 1)) / (within / (n - kk))
    order = sorted([f for f in cols if scores[f] is not None], key=lambda f: (-scores[f], cols.index(f)))
    chosen = set(order[:k])
    return _rows(df.sparkSession, [(f, scores[f], f in chosen) for f in cols])


def _scaled(df: DataFrame, cols: list[str]) -> DataFrame:
    """``<c>_z``: each column standardised over all rows, 0 where it is constant."""
    return standardize(df, df, cols).fillna(0.0, [f"{c}_z" for c in cols])


def _in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in as few partitions as keep all cores busy with at most ``TASK_ROWS`` rows each:
    fits read it dozens of times, and every task costs time of its own."""
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS)))


def by_l1(df: DataFrame, cols: list[str], label: str = "label", reg_c: float = 1.0) -> DataFrame:
    """Non-zero coefficients of an L1 logistic model on features standardised over all rows."""
    z = _scaled(df, cols)
    feats = VectorAssembler(inputCols=[f"{c}_z" for c in cols], outputCol="features").transform(z)
    model = models.logistic(reg_c, feats.count(), l1=True, label=label).fit(feats)
    coef = model.coefficients.toArray()
    return _rows(df.sparkSession, [(f, float(abs(c)), bool(abs(c) > 1e-5)) for f, c in zip(cols, coef)])


def by_importance(df: DataFrame, cols: list[str], label: str = "label", minimum: float = 0.02) -> DataFrame:
    """Impurity importance in a depth-5 random forest; at least ``minimum`` selected."""
    feats = VectorAssembler(inputCols=cols, outputCol="features").transform(df)
    model = models.fit_forest(feats, label, depth=5)
    imp = model.featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    return _rows(df.sparkSession, [(f, float(v) / total, bool(v / total >= minimum)) for f, v in zip(cols, imp)])


def forward(df: DataFrame, cols: list[str], label: str = "label", reg_c: float = 1.0, folds: int = 5, rounds: int | None = None) -> DataFrame:
    """Greedy forward selection by mean 5-fold accuracy of an L1 logistic model, up to
    half the features; folds as in stratified cross-validation."""
    rounds = rounds if rounds is not None else len(cols) // 2
    z = _scaled(df, cols)
    z = models.stratified_folds(z, "person_id", label, folds).select("fold", label, *[f"{c}_z" for c in cols])
    z = _in_few_tasks(z, df.count()).cache()
    chosen: list[str] = []
    out = []
    for r in range(1, rounds + 1):
        candidates = [c for c in cols if c not in chosen]
        sets = [[f"{f}_z" for f in [*chosen, c]] for c in candidates]
        scores = models.subset_accuracies(z, sets, label, reg_c, folds, l1=True)
        best = max(range(len(candidates)), key=lambda i: (scores[i], -cols.index(candidates[i])))
        chosen.append(candidates[best])
        out.append((r, candidates[best], scores[best]))
    z.unpersist()
    return df.sparkSession.createDataFrame(out, "round int, feature string, accuracy double")


def compare(df: DataFrame, cols: list[str], label: str, group: str, id_col: str = "person_id") -> DataFrame:
    """Every way of selecting among ``cols``, and using all (``none``), by the mean five-fold
    accuracy of one logistic model on the selected features. ``label`` is the 0/1 outcome and
    ``group`` its class name, by which the variance test splits the rows.

    Features are scaled over all rows (0 where constant) and lined up with the labels by id.
    Methods that agree on the features share one fit. A method that selects nothing has no
    score. One row per method: ``method``, ``features``, ``features_count``, ``score``."""
    scaled = _scaled(df, cols).select(id_col, *[F.col(f"{c}_z").alias(c) for c in cols])
    lined_up = align_columns(scaled, df.select(id_col, label), id_col)
    folded = _in_few_tasks(models.stratified_folds(lined_up, id_col, label), df.count()).cache()
    selections = {
        "correlation": by_correlation(folded, cols, label),
        "variance": by_variance(df, cols),
        "anova": by_anova(df, cols, group),
        "l1": by_l1(df, cols, label),
        "importance": by_importance(df, cols, label),
        "forward": forward(df, cols, label),
    }
    chosen = {"none": sorted(cols)}
    for method, found in selections.items():
        kept = found.where("selected") if "selected" in found.columns else found
        chosen[method] = sorted(r["feature"] for r in kept.select("feature").collect())
    distinct = sorted({tuple(features) for features in chosen.values() if features})
    scores = {(): None, **dict(zip(distinct, models.subset_accuracies(folded, [list(d) for d in distinct], label)))}
    folded.unpersist()
    rows = [(method, features, len(features), scores[tuple(features)]) for method, features in chosen.items()]
    return df.sparkSession.createDataFrame(rows, "method string, features array<string>, features_count int, score double")
