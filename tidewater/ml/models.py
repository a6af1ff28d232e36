"""Model fitting on Spark: census income features, regularised logistic regression,
an approximate RBF-kernel classifier, full-batch gradient descent, least squares,
tree sweeps, forests and stratified cross-validation.

Only model parameters and bounded summaries reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tidewater.ml import trees
from tidewater.ml.metrics import regression_metrics
from tidewater.operators.windows import running_totals
from tidewater.session import run_dir

CENSUS_NUMERIC = ["age", "schooling_num", "capital_gain", "capital_loss", "hours_per_week"]
CENSUS_CATEGORICAL = ["workclass", "schooling", "marital_status", "occupation", "relationship", "sex", "native_country"]
HOUSING_FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup", "latitude", "longitude"]
PARALLEL_FITS = 4


def income_label(col: str = "income") -> F.Column:
    return (F.col(col) == ">50K").cast("int")


def categorical_stages(cols: list[str], prefix: str = "oh_") -> list:
    """Index each category (sorted values, unseen kept) and one-hot it with every level."""
    idx = StringIndexer(
        inputCols=cols, outputCols=[f"ix_{c}" for c in cols], stringOrderType="alphabetAsc", handleInvalid="keep"
    )
    ohe = OneHotEncoder(
        inputCols=[f"ix_{c}" for c in cols], outputCols=[f"{prefix}{c}" for c in cols], dropLast=False,
        handleInvalid="keep",
    )
    return [idx, ohe]


def scaling_stage(train: DataFrame, cols: list[str]) -> SQLTransformer:
    """Adds ``<column>_z``, scaled by the mean and population deviation of ``train``.
    The statistics are part of the stage, so a saved pipeline scales new rows alike."""
    stats = train.select(*[f(c) for c in cols for f in (F.avg, F.stddev_pop)]).first()
    numbers = ["double(NULL)" if x is None else f"double('{x}')" for x in stats]
    scaled = [f"try_divide(`{c}` - {m}, {s}) AS `{c}_z`" for c, m, s in zip(cols, numbers[::2], numbers[1::2])]
    return SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__")


def census_features(train: DataFrame, df: DataFrame, scale_all: bool = False) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Scaled numeric columns (training statistics) plus one-hot categories, as a
    ``features`` vector. With ``scale_all`` the assembled vector is also centred and
    scaled with training statistics. Returns the fitted pipeline, which takes unscaled
    rows, and both frames."""
    assembler = VectorAssembler(
        inputCols=[f"{c}_z" for c in CENSUS_NUMERIC] + [f"oh_{c}" for c in CENSUS_CATEGORICAL],
        outputCol="raw_features" if scale_all else "features",
        handleInvalid="keep",
    )
    stages = [scaling_stage(train, CENSUS_NUMERIC), *categorical_stages(CENSUS_CATEGORICAL), assembler]
    model = Pipeline(stages=stages).fit(train)
    tr_f, al_f = model.transform(train), model.transform(df)
    if scale_all:
        tr_f, al_f = _scale_vectors(tr_f, al_f, "raw_features", "features")
    return model, tr_f, al_f


def _scale_vectors(train: DataFrame, df: DataFrame, inp: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Centre and scale each vector slot with the training mean and population deviation."""
    arr = vector_to_array(F.col(inp))
    stats = train.select(arr.alias("a")).select(F.posexplode("a").alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("s")
    )
    rows = sorted(stats.collect())  # one row per feature slot
    means = F.array(*[F.lit(float(r["m"])) for r in rows])
    sds = F.array(*[F.lit(float(r["s"]) if r["s"] else 1.0) for r in rows])

    def scale(frame: DataFrame) -> DataFrame:
        a = vector_to_array(F.col(inp))
        z = F.transform(a, lambda v, i: (v - F.get(means, i)) / F.get(sds, i))
        return frame.withColumn(out, array_to_vector(z))

    return scale(train), scale(df)


def logistic(
    reg_c: float, n: int, l1: bool = False, features: str = "features", label: str = "label", intercept: bool = True
) -> LogisticRegression:
    """Logistic regression whose objective matches ``0.5*|w|^2 + C*sum(loss)`` (L2) or
    ``|w|_1 + C*sum(loss)`` (L1): Spark minimises the mean loss plus ``regParam``
    times the penalty, so ``regParam = 1 / (C n)``."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=1.0 / (reg_c * max(n, 1)),
        elasticNetParam=1.0 if l1 else 0.0,
        standardization=False,
        fitIntercept=intercept,
        maxIter=100,
        tol=1e-6,
    )


def positive_probability(pred: DataFrame) -> F.Column:
    return F.get(vector_to_array(F.col("probability")), 1)


# ---------------------------------------------------------------- kernel classifier


def random_fourier(dim: int, components: int, gamma: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and phases whose cosine features approximate exp(-gamma |x - y|^2)
    (Rahimi and Recht, 2007)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return w, b


def fourier_features(df: DataFrame, inp: str, out: str, w: np.ndarray, b: np.ndarray) -> DataFrame:
    """Map a vector column to ``sqrt(2/D) cos(W x + b)`` in Arrow batches."""
    scale = math.sqrt(2.0 / w.shape[0])

    @pandas_udf("array<double>")
    def rff(xs: pd.Series) -> pd.Series:
        x = np.stack(xs.to_numpy())
        z = scale * np.cos(x @ w.T + b)
        return pd.Series(list(z))

    return df.withColumn(out, array_to_vector(rff(vector_to_array(F.col(inp)))))


def fit_kernel_svm(train: DataFrame, components: int = 300, seed: int = 0, reg: float = 1e-4):
    """Approximate RBF-kernel support vector classifier: random Fourier features with
    gamma = 1 / features, then a linear SVM. Returns a scoring function."""
    dim = len(train.select("features").first()["features"])
    w, b = random_fourier(dim, components, 1.0 / dim, seed)
    svm = LinearSVC(featuresCol="rff", labelCol="label", regParam=reg, maxIter=200, standardization=False)
    model = svm.fit(fourier_features(train, "features", "rff", w, b))

    def score(df: DataFrame) -> DataFrame:
        pred = model.transform(fourier_features(df, "features", "rff", w, b))
        return pred.withColumn("score", F.get(vector_to_array(F.col("rawPrediction")), 1))

    return score


# ---------------------------------------------------------------- gradient descent


def gradient_descent_logistic(
    df: DataFrame,
    cols: list[str],
    label: str,
    alpha: float = 0.25,
    iterations: int = 500,
    start: float = 1.0,
    local_limit: int = 1_000_000,
) -> list[tuple[int, float, list[float]]]:
    """Full-batch descent without intercept; returns (step, log loss, weights used).

    Rows sharing a feature vector are first collapsed on Spark into (x, rows,
    positives), an exact rewrite of every sum the descent needs. When the distinct
    vectors are few (integer-valued features have a bounded domain) the steps run on
    that summary with numpy; otherwise every step is one Spark aggregate over the
    checkpointed summary and only the weights travel to the driver."""
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("npos"))
    grouped = grouped.checkpoint()
    distinct = grouped.count()
    if distinct <= local_limit:
        rows = grouped.collect()  # bounded by local_limit distinct vectors
        x = np.array([[r[c] for c in cols] for r in rows], dtype=float).reshape(len(rows), len(cols))
        n = np.array([r["n"] for r in rows], dtype=float)
        pos = np.array([r["npos"] for r in rows], dtype=float)
        return _descend_local(x, n, pos, alpha, iterations, start)
    grouped.cache()
    total = grouped.agg(F.sum("n")).first()[0]
    wts = [start] * len(cols)
    out = []
    for step in range(iterations):
        margin = sum(F.col(c) * F.lit(wv) for c, wv in zip(cols, wts))
        h = 1.0 / (1.0 + F.exp(-margin))
        loss = -(F.col("npos") * F.log(h) + (F.col("n") - F.col("npos")) * F.log(1.0 - h))
        resid = F.col("n") * h - F.col("npos")
        row = grouped.agg(F.sum(loss).alias("loss"), *[F.sum(resid * F.col(c)).alias(c) for c in cols]).first()
        out.append((step, row["loss"] / total, list(wts)))
        wts = [wv - alpha * 2.0 * row[c] / total for wv, c in zip(wts, cols)]
    grouped.unpersist()
    return out


def _descend_local(x, n, pos, alpha, iterations, start):
    total = n.sum()
    w = np.full(x.shape[1], float(start))
    out = []
    with np.errstate(divide="ignore", invalid="ignore"):
        for step in range(iterations):
            h = 1.0 / (1.0 + np.exp(-(x @ w)))
            loss = -(pos * np.log(h) + (n - pos) * np.log(1.0 - h)).sum() / total
            out.append((step, float(loss), [float(v) for v in w]))
            grad = x.T @ (n * h - pos)
            w = w - alpha * 2.0 * grad / total
    return out


# ---------------------------------------------------------------- regression


def fit_least_squares(train: DataFrame, cols: list[str], label: str):
    """Ordinary least squares with an intercept (normal equations, no penalty)."""
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0, standardization=False)
    return Pipeline(stages=[assembler, lr]).fit(train)


def split_metrics(model, frames: dict[str, DataFrame], label: str) -> DataFrame:
    """One metrics row (split, rows, rmse, r2) per named frame."""
    out = None
    for name, frame in frames.items():
        pred = model.transform(frame).select(F.col(label).alias("label"), "prediction")
        m = regression_metrics(pred).select(F.lit(name).alias("split"), "rows", "rmse", "r2")
        out = m if out is None else out.unionByName(m)
    return out


def scores_by_depth(tree, rows: DataFrame, label: str, deepest: int) -> list[float]:
    """r2 on ``rows`` of a fitted tree that is cut off at depth 1, 2, ... ``deepest``.

    Trees grow level by level, so a tree cut off at a depth is the one that a fit with this
    greatest depth gives. Every node keeps the mean of its rows, which a cut one predicts;
    one pass over the rows notes the error at each depth on the way down."""
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "tree")
    tree.save(path)
    threshold = F.get("split.leftCategoriesOrThreshold", F.lit(0))
    stored = spark.read.parquet(f"{path}/data").select("id", "prediction", "leftChild", "rightChild", "split.featureIndex", threshold.alias("threshold"))
    # The model itself lives on the driver, so its table of nodes fits there too.
    nodes = stored.orderBy("id").toArrow()
    shared = spark.sparkContext.broadcast([nodes.column(c).to_numpy() for c in nodes.column_names[1:]])

    def errors(batches):
        prediction, left, right, feature, split = shared.value
        found = np.zeros(deepest)
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                y, at = batch.column("y").to_numpy(), np.zeros(batch.num_rows, np.int64)
                for depth in range(deepest):
                    below = np.where(x[np.arange(len(at)), feature[at]] <= split[at], left[at], right[at])
                    at = np.where(left[at] < 0, at, below)
                    found[depth] += ((y - prediction[at]) ** 2).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(deepest)), pa.array(found)], ["depth", "sse"])

    narrow = rows.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"))
    sums = narrow.mapInArrow(errors, "depth long, sse double").groupBy("depth").agg(F.sum("sse").alias("sse")).orderBy("depth").collect()
    total = rows.agg(F.var_pop(label) * F.count("*")).first()[0]
    return [1 - r["sse"] / total for r in sums]


def tree_sweep(fit: DataFrame, valid: DataFrame, cols: list[str], label: str, max_value: int = 40):
    """Validation r2 of regression trees for minimum leaf size 1..max at full depth,
    then depth 1..max with the best leaf size; first best wins. Depths beyond 30 are
    NULL. The trees of all leaf sizes grow side by side and are scored at every depth."""
    fit, valid = fit.cache(), valid.cache()
    deepest = 30
    scores = trees.sweep(fit, valid, cols, label, list(range(1, max_value + 1)), deepest)
    leaf_scores = scores[:, -1].tolist()
    best_leaf = 1 + int(np.argmax(leaf_scores))
    depths = list(range(1, max_value + 1))
    reached = scores[best_leaf - 1, 1 : max_value + 1].tolist()
    depth_scores = reached + [None] * (max_value - len(reached))
    valid_depths = [(d, s) for d, s in zip(depths, depth_scores) if s is not None]
    best_depth = max(valid_depths, key=lambda t: (t[1], -t[0]))[0]
    rows = [("min_leaf", v, s, v == best_leaf) for v, s in zip(range(1, max_value + 1), leaf_scores)]
    rows += [("max_depth", d, s, d == best_depth) for d, s in zip(depths, depth_scores)]
    fit.unpersist()
    valid.unpersist()
    return rows, best_leaf, best_depth


def fit_tree(train: DataFrame, cols: list[str], label: str, leaf: int, depth: int) -> trees.GrownTree:
    return trees.fit(train, cols, label, leaf, depth)


def top_levels(tree: trees.GrownTree, levels: int = 2) -> str:
    """The split lines of the first ``levels`` levels of a tree (each level is indented one
    more space, the first by two)."""
    return "\n".join(tree.top_splits(levels))


# ---------------------------------------------------------------- forests


def fit_forest(train: DataFrame, label: str, depth: int, trees: int = 100, seed: int = 0):
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, seed=seed)
    return rf.fit(train)


# ---------------------------------------------------------------- cross-validation


def stratified_folds(df: DataFrame, id_col: str, label: str, folds: int = 5) -> DataFrame:
    """``fold`` = (rank of the id within its class, from 0) mod folds, plus 1.

    Ranks come from range-bucketed running totals per class, not a window holding a
    whole class in one task."""
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_totals(ones, id_col, ["_one"], group=[label])
    return ranked.withColumn("fold", (F.pmod(F.col("cum__one") - 1, F.lit(folds)) + 1).cast("int")).drop("_one", "cum__one")


def cross_validated_accuracy(
    df: DataFrame, make_model, folds: int = 5, label: str = "label"
) -> list[tuple[int, int, int, float]]:
    """(fold, rows, positives, accuracy) for each held-out fold; ``make_model(train)``
    returns a function that adds ``prediction`` to a frame."""

    def one(k: int):
        train, test = df.where(F.col("fold") != k), df.where(F.col("fold") == k)
        pred = make_model(train)(test)
        row = pred.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(label) == 1).alias("pos"),
            F.avg((F.col(label) == F.col("prediction")).cast("double")).alias("acc"),
        ).first()
        return k, int(row["rows"]), int(row["pos"]), row["acc"]

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(one, range(1, folds + 1)))


def _newton_step(gradient: np.ndarray, curvature: np.ndarray, w: np.ndarray, l1: bool) -> np.ndarray:
    """Where the penalised second-order model of the loss around ``w`` is least. The last
    weight is the intercept, which has no penalty."""
    curvature = curvature + 1e-9 * np.trace(curvature) * np.eye(len(w)) + 1e-12 * np.eye(len(w))
    if not l1:
        penalty = np.diag(np.r_[np.ones(len(w) - 1), 0.0])
        return w - np.linalg.solve(curvature + penalty, gradient + penalty @ w)
    new, size = w.copy(), np.r_[np.ones(len(w) - 1), 0.0]
    for _ in range(10_000):
        before = new.copy()
        for j in range(len(w)):
            pull = curvature[j, j] * new[j] - gradient[j] - curvature[j] @ (new - w)
            new[j] = np.sign(pull) * max(abs(pull) - size[j], 0.0) / curvature[j, j]
        if np.abs(new - before).max() < 1e-10:
            break
    return new


def subset_accuracies(
    df: DataFrame, subsets: list[list[str]], label: str = "label", reg_c: float = 1.0, folds: int = 5, l1: bool = False, steps: int = 100
) -> list[float]:
    """Mean accuracy over the folds of ``df`` (column ``fold``) of a logistic model on each of
    ``subsets``, with the objective of :func:`logistic`.

    The models of all subsets and folds are fitted together by Newton's method: one pass over
    the rows sums slopes and curvatures for all of them, and only these sums reach the driver.
    The same pass counts the hits on the held-out rows."""
    cols = sorted({c for s in subsets for c in s})
    width, fits = len(cols) + 1, [(s, k) for s in subsets for k in range(1, folds + 1)]
    used = [np.array([cols.index(c) for c in s] + [width - 1]) for s, _ in fits]
    held_out = np.array([k for _, k in fits])
    rows = df.where(F.col(label).isNotNull()).select(F.array(*[F.col(c).cast("double") for c in cols]).alias("x"), F.col(label).cast("double").alias("y"), "fold")

    def sums(weights: np.ndarray) -> tuple[np.ndarray, ...]:
        shapes = [(width, len(fits)), (width * width, len(fits)), (3, len(fits))]

        def of_part(batches):
            total = [np.zeros(s) for s in shapes]
            for batch in batches:
                if batch.num_rows:
                    x = np.c_[batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1), np.ones(batch.num_rows)]
                    y, test = batch.column("y").to_numpy()[:, None], batch.column("fold").to_numpy()[:, None] == held_out
                    margin = x @ weights.T
                    p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                    total[0] += x.T @ np.where(test, 0, p - y)
                    total[1] += (x[:, :, None] * x[:, None]).reshape(len(x), -1).T @ np.where(test, 0, p * (1 - p))
                    loss = np.where(test, 0, np.logaddexp(0, margin) - y * margin)
                    total[2] += [loss.sum(0), test.sum(0), (test & ((margin > 0) == y)).sum(0)]
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([t.ravel() for t in total])])], ["sums"])

        parts = rows.mapInArrow(of_part, "sums array<double>").collect()  # one short row per task
        flat = np.sum([p["sums"] for p in parts], axis=0)
        return [part.reshape(s) for part, s in zip(np.split(flat, np.cumsum([math.prod(s) for s in shapes])[:-1]), shapes)]

    def penalty(w: np.ndarray) -> float:
        return np.abs(w[:-1]).sum() if l1 else (w[:-1] ** 2).sum() / 2

    weights = np.zeros((len(fits), width))
    settled, least = weights.copy(), np.full(len(fits), np.inf)
    for _ in range(steps):
        slopes, curvatures, (losses, tested, hits) = sums(weights)
        moving = False
        for i, own in enumerate(used):
            w, cost = weights[i, own], reg_c * losses[i] + penalty(weights[i, own])
            if cost > least[i] + 1e-9 * abs(least[i]):  # too far: halfway back
                weights[i], moving = (weights[i] + settled[i]) / 2, True
                continue
            settled[i], least[i] = weights[i], cost
            slope, curvature = reg_c * slopes[own, i], reg_c * curvatures[:, i].reshape(width, width)[np.ix_(own, own)]
            new = _newton_step(slope, curvature, w, l1)
            gain = -(slope @ (new - w) + (new - w) @ curvature @ (new - w) / 2 + penalty(new) - penalty(w))
            if gain > 1e-9 * (1 + cost):
                weights[i, own], moving = new, True
        if not moving:
            break
    accuracy = np.divide(hits, tested, out=np.full(len(fits), np.nan), where=tested > 0).reshape(len(subsets), folds)
    return [float(a) for a in np.nanmean(accuracy, axis=1)]
