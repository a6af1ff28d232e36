"""Models, metrics and clustering: brute-force checks on small inputs and acceptance
bounds on the stored tables."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.ml import  models, prep, selection
from tidewater.operators.windows import exact_quantiles, running_totals
from tidewater.plans import census, housing


def _scored(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(n)]
    rows += [(1, 0.5), (0, 0.5), (1, None)]  # ties and a missing score
    return rows, spark.createDataFrame(rows, "label int, score double")


def test_exact_quantiles_and_running_totals(spark):
    rng = random.Random(5)
    vals = [float(rng.randint(0, 30)) for _ in range(500)] + [7.0] * 300  # a hot value
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", 1.0), ("a", None)], "g string, v double")
    q = {r.g: r for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for i, p in enumerate([0.25, 0.5, 0.75]):
        assert abs(q["a"][f"q{i}"] - float(np.percentile(vals, p * 100))) < 1e-12
        assert q["b"][f"q{i}"] == 1.0
    counts = df.where("v is not null").groupBy("g", "v").count()
    cum = {(r.g, r.v): r.cum_count for r in running_totals(counts, "v", ["count"], group=["g"]).collect()}
    for v in set(vals):
        assert cum[("a", v)] == sum(1 for x in vals if x <= v)


def test_split_is_stable_and_sized(spark, sf001):
    people = spark.read.parquet(os.path.join(sf001, "census_people.parquet"))
    a = people.select("person_id", prep.split_of("person_id", 0).alias("s"))
    b = people.repartition(13).select("person_id", prep.split_of("person_id", 0).alias("s"))
    assert a.exceptAll(b).count() == 0
    n = people.count()
    test = a.where("s = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    other = people.select("person_id", prep.split_of("person_id", 1).alias("s"))
    assert a.exceptAll(other).count() > 0


def test_stratified_folds_brute_force(spark, sf001):
    people = spark.read.parquet(os.path.join(sf001, "census_people.parquet")).withColumn("label", models.income_label())
    got = {r.person_id: r.fold for r in models.stratified_folds(people, "person_id", "label").collect()}
    rows = sorted((r.label, r.person_id) for r in people.select("label", "person_id").collect())
    for lab in (0, 1):
        ids = [p for l, p in rows if l == lab]
        for rank, pid in enumerate(ids):
            assert got[pid] == rank % 5 + 1


def test_gradient_descent_matches_numpy(spark, sf001):
    out = census.logistic_gradient_descent(spark, sf001, iterations=3).orderBy("step").collect()
    people = spark.read.parquet(os.path.join(sf001, "census_people.parquet")).toPandas()
    x = people[["age", "schooling_num", "hours_per_week"]].to_numpy(dtype=float)
    x = (x - x.mean(0)) / x.std(0)
    y = (people["income"] == ">50K").to_numpy(dtype=float)
    w = np.ones(3)
    for step in range(3):
        h = 1 / (1 + np.exp(-(x @ w)))
        loss = -np.mean(y * np.log(h) + (1 - y) * np.log(1 - h))
        assert abs(out[step].log_loss - loss) < 1e-9
        assert np.allclose([out[step].w_age, out[step].w_schooling_num, out[step].w_hours_per_week], w, atol=1e-9)
        w = w - 0.25 * 2 * x.T @ (h - y) / len(y)


def test_least_squares_is_optimal(spark, sf001):
    got = {r.split: r for r in housing.housing_value_regression(spark, sf001).collect()}
    df = housing._complete(spark, sf001).where("split = 'train'").toPandas()
    x = np.column_stack([np.ones(len(df))] + [df[c].to_numpy() for c in housing.FEATURES])
    y = df["med_house_val"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert abs(got["train"].r2 - r2) < 1e-6
    assert got["train"].rows == len(df)


def test_saved_income_model_scores_stored_rows(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    scored = census.census_income_classifier(spark, sf001, str(tmp_path / "model"))
    people = spark.read.parquet(os.path.join(sf001, "census_people.parquet"))
    again = PipelineModel.load(str(tmp_path / "model")).transform(people)
    again = {r.person_id: r.p for r in again.select("person_id", models.positive_probability(again).alias("p")).collect()}
    want = {r.person_id: r.probability for r in scored.collect()}
    assert want and all(abs(again[i] - p) < 1e-9 for i, p in want.items())


def test_kernel_svm_accuracy(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    pred = census.census_kernel_svm(spark, sf)
    acc = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert pred.count() >= 200 and acc >= 0.74


def test_all_kmeans_runs_rest_in_shared_passes(spark, sf001):
    """Each k ends where no block has a nearer centre, with a job a step for all runs."""
    spark.sparkContext.setJobGroup("kmeans", "k-means of all sizes")
    rows = housing.housing_kmeans(spark, sf001)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("kmeans")) <= 150
    spark.sparkContext.setJobGroup("other", "other jobs")
    points = housing._cluster_points(spark, sf001, housing.CLUSTER_COLUMNS).toPandas().set_index("block_id")
    found = rows.toPandas()
    assert len(found) == 4 * len(points)
    for k, part in found.groupby("k"):
        x, labels = points.loc[part["block_id"]].to_numpy(), part["cluster"].to_numpy()
        assert set(labels) <= set(range(k))
        centres = np.array([x[labels == c].mean(0) for c in np.unique(labels)])
        away = ((x[:, None] - centres) ** 2).sum(-1)
        own = away[np.arange(len(x)), np.searchsorted(np.unique(labels), labels)]
        assert (own <= away.min(1) * (1 + 1e-6) + 1e-12).all(), k


def _dbscan_brute(points, eps, min_samples):
    ids = [p[0] for p in points]
    xy = np.array([[p[1], p[2]] for p in points])
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    nb = d2 <= eps * eps
    core = nb.sum(1) >= min_samples
    label = {}
    for i in np.argsort(ids):
        if not core[i] or i in label:
            continue
        comp, stack = {i}, [i]
        while stack:
            j = stack.pop()
            for k in np.flatnonzero(nb[j] & core):
                if k not in comp:
                    comp.add(k)
                    stack.append(k)
        lab = min(ids[k] for k in comp)
        for k in comp:
            label[k] = lab
    out = {}
    for i in range(len(ids)):
        if core[i]:
            out[ids[i]] = (label[i], True)
        else:
            adj = [label[k] for k in np.flatnonzero(nb[i] & core)]
            out[ids[i]] = (min(adj) if adj else None, False)
    return out


def test_geocoded_blocks_at_one_place_share_a_cluster(spark, sf001):
    got = {r.block_id: (r.cluster, r.is_core) for r in housing.geocoded_clusters(spark, sf001).collect()}
    blocks = spark.read.parquet(os.path.join(sf001, "geocoded_blocks.parquet")).toPandas()
    there = np.isfinite(blocks[["latitude", "longitude"]].to_numpy(dtype=float)).all(1)
    xy = blocks.loc[there, ["latitude", "longitude"]].to_numpy(dtype=float)
    xy = (xy - xy.mean(0)) / xy.std(0)
    want = dict.fromkeys(blocks["block_id"].tolist(), (None, False))
    want |= _dbscan_brute([(i, *p) for i, p in zip(blocks.loc[there, "block_id"].tolist(), xy)], 0.05, 2)
    assert got == want


def test_connected_components_against_union_find(spark):
    from tidewater.operators.graph import connected_components

    rng = random.Random(5)
    nodes = list(range(1, 401))
    edges = [(i, i + 1) for i in range(100, 199)]  # a long path
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for n in nodes:
        want.setdefault(find(n), []).append(n)
    want = {n: min(group) for group in want.values() for n in group}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    got = connected_components(node_df, edge_df)
    assert {r.node: r.component for r in got.collect()} == want


def test_one_hot_and_codes(spark, odd):
    people = spark.read.parquet(os.path.join(odd, "census_people.parquet"))
    codes = {(r.column_name, r.value): r.code for r in census.census_label_codes(spark, odd).collect()}
    for col in ("workclass", "income"):
        values = sorted({r[0] for r in people.select(col).collect() if r[0] is not None})
        assert [codes[(col, v)] for v in values] == list(range(len(values)))
    oh = census.census_one_hot(spark, odd).where("column_name = 'sex'").collect()
    for r in oh:
        if r.level_index is None:
            assert sum(r.vector) == 0
        else:
            assert r.vector[r.level_index] == 1 and sum(r.vector) == 1 and len(r.vector) == r.size


def _merge_by_all_pairs(weights, centres, k):
    """Ward's merges with the cheapest of all pairs in each step."""
    groups = {i: [i] for i in range(len(weights))}

    def cost(a, b):
        (wa, ca), (wb, cb) = ((weights[g].sum(), np.average(centres[g], axis=0, weights=weights[g])) for g in (groups[a], groups[b]))
        return wa * wb / (wa + wb) * ((ca - cb) ** 2).sum()

    while len(groups) > k:
        a, b = min(((a, b) for a in groups for b in groups if a < b), key=lambda p: cost(*p))
        groups[a] += groups.pop(b)
    return {frozenset(g) for g in groups.values()}


def test_variants_share_their_test_rows(spark, sf001):
    """The same least-squares fits with numpy, all scored on the rows that have every feature."""
    got = {r.variant: r for r in housing.housing_variant_compare(spark, sf001).collect()}
    df = housing._complete(spark, sf001).toPandas()
    with np.errstate(all="ignore"):
        for c in ("med_inc", "population"):
            df[f"{c}_square"], df[f"{c}_sqrt"], df[f"{c}_log"] = df[c] ** 2, np.sqrt(df[c]), np.log(df[c].where(df[c] > 0))
    more = [c for c in df.columns if c.endswith(("_square", "_sqrt", "_log"))]
    train, test = df[df["split"] == "train"], df[df["split"] == "test"].dropna(subset=more)
    near = np.logical_and.reduce([(train[c] - train[c].mean()).abs() <= 2 * train[c].std() for c in ("ave_rooms", "ave_occup", "population")])
    for name, rows, cols in (("base", train, housing.FEATURES), ("math", train.dropna(subset=more), housing.FEATURES + more), ("no_outliers", train[near], housing.FEATURES)):
        x, z = (np.column_stack([np.ones(len(d)), d[cols].to_numpy()]) for d in (rows, test))
        beta, *_ = np.linalg.lstsq(x, rows["med_house_val"].to_numpy(), rcond=None)
        rmse = np.sqrt(((test["med_house_val"] - z @ beta) ** 2).mean())
        assert got[name].train_rows == len(rows) and abs(got[name].test_rmse - rmse) < 1e-4, name


def _newton_logistic(x, y):
    """Weights and intercept of logistic regression with an L2 penalty and C = 1, at full convergence."""
    x = np.c_[x, np.ones(len(x))]
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_models_of_all_subsets_share_their_passes(spark):
    """Accuracies of converged fits, from a handful of jobs for 30 models."""
    rng = np.random.default_rng(6)
    x = rng.normal(0, 1, (600, 3))
    y = (x @ [1.5, -1.0, 0.0] + rng.logistic(0, 1, 600) > 0.3).astype(int)
    fold = np.arange(600) % 5
    rows = [(*map(float, r), int(c), int(k) + 1) for r, c, k in zip(x, y, fold)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label int, fold int").cache()
    subsets = [["a"], ["b"], ["c"], ["a", "b"], ["c", "a"], ["a", "b", "c"]]
    spark.sparkContext.setJobGroup("subsets", "subset accuracies")
    got = models.subset_accuracies(df, subsets)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("subsets")) <= 15
    spark.sparkContext.setJobGroup("other", "other jobs")
    for cols, accuracy in zip(subsets, got):
        own, hits = x[:, ["abc".index(c) for c in cols]], []
        for k in range(5):
            w = _newton_logistic(own[fold != k], y[fold != k])
            hits.append(((own[fold == k] @ w[:-1] + w[-1] > 0) == y[fold == k]).mean())
        assert abs(accuracy - np.mean(hits)) < 1e-9, cols


def test_selection_methods_compared(spark, sf001):
    cols = selection.SELECTION_FEATURES
    got = {r.method: r for r in census.feature_selection_compare(spark, sf001).collect()}
    people = selection.census_selection_frame(spark.read.parquet(f"{sf001}/census_people.parquet")).toPandas().sort_values("person_id")
    raw, y = people[cols].to_numpy(float), people["label"].to_numpy(float)
    x = (raw - raw.mean(0)) / raw.std(0)
    fold = np.zeros(len(y), int)
    for cls in (0, 1):
        fold[y == cls] = np.arange((y == cls).sum()) % 5

    related = np.abs([np.corrcoef(c, y)[0, 1] for c in x.T])
    assert got["none"].features == sorted(cols)
    assert got["correlation"].features == sorted(c for c, r in zip(cols, related) if r >= 0.3)
    assert got["variance"].features == sorted(c for c, v in zip(cols, raw.var(0)) if v > 1.2)
    for method, job in [("anova", census.select_by_anova), ("l1", census.select_by_l1), ("importance", census.select_by_importance)]:
        assert got[method].features == sorted(r.feature for r in job(spark, sf001).where("selected").collect())
    assert len(got["anova"].features) == 5 and len(got["forward"].features) == 3

    for row in got.values():
        assert row.features_count == len(row.features)
        if not row.features:
            assert row.score is None
            continue
        own, hits = x[:, [cols.index(f) for f in row.features]], []
        for k in range(5):
            w = _newton_logistic(own[fold != k], y[fold != k])
            hits.append(((own[fold == k] @ w[:-1] + w[-1] > 0) == y[fold == k]).mean())
        assert abs(row.score - np.mean(hits)) <= 0.005, row
    assert got["none"].score >= 0.74


def test_constant_features_are_not_selected(spark):
    rows = [(i, i % 2, float(i % 2) * 3 + i % 5, 7.0, "ab"[i % 2]) for i in range(60)]
    df = spark.createDataFrame(rows, "person_id long, label int, useful double, constant double, income string")
    kept = selection.by_l1(df, ["useful", "constant"]).where("selected").collect()
    assert [r.feature for r in kept] == ["useful"]


def test_forward_selection_takes_the_telling_features_first(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(0, 1, (800, 4))
    y = (x @ [0.0, 1.2, 0.0, 3.0] + rng.logistic(0, 0.3, 800) > 0).astype(int)
    rows = [(i, int(c), *map(float, r)) for i, (r, c) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "person_id long, label int, a double, b double, c double, d double")
    spark.sparkContext.setJobGroup("forward", "forward selection")
    got = selection.forward(df, ["a", "b", "c", "d"]).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("forward"))
    spark.sparkContext.setJobGroup("other", "other jobs")
    assert [(r.round, r.feature) for r in got] == [(1, "d"), (2, "b")] and got[0].accuracy < got[1].accuracy
    assert jobs <= 60


def test_forward_selection_reads_few_rows_in_few_tasks(spark, monkeypatch):
    rows = [(i, float(i % 7), float(i % 3), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "person_id long, a double, b double, label int")
    tasks, score = [], models.subset_accuracies
    monkeypatch.setattr(models, "subset_accuracies", lambda z, *a, **k: tasks.append(z.rdd.getNumPartitions()) or score(z, *a, **k))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert selection.forward(df, ["a", "b"]).count() == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(tasks) <= 20
