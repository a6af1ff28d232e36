"""Housing block jobs: profiles, regression, tree tuning, feature selection, clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import finite, math_features
from tidewater.ml import clustering, models, selection
from tidewater.ml.prep import sigma_bounds, split_of
from tidewater.operators.aggregates import box_stats, correlation_pairs, histogram, kernel_density
from tidewater.session import prepare, read_table

FEATURES = models.HOUSING_FEATURES
LABEL = "med_house_val"
ALL_COLUMNS = FEATURES + [LABEL]
CLUSTER_COLUMNS = ["latitude", "longitude", "med_inc"]
KMEANS_KS = (2, 5, 10, 20)


def _blocks(spark, tables_dir) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "housing_blocks")


def _complete(spark, tables_dir) -> DataFrame:
    """Blocks with every feature and the label present and not NaN, with their split."""
    df = _blocks(spark, tables_dir)
    for c in ALL_COLUMNS:
        df = df.withColumn(c, finite(c))
    return df.na.drop(subset=ALL_COLUMNS).withColumn("split", split_of("block_id", 0))


def housing_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    return histogram(_blocks(spark, tables_dir), LABEL, bins)


def housing_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(_blocks(spark, tables_dir), ALL_COLUMNS)


def housing_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kernel_density(_blocks(spark, tables_dir), "med_inc", 100)


def housing_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_pairs(_blocks(spark, tables_dir), ALL_COLUMNS)


def housing_math_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _blocks(spark, tables_dir)
    return df.select("block_id", *math_features("med_inc", "med_inc"), *math_features("population", "population"))


def select_by_correlation(spark: SparkSession, tables_dir: str, min_abs: float = 0.3) -> DataFrame:
    return selection.by_correlation(_blocks(spark, tables_dir), FEATURES, LABEL, min_abs)


def select_by_variance(spark: SparkSession, tables_dir: str, threshold: float = 1.2) -> DataFrame:
    return selection.by_variance(_blocks(spark, tables_dir), FEATURES, threshold)


def collinear_choice(corr: DataFrame, features: list[str], label: str, threshold: float = 0.8) -> DataFrame:
    """For each feature: kept, or dropped with the partner that beat it. Of a pair with
    |corr| >= threshold the one less correlated with the label loses (ties: the
    alphabetically later name). Works on the small correlation table."""
    rows = corr.collect()  # one row per pair of columns
    c = {(r["col_a"], r["col_b"]): r["corr"] for r in rows}
    to_label = {f: abs(c.get((f, label)) or 0.0) if c.get((f, label)) is not None else None for f in features}
    lost: dict[str, list[str]] = {}
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            v = c.get((a, b))
            if v is None or abs(v) < threshold:
                continue
            sa, sb = to_label[a], to_label[b]
            sa = -1.0 if sa is None else sa
            sb = -1.0 if sb is None else sb
            if sa < sb or (sa == sb and a > b):
                loser, winner = a, b
            else:
                loser, winner = b, a
            lost.setdefault(loser, []).append(winner)
    out = [(f, f not in lost, min(lost[f]) if f in lost else None) for f in features]
    return corr.sparkSession.createDataFrame(out, "feature string, kept boolean, partner string")


def drop_collinear_features(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    corr = correlation_pairs(_blocks(spark, tables_dir), ALL_COLUMNS)
    return collinear_choice(corr, FEATURES, LABEL, threshold)


def housing_value_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of house value on the eight features: metrics per split."""
    df = _complete(spark, tables_dir)
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    model = models.fit_least_squares(train, FEATURES, LABEL)
    return models.split_metrics(model, {"train": train, "test": test}, LABEL)


def tree_sweep_result(spark: SparkSession, tables_dir: str):
    """(sweep rows, refit model, test r2, top two levels)."""
    df = _complete(spark, tables_dir)
    test = df.where(F.col("split") == "test")
    rest = df.where(F.col("split") == "train").withColumn("inner", split_of("block_id", 1, 0.25))
    fit, valid = rest.where(F.col("inner") == "train"), rest.where(F.col("inner") == "test")
    rows, leaf, depth = models.tree_sweep(fit, valid, FEATURES, LABEL)
    model = models.fit_tree(rest, FEATURES, LABEL, leaf, depth)
    test_r2 = models.split_metrics(model, {"test": test}, LABEL).first()["r2"]
    return rows, model, test_r2, models.top_levels(model)


def housing_tree_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _, _, _ = tree_sweep_result(spark, tables_dir)
    return spark.createDataFrame(rows, "param string, value int, validation_r2 double, chosen boolean")


def housing_tree_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned tree: chosen leaf size and depth, test r2 and its top two levels."""
    rows, _, test_r2, levels = tree_sweep_result(spark, tables_dir)
    leaf = next(v for p, v, _, c in rows if p == "min_leaf" and c)
    depth = next(v for p, v, _, c in rows if p == "max_depth" and c)
    return spark.createDataFrame(
        [(leaf, depth, test_r2, levels)], "min_leaf int, max_depth int, test_r2 double, top_levels string"
    )


def housing_variant_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics of the regression for four preparations of the training rows."""
    df = _complete(spark, tables_dir)
    df = df.select("*", *math_features("med_inc", "med_inc"), *math_features("population", "population"))
    math_cols = [f"{x}_{op}" for x in ("med_inc", "population") for op in ("square", "sqrt", "log")]
    train = df.where(F.col("split") == "train")
    # Every variant is scored on the test rows that all of them can use.
    test = df.where(F.col("split") == "test").na.drop(subset=math_cols).cache()
    dropped = [r["feature"] for r in drop_collinear_features(spark, tables_dir).collect() if not r["kept"]]
    bounds = sigma_bounds(train, ["ave_rooms", "ave_occup", "population"]).first()
    keep = F.lit(True)
    for c in ["ave_rooms", "ave_occup", "population"]:
        keep = keep & F.col(c).between(bounds[f"{c}_lo"], bounds[f"{c}_hi"])
    variants = {
        "base": (train, FEATURES),
        "math": (train.na.drop(subset=math_cols), FEATURES + math_cols),
        "no_collinear": (train, [f for f in FEATURES if f not in dropped]),
        "no_outliers": (train.where(keep), FEATURES),
    }
    out = []
    for name, (tr, cols) in variants.items():
        model = models.fit_least_squares(tr, cols, LABEL)
        m = models.split_metrics(model, {"test": test}, LABEL).first()
        out.append((name, tr.count(), m["r2"], m["rmse"]))
    test.unpersist()
    return spark.createDataFrame(out, "variant string, train_rows bigint, test_r2 double, test_rmse double")


def _cluster_points(spark, tables_dir, cols) -> DataFrame:
    return clustering.standardized_points(_blocks(spark, tables_dir), "block_id", cols)


def housing_kmeans(spark: SparkSession, tables_dir: str, ks=KMEANS_KS) -> DataFrame:
    """Cluster of every block for each k (centres and sizes: ``kmeans_centres``)."""
    pts = _cluster_points(spark, tables_dir, CLUSTER_COLUMNS).cache()
    best = clustering.kmeans_by_size(pts, CLUSTER_COLUMNS, list(ks))
    nearest = [clustering.nearest_centre(pts, CLUSTER_COLUMNS, best[k][0].tolist()) for k in ks]
    found = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), c.alias("cluster")) for k, c in zip(ks, nearest)]))
    return pts.select("block_id", found.alias("found")).select("found.k", "block_id", "found.cluster")


def kmeans_centres(assignments: DataFrame, points: DataFrame) -> DataFrame:
    """Centre (member mean) and size of each cluster per k."""
    j = assignments.join(points, "block_id")
    return j.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in CLUSTER_COLUMNS])


def housing_kmeans_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre and size of every k-means cluster for each k."""
    pts = _cluster_points(spark, tables_dir, CLUSTER_COLUMNS).cache()
    return kmeans_centres(housing_kmeans(spark, tables_dir), pts)


def housing_ward_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    pts = _cluster_points(spark, tables_dir, CLUSTER_COLUMNS).cache()
    assigned, _ = clustering.ward_clusters(pts, "block_id", CLUSTER_COLUMNS, k)
    return assigned


def housing_dbscan(spark: SparkSession, tables_dir: str, eps: float = 0.05, min_samples: int = 2) -> DataFrame:
    """Density clusters on scaled coordinates (counts: ``dbscan_summary``)."""
    pts = _cluster_points(spark, tables_dir, ["latitude", "longitude"])
    return clustering.dbscan(pts, "block_id", "latitude", "longitude", eps, min_samples)


def housing_dbscan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of density clusters and of noise blocks."""
    return dbscan_summary(housing_dbscan(spark, tables_dir))


def geocoded_clusters(spark: SparkSession, tables_dir: str, eps: float = 0.05, min_samples: int = 2) -> DataFrame:
    """Density clusters of geocoded blocks, many of which share the geocoder's default
    place. Blocks without finite coordinates belong to no cluster."""
    blocks = read_table(prepare(spark), tables_dir, "geocoded_blocks")
    placed = blocks.where("abs(latitude) < double('inf') and abs(longitude) < double('inf')")
    points = clustering.standardized_points(placed, "block_id", ["latitude", "longitude"])
    found = clustering.dbscan(points, "block_id", "latitude", "longitude", eps, min_samples)
    out = blocks.select("block_id").join(found, "block_id", "left")
    return out.select("block_id", "cluster", F.coalesce("is_core", F.lit(False)).alias("is_core"))


def geocoded_clusters_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of density clusters and of noise points among the geocoded blocks."""
    return dbscan_summary(geocoded_clusters(spark, tables_dir))


def dbscan_summary(labels: DataFrame) -> DataFrame:
    """Number of clusters (noise excluded) and number of noise points."""
    return labels.agg(F.count_distinct("cluster").alias("clusters"), F.count_if(F.col("cluster").isNull()).alias("noise"))


# Reference SQL (DuckDB).
MATH_FEATURES_SQL = """
WITH b AS (SELECT block_id, CASE WHEN isnan(med_inc) THEN NULL ELSE med_inc END AS m,
                  CASE WHEN isnan(population) THEN NULL ELSE population END AS p FROM housing_blocks)
SELECT block_id, m * m AS med_inc_square, CASE WHEN m >= 0 THEN sqrt(m) END AS med_inc_sqrt,
       CASE WHEN m > 0 THEN ln(m) END AS med_inc_log,
       p * p AS population_square, CASE WHEN p >= 0 THEN sqrt(p) END AS population_sqrt,
       CASE WHEN p > 0 THEN ln(p) END AS population_log
FROM b
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT med_house_val AS x FROM housing_blocks WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val)),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) END AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin, lo + (g.i - 1) * (hi - lo) / 50 AS lower, lo + g.i * (hi - lo) / 50 AS upper,
       coalesce(c.n, 0) AS count
FROM range(1, 51) g(i) CROSS JOIN r LEFT JOIN c ON c.bin = g.i
"""

CORRELATIONS_SQL = """
WITH l AS (SELECT * FROM (VALUES ('med_inc'), ('house_age'), ('ave_rooms'), ('ave_bedrms'), ('population'),
                                  ('ave_occup'), ('latitude'), ('longitude'), ('med_house_val')) t(c)),
u AS (UNPIVOT (SELECT block_id, med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude,
                      med_house_val FROM housing_blocks) ON COLUMNS(* EXCLUDE (block_id)) INTO NAME c VALUE v),
x AS (SELECT block_id, c, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM u),
p AS (SELECT a.c AS col_a, b.c AS col_b, a.v AS x, b.v AS y FROM x a JOIN x b USING (block_id)
      WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
s AS (SELECT col_a, col_b, count(*) AS n, covar_pop(x, y) AS cv, var_pop(x) AS vx, var_pop(y) AS vy FROM p GROUP BY ALL)
SELECT la.c AS col_a, lb.c AS col_b,
       CASE WHEN s.n >= 2 AND s.vx > 0 AND s.vy > 0 THEN
         CASE WHEN la.c = lb.c THEN 1.0 ELSE s.cv / sqrt(s.vx * s.vy) END END AS corr
FROM l la CROSS JOIN l lb LEFT JOIN s ON s.col_a = la.c AND s.col_b = lb.c
"""

BOX_STATS_SQL = """
WITH u AS (UNPIVOT (SELECT med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude,
                           med_house_val FROM housing_blocks) ON COLUMNS(*) INTO NAME column_name VALUE v),
x AS (SELECT column_name, v FROM u WHERE v IS NOT NULL AND NOT isnan(v)),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM x GROUP BY column_name)
SELECT column_name, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM x JOIN q USING (column_name) GROUP BY column_name, q1, median, q3
"""

DENSITY_SQL = """
WITH v AS (SELECT med_inc AS x FROM housing_blocks WHERE med_inc IS NOT NULL AND NOT isnan(med_inc)),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 99 AS gx, n, h FROM range(0, 100) t(j), s)
SELECT j, gx AS x, sum(exp(-0.5 * pow((gx - v.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY j, gx, n, h
"""

SELECT_BY_VARIANCE_SQL = """
WITH u AS (UNPIVOT (SELECT med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude
                    FROM housing_blocks) ON COLUMNS(*) INTO NAME feature VALUE v)
SELECT feature, var_pop(CASE WHEN isnan(v) THEN NULL ELSE v END) AS score,
       coalesce(var_pop(CASE WHEN isnan(v) THEN NULL ELSE v END) > 1.2, false) AS selected
FROM u GROUP BY feature
"""
