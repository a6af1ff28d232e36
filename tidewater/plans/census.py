"""Census income jobs: preparation, classifiers, evaluation and feature selection."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ml import models, selection
from tidewater.ml.metrics import classification_metrics, pr_curve, roc_auc, roc_curve, threshold_table
from tidewater.ml.prep import flag_outliers, group_shares, level_table, one_hot_long, sigma_bounds, split_of, standardize
from tidewater.operators.aggregates import profile
from tidewater.session import prepare, read_table, run_dir

ONE_HOT_COLUMNS = ["workclass", "marital_status", "occupation", "sex"]
LABEL_CODE_COLUMNS = models.CENSUS_CATEGORICAL + ["income"]
GD_FEATURES = ["age", "schooling_num", "hours_per_week"]


def _people(spark, tables_dir) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "census_people")


def _labelled(spark, tables_dir, seed: int = 0) -> DataFrame:
    people = _people(spark, tables_dir)
    return people.withColumn("label", models.income_label()).withColumn("split", split_of("person_id", seed))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 0, test: float = 0.2) -> DataFrame:
    """Seeded 80/20 assignment of each person, stable under repartitioning."""
    return _people(spark, tables_dir).select("person_id", split_of("person_id", seed, test).alias("split"))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns centred and scaled with training-row statistics."""
    df = _labelled(spark, tables_dir)
    out = standardize(df.where(F.col("split") == "train"), df, models.CENSUS_NUMERIC)
    return out.select("person_id", "split", *[F.col(f"{c}_z").cast("double") for c in models.CENSUS_NUMERIC])


def census_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One indicator vector per person and categorical column, every level kept."""
    return one_hot_long(_people(spark, tables_dir), "person_id", ONE_HOT_COLUMNS)


def census_label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each categorical column's sorted distinct values numbered from 0."""
    return level_table(_people(spark, tables_dir), LABEL_CODE_COLUMNS).select("column_name", "value", "code")


def fit_income_classifier(spark: SparkSession, tables_dir: str):
    """Regularised (L2, C = 1) logistic regression on training rows. Returns the
    feature pipeline, the model and the scored test rows."""
    df = _labelled(spark, tables_dir)
    train = df.where(F.col("split") == "train")
    pipeline, tr, al = models.census_features(train, df)
    n = tr.count()
    model = models.logistic(1.0, n).fit(tr)
    test = model.transform(al.where(F.col("split") == "test"))
    scored = test.select(
        "person_id",
        "label",
        models.positive_probability(test).alias("probability"),
    ).withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    return pipeline, model, scored


def census_income_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test-row probabilities of earning more than 50K. The fitted model is saved in
    ``model_dir``, a new folder, as one ``PipelineModel`` that scores census rows as stored."""
    pipeline, model, scored = fit_income_classifier(spark, tables_dir)
    PipelineModel([*pipeline.stages, model]).save(model_dir or run_dir(spark, "census-income-model"))
    return scored


def census_income_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the income classifier on test rows."""
    return classification_metrics(fit_income_classifier(spark, tables_dir)[2])


def census_kernel_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate RBF-kernel SVM on scaled features: test-row margins and classes."""
    df = _labelled(spark, tables_dir)
    train = df.where(F.col("split") == "train")
    _, tr, al = models.census_features(train, df, scale_all=True)
    score = models.fit_kernel_svm(tr)
    pred = score(al.where(F.col("split") == "test"))
    return pred.select("person_id", "label", "score", (F.col("score") >= 0).cast("int").alias("prediction"))


def logistic_gradient_descent(spark: SparkSession, tables_dir: str, alpha: float = 0.25, iterations: int = 500) -> DataFrame:
    """Log loss and weights at each step of full-batch gradient descent."""
    df = _people(spark, tables_dir).withColumn("y", models.income_label())
    z = standardize(df, df, GD_FEATURES)
    steps = models.gradient_descent_logistic(z, [f"{c}_z" for c in GD_FEATURES], "y", alpha, iterations)
    rows = [(s, loss, *w) for s, loss, w in steps]
    return spark.createDataFrame(
        rows, "step int, log_loss double, w_age double, w_schooling_num double, w_hours_per_week double"
    )


def census_forest_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marital status predicted by a 100-tree depth-2 forest from the other columns."""
    df = _people(spark, tables_dir).withColumn("split", split_of("person_id", 0))
    cats = [c for c in models.CENSUS_CATEGORICAL if c != "marital_status"] + ["income"]
    label_ix = StringIndexer(inputCol="marital_status", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=models.CENSUS_NUMERIC + [f"oh_{c}" for c in cats], outputCol="features")
    train = df.where(F.col("split") == "train")
    prep = Pipeline(stages=[label_ix] + models.categorical_stages(cats) + [assembler]).fit(train)
    model = models.fit_forest(prep.transform(train), "label", depth=2)
    test = model.transform(prep.transform(df.where(F.col("split") == "test")))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=prep.stages[0].labels)
    out = names.transform(test)
    prob = F.array_max(vector_to_array(F.col("probability")))
    return out.select("person_id", F.col("marital_status").alias("label"), F.col("predicted").alias("prediction"), prob.alias("probability"))


def census_cross_validation(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Accuracy of the income model on each of five stratified folds, plus their mean."""
    df = _people(spark, tables_dir).withColumn("label", models.income_label())
    df = models.stratified_folds(df, "person_id", "label", folds).cache()

    def make(train):
        _, tr, _ = models.census_features(train, train)
        model = models.logistic(1.0, tr.count()).fit(tr)

        def predict(frame):
            _, _, feats = models.census_features(train, frame)
            return model.transform(feats)

        return predict

    rows = models.cross_validated_accuracy(df, make, folds)
    total = sum(r[1] for r in rows)
    pos = sum(r[2] for r in rows)
    mean = sum(r[3] for r in rows) / len(rows)
    out = [(k, n, p, a) for k, n, p, a in rows] + [(0, total, pos, mean)]
    return spark.createDataFrame(out, "fold int, rows bigint, positives bigint, accuracy double")


def income_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fixed, hand-set income score for every person, rounded so ties occur."""
    df = _people(spark, tables_dir)
    z = (
        0.05 * (F.col("age") - 40)
        + 0.3 * (F.col("schooling_num") - 10)
        + 0.04 * (F.col("hours_per_week") - 40)
        + 1.5 * (F.col("marital_status") == "Married-civ-spouse").cast("double")
        - 0.5
    )
    return df.select(models.income_label().alias("label"), F.round(1.0 / (1.0 + F.exp(-z)), 2).alias("score"))


def income_threshold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threshold_table(income_scores(spark, tables_dir))


def income_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_curve(income_scores(spark, tables_dir))


def income_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_auc(income_scores(spark, tables_dir))


def income_pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr_curve(income_scores(spark, tables_dir))


def census_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, count, mean, deviation, extremes and exact quartiles of numeric columns."""
    return profile(_people(spark, tables_dir), models.CENSUS_NUMERIC)


def census_class_counts(spark: SparkSession, tables_dir: str, column: str = "schooling") -> DataFrame:
    """Counts of each value of ``column`` per income class."""
    return _people(spark, tables_dir).groupBy(F.col(column).alias("value")).agg(
        F.count_if(F.col("income") == "<=50K").alias("le_50k"), F.count_if(F.col("income") == ">50K").alias("gt_50k")
    )


def outlier_split(spark: SparkSession, tables_dir: str, cols=("age", "schooling_num", "hours_per_week")):
    """(flagged rows, rows without outliers) for two-sigma bounds over all rows."""
    df = _people(spark, tables_dir)
    flagged = flag_outliers(df, sigma_bounds(df, list(cols)), list(cols))
    return flagged, flagged.where(~F.col("is_outlier")).drop("is_outlier")


def census_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier counts and shares per income class and overall."""
    flagged, _ = outlier_split(spark, tables_dir)
    return group_shares(flagged, "income", "is_outlier")


def census_without_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census rows with the two-sigma outliers on age, schooling and hours removed."""
    return outlier_split(spark, tables_dir)[1]


def select_by_anova(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return selection.by_anova(selection.census_selection_frame(_people(spark, tables_dir)), selection.SELECTION_FEATURES, "income", k)


def select_by_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.by_l1(selection.census_selection_frame(_people(spark, tables_dir)), selection.SELECTION_FEATURES)


def select_by_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.by_importance(selection.census_selection_frame(_people(spark, tables_dir)), selection.SELECTION_FEATURES)


def select_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = _people(spark, tables_dir)
    return selection.forward(selection.census_selection_frame(people), selection.SELECTION_FEATURES)


def feature_selection_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six ways of selecting features for the income classifier, and using all, side by side."""
    people = selection.census_selection_frame(_people(spark, tables_dir))
    return selection.compare(people, selection.SELECTION_FEATURES, "label", "income")


# Reference SQL (DuckDB).
CLASS_COUNTS_SQL = """
SELECT schooling AS value, count(*) FILTER (WHERE income = '<=50K') AS le_50k,
       count(*) FILTER (WHERE income = '>50K') AS gt_50k
FROM census_people GROUP BY schooling
"""

LABEL_CODES_SQL = """
WITH l AS (
  SELECT DISTINCT column_name, value FROM (
    UNPIVOT (SELECT workclass, schooling, marital_status, occupation, relationship, sex, native_country, income
             FROM census_people) ON COLUMNS(*) INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code
FROM l
"""

PROFILE_SQL = """
WITH l AS (UNPIVOT (SELECT CAST(age AS DOUBLE) age, CAST(schooling_num AS DOUBLE) schooling_num,
                           CAST(capital_gain AS DOUBLE) capital_gain, CAST(capital_loss AS DOUBLE) capital_loss,
                           CAST(hours_per_week AS DOUBLE) hours_per_week FROM census_people)
           ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, 'int' AS data_type, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY column_name
"""

INCOME_SCORES_SQL = """
SELECT CAST(income = '>50K' AS INTEGER) AS label,
       round(1.0 / (1.0 + exp(-(0.05 * (age - 40) + 0.3 * (schooling_num - 10) + 0.04 * (hours_per_week - 40)
             + 1.5 * CAST(marital_status = 'Married-civ-spouse' AS DOUBLE) - 0.5))), 2) AS score
FROM census_people
"""

THRESHOLD_TABLE_SQL = f"""
WITH s AS ({INCOME_SCORES_SQL}), t AS (SELECT k / 50.0 AS threshold FROM range(0, 51) r(k)),
c AS (SELECT threshold,
             count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
             count(*) FILTER (WHERE NOT (score >= threshold) AND label = 1) AS fn,
             count(*) FILTER (WHERE NOT (score >= threshold) AND label = 0) AS tn
      FROM t, s GROUP BY threshold)
SELECT threshold, tp, fp, fn, tn,
       CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS fpr,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS tpr,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision
FROM c
"""

ROC_CURVE_SQL = f"""
WITH s AS ({INCOME_SCORES_SQL}),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s),
d AS (SELECT DISTINCT score FROM s)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT d.score, (SELECT count(*) FILTER (WHERE label = 0) FROM s WHERE s.score >= d.score) / nullif(tot.N, 0),
       (SELECT count(*) FILTER (WHERE label = 1) FROM s WHERE s.score >= d.score) / nullif(tot.P, 0)
FROM d, tot
"""

ROC_AUC_SQL = f"""
WITH s AS ({INCOME_SCORES_SQL}),
p AS (SELECT score FROM s WHERE label = 1), n AS (SELECT score FROM s WHERE label = 0)
SELECT (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) FROM p, n)
       / nullif((SELECT count(*) FROM p) * (SELECT count(*) FROM n), 0) AS auc,
       (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives
"""

PR_CURVE_SQL = f"""
WITH s AS ({INCOME_SCORES_SQL}),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P FROM s),
d AS (SELECT DISTINCT score FROM s),
c AS (SELECT d.score,
             (SELECT count(*) FILTER (WHERE label = 1) FROM s WHERE s.score >= d.score) AS tp,
             (SELECT count(*) FROM s WHERE s.score >= d.score) AS k FROM d)
SELECT score AS threshold, tp / k AS precision, tp / nullif(tot.P, 0) AS recall FROM c, tot
UNION ALL SELECT NULL, 1.0, 0.0
"""

OUTLIER_REPORT_SQL = """
WITH b AS (SELECT avg(age) - 2 * stddev_samp(age) AS a_lo, avg(age) + 2 * stddev_samp(age) AS a_hi,
                  avg(schooling_num) - 2 * stddev_samp(schooling_num) AS s_lo,
                  avg(schooling_num) + 2 * stddev_samp(schooling_num) AS s_hi,
                  avg(hours_per_week) - 2 * stddev_samp(hours_per_week) AS h_lo,
                  avg(hours_per_week) + 2 * stddev_samp(hours_per_week) AS h_hi FROM census_people),
f AS (SELECT income, (age < a_lo OR age > a_hi OR schooling_num < s_lo OR schooling_num > s_hi
                      OR hours_per_week < h_lo OR hours_per_week > h_hi) AS o FROM census_people, b),
g AS (SELECT income, count(*) AS rows, count(*) FILTER (WHERE o) AS outliers FROM f GROUP BY income
      UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE o) FROM f),
t AS (SELECT count(*) FILTER (WHERE o) AS total FROM f)
SELECT income, rows, outliers, round(outliers / rows, 2) * 100 AS pct_of_group,
       round(outliers / nullif(t.total, 0), 2) * 100 AS pct_of_total
FROM g, t
"""

ANOVA_SQL = """
WITH x AS (UNPIVOT (SELECT income, CAST(age AS DOUBLE) age, CAST(schooling_num AS DOUBLE) schooling_num,
                           CAST(capital_gain AS DOUBLE) capital_gain, CAST(capital_loss AS DOUBLE) capital_loss,
                           CAST(hours_per_week AS DOUBLE) hours_per_week,
                           CAST(sex = 'Male' AS DOUBLE) is_male,
                           CAST(marital_status = 'Married-civ-spouse' AS DOUBLE) is_married FROM census_people)
           ON COLUMNS(* EXCLUDE (income)) INTO NAME feature VALUE v),
g AS (SELECT feature, income, count(*) AS n, avg(v) AS m FROM x GROUP BY ALL),
a AS (SELECT feature, avg(v) AS m, count(*) AS n FROM x GROUP BY feature),
w AS (SELECT x.feature, sum((x.v - g.m) * (x.v - g.m)) AS within FROM x JOIN g USING (feature, income) GROUP BY x.feature),
b AS (SELECT g.feature, sum(g.n * (g.m - a.m) * (g.m - a.m)) AS between_ss, count(*) AS k, max(a.n) AS n
      FROM g JOIN a USING (feature) GROUP BY g.feature),
f AS (SELECT b.feature, CASE WHEN w.within = 0 THEN NULL
                             ELSE (between_ss / (k - 1)) / (w.within / (n - k)) END AS score
      FROM b JOIN w USING (feature))
SELECT feature, score,
       row_number() OVER (ORDER BY score DESC NULLS LAST,
         list_position(['age', 'schooling_num', 'capital_gain', 'capital_loss', 'hours_per_week', 'is_male',
                        'is_married'], feature)) <= 5 AND score IS NOT NULL AS selected
FROM f
"""
