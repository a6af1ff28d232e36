"""Generic operators on small rows built here, checked against plain Python."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions.numeric import array_mean, fahrenheit_to_celsius
from tidewater.operators import aggregates, ranking, relational, similarity
from tidewater.sources import files
from tidewater.warehouse import ingest


def test_rank_by_value_and_top_k(spark):
    rng = random.Random(1)
    rows = [(f"t{i}", rng.randint(1, 6)) for i in range(200)] + [("hot", 500)]
    df = spark.createDataFrame(rows, "token string, occurrences long")
    got = {r.token: r.rank for r in ranking.rank_by_value(df, "occurrences").collect()}
    for tok, occ in rows:
        assert got[tok] == 1 + sum(1 for _, o in rows if o > occ)
    top = ranking.top_k(df, [F.col("occurrences").desc(), F.col("token").asc()], 3).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:3]
    assert [(r.rank, r.token) for r in top] == [(i + 1, w[0]) for i, w in enumerate(want)]


def test_locate_members(spark):
    items = spark.createDataFrame([(1,), (2,), (3,), (9,)], "key long")
    shelves = spark.createDataFrame([("s2", 2, [2, 3]), ("s1", 1, [1, 2]), ("s3", 3, [3])], "shelf string, ord int, docs array<long>")
    got = {r.key: r.shelf for r in relational.locate_members(items, "key", shelves, "shelf", "docs", "ord").collect()}
    assert got == {1: "s1", 2: "s1", 3: "s2", 9: None}


def test_pair_by_rank(spark):
    a = spark.createDataFrame([(5, "x"), (1, "y"), (3, "z")], "k long, v string")
    b = spark.createDataFrame([(30, "p"), (10, "q"), (20, "r")], "k long, v string")
    got = [(r.pos, r.left_v, r.right_v) for r in relational.pair_by_rank(a, b, "k", "k").orderBy("pos").collect()]
    assert got == [(1, "y", "q"), (2, "z", "r"), (3, "x", "p")]
    c = spark.createDataFrame([(1, "only")], "k long, v string")
    assert relational.pair_by_rank(a, c, "k", "k").count() == 0


def test_stack_and_sum_and_totals(spark):
    a = spark.createDataFrame([("c1", 10), ("c2", 5)], "client string, revenue long")
    b = spark.createDataFrame([("c1", 3), ("c3", 4)], "client string, refunds long")
    got = {r.client: (r.revenue, r.refunds) for r in relational.stack_and_sum([a, b], "client").collect()}
    assert got == {"c1": (10, 3), "c2": (5, 0), "c3": (0, 4)}
    df = spark.createDataFrame([("A", 2007, 5.0), ("A", 2011, 7.0), ("B", 2008, -1.0), ("C", 2009, 2.0)], "country string, year int, q double")
    total = aggregates.filtered_total(df, F.col("country").isin("A", "B") & F.col("year").between(2005, 2010), "q")
    assert total.first()[0] == 5.0
    assert aggregates.filtered_total(df, F.col("country") == "Z", "q").first()[0] == 0


def test_component_totals_and_repeats(spark):
    recipes = spark.createDataFrame(
        [([("egg", 2.0, "pcs"), ("milk", 100.0, "ml")],), ([("egg", 1.0, "pcs"), ("egg", 50.0, "g")],)],
        "items array<struct<name:string, quantity:double, unit:string>>",
    )
    got = {(r.name, r.unit): r.quantity for r in aggregates.component_totals(recipes, "items", 2).collect()}
    assert got == {("Egg", "pcs"): 6.0, ("Milk", "ml"): 200.0, ("Egg", "g"): 100.0}
    keys = spark.createDataFrame([(3,), (1,), (3,), (2,), (1,), (None,), (None,)], "k int")
    assert [(r.k, r["count"]) for r in aggregates.repeated_values(keys, "k").collect()] == [(1, 2), (3, 2)]


def test_array_mean(spark):
    df = spark.createDataFrame([([32.0, 212.0],), ([],), (None,), ([50.0],)], "t array<double>")
    got = [r[0] for r in df.select(array_mean("t", fahrenheit_to_celsius, 1)).collect()]
    assert got == [50.0, None, None, 10.0]


def test_files_round_trip(spark):
    base = tempfile.mkdtemp()
    df = spark.createDataFrame([(1, "a,b", " padded "), (2, None, "")], "id int, s string, t string")
    files.write_csv(df, os.path.join(base, "out"), single_file=True)
    back = files.read_csv(spark, os.path.join(base, "out"), "id int, s string, t string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a,b", " padded "), (2, None, "")]
    with open(os.path.join(base, "lines.txt"), "w") as f:
        f.write("user,movie,rating\n1,10,4.5\n2,20,3\n")
    fields = files.read_fields(spark, os.path.join(base, "lines.txt"), ["user", "movie", "rating"], header=True)
    assert [tuple(r) for r in fields.collect()] == [("1", "10", "4.5"), ("2", "20", "3")]
    with open(os.path.join(base, "events.json"), "w") as f:
        f.write('{"user": 1, "kind": "visit"}\n{"user": 2}\nnot json\n')
    js = files.read_json_lines(spark, os.path.join(base, "events.json"), "user long, kind string")
    assert [tuple(r) for r in js.collect()] == [(1, "visit"), (2, None), (None, None)]


def test_export_ingest(spark):
    base = tempfile.mkdtemp()
    export = os.path.join(base, "export.csv")
    header = ("Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,Date,Time,"
              "Payment,cogs,gross margin percentage,gross income,Rating\n")
    # Made-up sales lines for the test.
    lines = [
        "750-67-8428,A, Riverton,Member,Female,Health,74.69,7,26.1415,548.9715,1/5/2019,13:08,Ewallet,522.83,4.7619,26.1415,9.1\n",
        "226-31-3081,C,Naypyitaw,Normal,Female,Electronic,15.28,5,3.82,80.22,3/8/2019,10:29,Cash,76.4,4.7619,3.82,9.6\n",
        "226-31-3081,C,Naypyitaw,Normal,Female,Electronic,15.28,5,3.82,80.22,3/8/2019,10:29,Cash,76.4,4.7619,3.82,9.6\n",
        ",,,,,,,,,,,,,,,,\n",
    ]
    with open(export, "w") as f:
        f.write(header + "".join(lines))
    raw = os.path.join(base, "raw")
    first = ingest.ingest_export(spark, export, raw).orderBy("id").collect()
    assert [r.id for r in first] == [1, 2, 3, 4]
    assert first[0].city == " Riverton" and str(first[0].quantity) == "7.0000"
    assert first[3].invoice_id is None and first[3].total is None
    second = ingest.ingest_export(spark, export, raw).orderBy("id").collect()
    assert [r.id for r in second] == [5, 6, 7, 8]
    with pytest.raises(ingest.HeaderCollision):
        ingest.normalized_names(["Tax 5%", "tax_5_percent"])


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stands in for a SparkContext: master URL, settings and checkpoint folder."""

    def __init__(self, master, values):
        self.master = master
        self.values = values
        self.folder = None

    def getConf(self):
        return _Conf(self.values)

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_shared_folder_is_required_on_a_cluster():
    from tidewater.session import shared_dir

    with pytest.raises(ValueError):
        shared_dir(_Session(_Context("yarn", {})))
    given = _Context("yarn", {"spark.checkpoint.dir": "hdfs://warehouse/work"})
    assert shared_dir(_Session(given)) == "hdfs://warehouse/work"
    assert given.folder == "hdfs://warehouse/work"
    local = _Context("local[2]", {})
    path = shared_dir(_Session(local))
    assert os.path.isdir(path) and local.folder == path


def test_row_numbers_keep_every_row_of_a_wide_frame(spark):
    from tidewater.operators.windows import global_row_number

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(0, 300_000, 1, 8).selectExpr("id * 7 % 300007 as n", "cast(id as string) as extra")
        got = global_row_number(rows, "n").selectExpr("count(*) c", "count(distinct row_no) d", "min(row_no) a", "max(row_no) b").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (300_000, 300_000, 1, 300_000)


def test_recommendations_across_blocks(spark, monkeypatch):
    """Many small blocks give what comparing every pair of users gives; odd ratings count for nothing."""
    monkeypatch.setattr(similarity, "BLOCK_USERS", 5)
    rng = random.Random(4)
    rated = {(u, m): rng.choice([-1.0, 0.0, 0.5, 3.0, 5.0]) for u in range(40) for m in range(30) if m == 0 or rng.random() < 0.3}
    rows = [(u, m, r, 10) for (u, m), r in rated.items()]
    rows += [(u, 0, 4.5, 9) for u in range(5)]  # older, so not counted
    rows += [(u, 31, bad, 11) for u, bad in enumerate([float("nan"), float("inf"), -float("inf"), None])]
    rows += [(99, 31, 2.0, 1), (98, 3, 0.0, 1), (None, 3, 5.0, 1), (1, None, 5.0, 1)]
    rated |= {(99, 31): 2.0, (98, 3): 0.0}
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    films = spark.createDataFrame([(m, f"film {m}") for m in range(1, 40)], "movie_id long, title string")

    vectors = np.zeros((100, 40))
    for (u, m), r in rated.items():
        vectors[u, m] = r
    norms = np.linalg.norm(vectors, axis=1)
    want = []
    for u in sorted({u for u, _ in rated}):
        likes = {o: vectors[u] @ vectors[o] / (norms[u] * norms[o]) for o in range(100) if o != u and norms[u] * norms[o] > 0}
        near = sorted((o for o in likes if round(likes[o], 9) > 0), key=lambda o: (-round(likes[o], 9), o))[:4]
        scores = {m: round(sum(likes[o] * vectors[o, m] for o in near), 9) for m in range(1, 40) if (u, m) not in rated}
        best = sorted((m for m in scores if scores[m] > 0), key=lambda m: (-scores[m], m))[:6]
        want += [(u, k + 1, m, f"film {m}") for k, m in enumerate(best)]
    got = similarity.recommend(ratings, films, neighbours=4, n=6)
    assert sorted(tuple(r) for r in got.select("user_id", "rank", "movie_id", "title").collect()) == want
    assert similarity.recommend(ratings.limit(0), films).count() == 0


def test_best_products_equal_those_of_whole_matrices(spark, monkeypatch):
    """Filled and nearly empty columns, over many blocks and small batches."""
    for name, size in (("BLOCK_USERS", 20), ("BATCH_PRODUCTS", 50), ("BLOCK_ITEMS", 2), ("BLOCK_ROWS", 7), ("DENSE_SHARE", 0.2)):
        monkeypatch.setattr(similarity, name, size)
    rng = np.random.default_rng(1)
    filled = np.r_[np.ones(5), np.full(60, 0.04)]
    left, right = (rng.integers(-2, 6, (n, 65)) * (rng.random((n, 65)) < filled) for n in (50, 70))
    frames = [spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in np.argwhere(m)], "id long, item long, value double") for m in (left, right)]
    without = {(i, i) for i in range(50)}
    scores = left @ right.T
    want = {}
    for i in range(50):
        best = sorted((j for j in range(70) if scores[i, j] > 0 and (i, j) not in without), key=lambda j: (-scores[i, j], j))[:5]
        want |= {(i, rank): (j, scores[i, j]) for rank, j in enumerate(best, 1)}
    got = similarity.best_products(*frames, spark.createDataFrame(sorted(without), "id long, other long"), 5).collect()
    assert {(r.id, r["rank"]): (r.other, r.score) for r in got} == want


def test_products_of_a_table_with_itself(spark, monkeypatch):
    """One product a pair of blocks gives both what two give, from half the rows."""
    monkeypatch.setattr(similarity, "BLOCK_USERS", 7)
    rng = np.random.default_rng(6)
    rows = [(i, j, float(rng.integers(-2, 6))) for i in range(40) for j in range(40) if rng.random() < 0.2]
    table = spark.createDataFrame(rows, "id long, item long, value double").where("value != 0").persist()
    without = spark.createDataFrame([(i, (i * k) % 40) for i in range(40) for k in (1, 3)], "id long, other long")
    for only_new in (False, True):
        once, twice = (similarity.best_products(table, right, without, 4, only_new) for right in (table, table.select("*")))
        assert sorted(once.collect()) == sorted(twice.collect()) != []
    plans = [str(found._jdf.queryExecution().optimizedPlan().toString()) for found in (once, twice)]
    assert [plan.count("Generate") for plan in plans] == [1, 2]


def test_few_rows_are_copied_to_blocks(monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_USERS", 4000)
    assert similarity._blocks((0, 0), (0, 0)) == (1, 1)
    assert similarity._blocks((3000, 60_000), (20_000, 200_000)) == (1, 4)
    assert similarity._blocks((20_000, 200_000), (3000, 60_000)) == (4, 1)
