"""Jobs over customers, orders and their lines: revenue per client, totals, shopping lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import fahrenheit_to_celsius
from tidewater.operators.aggregates import filtered_total
from tidewater.operators.relational import left_join_fill
from tidewater.session import prepare, read_table

NATIONS = ["NATION_0", "NATION_1", "NATION_2"]
CATEGORIES = [4, 12, 21]
REVENUE_SOURCES = {"F": "fulfilled_revenue", "O": "open_revenue", "P": "partial_revenue"}


def _number(col: str) -> Column:
    """The column as a double, NULL for NaN."""
    return F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))


def client_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's revenue from fulfilled, open and partly fulfilled orders side by
    side. Orders are summed per customer before the join; no orders give 0."""
    prepare(spark)
    customers = read_table(spark, tables_dir, "customer").select(F.col("c_custkey").alias("client_id"), F.col("c_name").alias("client_name"))
    orders = read_table(spark, tables_dir, "orders").where(F.col("o_orderstatus").isin(*REVENUE_SOURCES))
    sums = [F.sum(F.when(F.col("o_orderstatus") == s, _number("o_totalprice"))).alias(name) for s, name in REVENUE_SOURCES.items()]
    revenue = orders.groupBy(F.col("o_custkey").alias("client_id")).agg(*sums)
    return left_join_fill(customers, revenue, ["client_id"], dict.fromkeys(REVENUE_SOURCES.values(), 0.0))


def nation_quantity_total(spark: SparkSession, tables_dir: str, first_year: int = 1996, last_year: int = 2001) -> DataFrame:
    """Quantity that customers of three nations ordered of three part sizes in the years
    given, without negative quantities. Every table is filtered before it is joined."""
    prepare(spark)
    lines, orders, customers, nations, parts = (
        read_table(spark, tables_dir, t) for t in ("lineitem", "orders", "customer", "nation", "part")
    )
    buyers = customers.join(nations.where(F.col("n_name").isin(NATIONS)), F.expr("c_nationkey = n_nationkey"), "left_semi")
    in_years = (F.col("o_orderdate") >= F.lit(dt.date(first_year, 1, 1))) & (F.col("o_orderdate") < F.lit(dt.date(last_year + 1, 1, 1)))
    chosen = orders.where(in_years).join(buyers, F.expr("o_custkey = c_custkey"), "left_semi")
    rows = (
        lines.select("l_orderkey", "l_partkey", _number("l_quantity").alias("quantity"))
        .join(parts.where(F.col("p_size").isin(CATEGORIES)), F.expr("l_partkey = p_partkey"), "left_semi")
        .join(chosen, F.expr("l_orderkey = o_orderkey"), "left_semi")
    )
    return filtered_total(rows, F.lit(True), "quantity").select(F.col("total").cast("double").alias("quantity_sum"))


def shopping_list(spark: SparkSession, tables_dir: str, portions: int = 3) -> DataFrame:
    """What to buy for all dishes: an order is a dish, its lines are the ingredients.
    Quantities are summed per part before names are looked up, so a part in a large share
    of the lines is one row by then."""
    prepare(spark)
    lines = read_table(spark, tables_dir, "lineitem")
    parts = read_table(spark, tables_dir, "part").where("p_name is not null")
    needed = lines.groupBy("l_partkey").agg(F.sum(F.coalesce(_number("l_quantity"), F.lit(0.0))).alias("quantity"))
    return (
        needed.join(parts, F.expr("l_partkey = p_partkey"))
        .groupBy(F.col("p_name").alias("ingredient"), F.col("p_type").alias("measure"))
        .agg((F.sum("quantity") * portions).alias("quantity"))
        .select("ingredient", "measure", F.expr("upper(left(ingredient, 1)) || lower(substring(ingredient, 2))").alias("label"), "quantity")
    )


def country_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature in Celsius of every nation from its customers' readings in Fahrenheit;
    NULL without readings.

    Readings are summed per customer before they meet the customers' nations, and no nation's
    readings are ever gathered in one place."""
    events, customers, nations = (read_table(prepare(spark), tables_dir, t) for t in ("events", "customer", "nation"))
    readings = events.where(F.abs(_number("value")) < float("inf"))
    per_user = readings.groupBy("user_id").agg(F.count("*").alias("n"), F.sum(fahrenheit_to_celsius(F.col("value"))).alias("celsius"))
    own = per_user.join(customers, per_user.user_id == customers.c_custkey).groupBy("c_nationkey").agg(F.sum("n").alias("n"), F.sum("celsius").alias("celsius"))
    return nations.join(own, nations.n_nationkey == own.c_nationkey, "left").select(
        F.col("n_name").alias("country"),
        F.coalesce("n", F.lit(0)).alias("readings"),
        F.round(F.col("celsius") / F.col("n"), 1).alias("mean_celsius"),
    )


# Reference SQL (DuckDB).
COUNTRY_TEMPERATURES_SQL = """
WITH r AS (SELECT c_nationkey, value FROM events JOIN customer ON user_id = c_custkey WHERE isfinite(value))
SELECT n_name AS country, count(value) AS readings, round(avg((value - 32) / 1.8), 1) AS mean_celsius
FROM nation LEFT JOIN r ON c_nationkey = n_nationkey GROUP BY n_nationkey, n_name
"""

CLIENT_REVENUE_SQL = """
WITH o AS (SELECT o_custkey, o_orderstatus AS s, CAST(o_totalprice AS DOUBLE) AS p FROM orders
           WHERE NOT isnan(CAST(o_totalprice AS DOUBLE)))
SELECT c_custkey AS client_id, c_name AS client_name,
       coalesce(sum(p) FILTER (WHERE s = 'F'), 0) AS fulfilled_revenue,
       coalesce(sum(p) FILTER (WHERE s = 'O'), 0) AS open_revenue,
       coalesce(sum(p) FILTER (WHERE s = 'P'), 0) AS partial_revenue
FROM customer LEFT JOIN o ON o_custkey = c_custkey GROUP BY c_custkey, c_name
"""

NATION_QUANTITY_SQL = """
SELECT coalesce(sum(CAST(l_quantity AS DOUBLE)), 0) AS quantity_sum
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN part ON l_partkey = p_partkey
WHERE n_name IN ('NATION_0', 'NATION_1', 'NATION_2') AND p_size IN (4, 12, 21)
  AND year(o_orderdate) BETWEEN 1996 AND 2001 AND l_quantity >= 0 AND NOT isnan(CAST(l_quantity AS DOUBLE))
"""

SHOPPING_LIST_SQL = """
SELECT p_name AS ingredient, p_type AS measure, upper(p_name[1]) || lower(p_name[2:]) AS label,
       3 * sum(CASE WHEN isnan(CAST(l_quantity AS DOUBLE)) THEN 0 ELSE coalesce(CAST(l_quantity AS DOUBLE), 0) END) AS quantity
FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_name IS NOT NULL GROUP BY p_name, p_type
"""
