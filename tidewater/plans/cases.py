"""Daily case-report analytics: top population share, peak days, day-over-day change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import long_date_styles
from tidewater.functions.numeric import ratio
from tidewater.operators.ranking import top_k
from tidewater.session import prepare, read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "case_reports")


def _countries(df: DataFrame) -> DataFrame:
    """Country rows only: aggregate areas carry longer codes."""
    return df.where(F.length("iso_code") == 3)


def case_top_population_share(spark: SparkSession, tables_dir: str, date=dt.date(2021, 3, 31), k: int = 15) -> DataFrame:
    """The ``k`` countries with the highest percent of population ever infected on ``date``."""
    day = _countries(_reports(spark, tables_dir).where(F.col("report_date") == F.lit(date)))
    day = day.select("iso_code", "location", "total_cases", "population").distinct()
    shares = day.select(
        "iso_code", "location", F.round(ratio("total_cases", "population") * 100.0, 2).alias("ill_percent")
    ).where(F.col("ill_percent").isNotNull())
    ranked = top_k(shares, [F.col("ill_percent").desc(), F.col("iso_code").asc()], k)
    return ranked.select("rank", "iso_code", "location", "ill_percent")


def case_peak_days(
    spark: SparkSession, tables_dir: str, start=dt.date(2021, 3, 25), end=dt.date(2021, 3, 31), k: int = 10
) -> DataFrame:
    """Rows equal to their country's peak of new cases in the period, top ``k``; ties stay."""
    rows = _countries(_reports(spark, tables_dir).where(F.col("report_date").between(F.lit(start), F.lit(end))))
    rows = rows.select("iso_code", "report_date", "location", "new_cases").distinct()
    peak = F.max("new_cases").over(Window.partitionBy("iso_code"))
    peaks = rows.withColumn("_peak", peak).where(F.col("new_cases") == F.col("_peak"))
    order = [F.col("new_cases").desc(), F.col("report_date").asc(), F.col("iso_code").asc()]
    return top_k(peaks, order, k).select("rank", "iso_code", "report_date", "location", "new_cases")


def case_day_over_day(
    spark: SparkSession,
    tables_dir: str,
    iso_code: str | None = None,
    start=dt.date(2021, 3, 24),
    end=dt.date(2021, 3, 31),
    last: int = 7,
) -> DataFrame:
    """New cases against the previous report for one country, latest ``last`` reports.

    The range starts a day early so the first shown report has a predecessor."""
    reports = _reports(spark, tables_dir)
    if iso_code is None:
        iso_code = _countries(reports).agg(F.min("iso_code")).first()[0]
    rows = reports.where((F.col("iso_code") == F.lit(iso_code)) & F.col("report_date").between(F.lit(start), F.lit(end)))
    rows = rows.select("iso_code", "report_date", "new_cases").distinct()
    w = Window.partitionBy("iso_code").orderBy("report_date")
    rows = rows.withColumn("yesterday_new_cases", F.lag("new_cases", 1).over(w))
    rows = rows.withColumn("delta", F.col("new_cases") - F.col("yesterday_new_cases"))
    latest = rows.orderBy(F.col("report_date").desc()).limit(last)
    return latest.select("report_date", "yesterday_new_cases", "new_cases", "delta").orderBy("report_date")


def report_date_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct report date in three long English styles."""
    days = _reports(spark, tables_dir).select("report_date").distinct()
    s1, s2, s3 = long_date_styles("report_date")
    return days.select("report_date", s1.alias("style_1"), s2.alias("style_2"), s3.alias("style_3"))


# Reference SQL (DuckDB).
TOP_POPULATION_SHARE_SQL = """
WITH d AS (SELECT DISTINCT iso_code, location, total_cases, population FROM case_reports
           WHERE report_date = DATE '2021-03-31' AND length(iso_code) = 3),
s AS (SELECT iso_code, location,
             round(CASE WHEN population = 0 THEN NULL ELSE total_cases / population * 100.0 END, 2) AS ill_percent
      FROM d)
SELECT CAST(row_number() OVER (ORDER BY ill_percent DESC, iso_code) AS INTEGER) AS rank, iso_code, location, ill_percent
FROM s WHERE ill_percent IS NOT NULL ORDER BY ill_percent DESC, iso_code LIMIT 15
"""

PEAK_DAYS_SQL = """
WITH d AS (SELECT DISTINCT iso_code, report_date, location, new_cases FROM case_reports
           WHERE report_date BETWEEN DATE '2021-03-25' AND DATE '2021-03-31' AND length(iso_code) = 3),
p AS (SELECT *, max(new_cases) OVER (PARTITION BY iso_code) AS peak FROM d)
SELECT CAST(row_number() OVER (ORDER BY new_cases DESC, report_date, iso_code) AS INTEGER) AS rank,
       iso_code, report_date, location, new_cases
FROM p WHERE new_cases = peak ORDER BY new_cases DESC, report_date, iso_code LIMIT 10
"""

DAY_OVER_DAY_SQL = """
WITH c AS (SELECT min(iso_code) AS iso FROM case_reports WHERE length(iso_code) = 3),
d AS (SELECT DISTINCT report_date, new_cases FROM case_reports, c
      WHERE iso_code = c.iso AND report_date BETWEEN DATE '2021-03-24' AND DATE '2021-03-31'),
l AS (SELECT report_date, lag(new_cases) OVER (ORDER BY report_date) AS yesterday_new_cases, new_cases FROM d)
SELECT report_date, yesterday_new_cases, new_cases, new_cases - yesterday_new_cases AS delta
FROM l ORDER BY report_date DESC LIMIT 7
"""

REPORT_DATE_STYLES_SQL = """
SELECT DISTINCT report_date,
       strftime(report_date, '%A, %B %-d, %Y') AS style_1,
       strftime(report_date, '%A, %d.%m.%y') AS style_2,
       strftime(report_date, '%A, %d %B %Y') AS style_3
FROM case_reports
"""
