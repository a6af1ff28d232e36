"""Bulk load of a headered raw sales export into the raw sales table.

Header names are normalised (space to ``_``, ``%`` to ``_percent``, lower case); two
headers that normalise alike are refused. Each line gets an identity id: the stored
maximum plus the line's 1-based position in the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import lake
from tidewater.operators.windows import global_row_number

RAW_TYPES = {
    "unit_price": "decimal(18,4)",
    "quantity": "decimal(18,4)",
    "tax_5_percent": "decimal(18,4)",
    "total": "decimal(18,4)",
    "cogs": "decimal(18,4)",
    "gross_margin_percentage": "decimal(18,4)",
    "gross_income": "decimal(18,4)",
    "rating": "decimal(18,4)",
}
RAW_COLUMNS = [
    "id", "invoice_id", "branch", "city", "customer_type", "gender", "product_line", "unit_price", "quantity",
    "tax_5_percent", "total", "date", "time", "payment", "cogs", "gross_margin_percentage", "gross_income", "rating",
]


class HeaderCollision(ValueError):
    """Two export headers normalise to the same column name."""


def normalize_header(name: str) -> str:
    return name.replace(" ", "_").replace("%", "_percent").lower()


def normalized_names(headers: list[str]) -> list[str]:
    names = [normalize_header(h) for h in headers]
    seen: dict[str, str] = {}
    for h, n in zip(headers, names):
        if n in seen:
            raise HeaderCollision(f"headers {seen[n]!r} and {h!r} both become {n!r}")
        seen[n] = h
    return names


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The export's lines in file order with normalised names, all text, plus the
    line's position (``_line``, 1-based over the files in name order)."""
    raw = spark.read.option("header", True).option("inferSchema", False).option("multiLine", False).csv(path)
    names = normalized_names(raw.columns)
    df = raw.toDF(*names)
    # Row order within a file follows its byte order, and partitions of one file are
    # numbered in that order, so (file, monotonically increasing id) is file order.
    df = df.withColumn("_file", F.input_file_name()).withColumn("_mono", F.monotonically_increasing_id())
    df = df.withColumn("_order", F.struct("_file", "_mono"))
    return global_row_number(df, "_order", "_line").drop("_file", "_mono", "_order")


def typed(df: DataFrame) -> DataFrame:
    """Numbers to decimal(18,4); empty text to NULL; other text kept as written."""
    cols = []
    for c in df.columns:
        if c == "_line":
            cols.append(F.col(c))
            continue
        v = F.when(F.col(c) != "", F.col(c))
        cols.append((v.try_cast(RAW_TYPES[c]) if c in RAW_TYPES else v).alias(c))
    return df.select(*cols)


def ingest_export(spark: SparkSession, export_path: str, raw_table: str) -> DataFrame:
    """Append the export to the raw table (created when missing); return the new rows."""
    schema = spark.createDataFrame([], _raw_ddl()).schema
    stored = lake.read_or_empty(spark, raw_table, schema)
    top = stored.agg(F.max("id")).first()[0] or 0
    rows = typed(read_export(spark, export_path))
    rows = rows.withColumn("id", (F.lit(top) + F.col("_line")).cast("bigint")).drop("_line")
    rows = rows.select(*RAW_COLUMNS)
    rows.write.mode("append").parquet(raw_table)
    return spark.read.parquet(raw_table).where(F.col("id") > F.lit(top))


def _raw_ddl() -> str:
    return ", ".join(f"{c} {'bigint' if c == 'id' else RAW_TYPES.get(c, 'string')}" for c in RAW_COLUMNS)
