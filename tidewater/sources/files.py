"""File readers and writers: headered CSV, positional text lines, JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",", encoding="utf-8") -> DataFrame:
    """Headered delimited text. Types come from ``schema``; they are inferred (an
    extra pass over the data) only when no schema is given.

    An unquoted empty field reads as NULL and a quoted ``""`` as the empty string,
    the way ``write_csv`` writes them: with Spark's default ``nullValue`` of ``""``
    both would come back NULL, so the null marker is set to a NUL character that
    never occurs in text exports."""
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("nullValue", "\u0000")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_fields(spark: SparkSession, path: str, names: list[str], sep: str = ",", header: bool = False) -> DataFrame:
    """Text lines split by position on a literal separator, with no quote handling."""
    lines = spark.read.text(path)
    if header:
        first = lines.first()
        if first is not None:
            lines = lines.where(F.col("value") != F.lit(first["value"]))
    parts = F.split(F.col("value"), "\\" + sep if not sep.isalnum() else sep)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One JSON object per line with a declared schema; malformed lines give NULLs."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with headered CSV; one file only on request (that funnels
    all rows through one task, so it is for small outputs)."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
