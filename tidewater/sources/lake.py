"""Parquet tables kept in folders, partitioned by a column (``<table>/<col>=<value>/``).

These helpers give the table operations the warehouse needs without a catalog:
read a table that may not exist yet, replace whole partitions, and clear one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with ``schema`` (partition column included), or an
    empty frame of that schema when nothing has been written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def describe(spark: SparkSession, path: str) -> DataFrame:
    """Columns of the stored table at ``path`` with their types and comments, as the
    writer stored them in the Parquet schema."""
    fields = spark.read.parquet(path).schema.fields
    rows = [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, comment string")


def create_empty(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table when it does not exist yet."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite exactly the partitions present in ``df``; others stay.

    The rows are rebalanced on the partition column first, so each partition value
    is written by few tasks (few files per day rather than one per task and day);
    adaptive execution splits a value holding a large share of the rows across
    several tasks and merges small ones."""
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def clear_partitions(spark: SparkSession, path: str, schema: StructType, column: str, values) -> None:
    """Leave the listed partitions present but empty.

    A dynamic overwrite never touches a partition the new data lacks, so a day that
    lost all its rows is emptied here explicitly."""
    data_schema = StructType([f for f in schema.fields if f.name != column])
    empty = spark.createDataFrame([], data_schema)
    for value in values:
        empty.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run (round tables of
    iterative jobs); never called on paths that came from callers or settings."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
