"""Helpers shared by the corpus operators: row identity, carried columns, batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir
from tidewater.sources import lake

HELD_OUT_FOLDS = 5
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """64-bit identity of a row: equal for rows with the same id and text."""
    return F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("?")), F.coalesce(F.col(text), F.lit("")))


def carried(docs: DataFrame) -> DataFrame:
    """All columns packed into one struct ``row`` beside ``key``, so that columns which
    an operator adds cannot clash with columns the caller has."""
    return docs.select(row_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that models never learn labels from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run in this block as soon as it ends. For
    steps whose plans are not run again, so that only one step's files lie on the disks."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under the shared folder and read it back: cuts the
    lineage, survives lost executors and is computed once."""
    return _written(df, run_dir(df.sparkSession, name))


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored``, but the table is removed when the block ends. For large tables that
    only the step in the block reads."""
    path = run_dir(df.sparkSession, name)
    try:
        yield _written(df, path)
    finally:
        lake.remove(df.sparkSession, path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + max_bytes, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b
