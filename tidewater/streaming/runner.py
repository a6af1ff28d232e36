"""Running stream jobs to completion over stored files, with checkpoints.

A stored table is replayed through the file stream source; ``availableNow`` processes
everything present and stops, and a later start with the same checkpoint resumes
where the last one ended. Outputs go to Parquet folders:

- append sinks write new rows only;
- complete results are rewritten whole after every micro-batch;
- update results are appended with their batch id, so the latest emission per key can
  be read back (``latest_per_window``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.sources import lake


def replay_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stored ``<name>.parquet`` table, one file or a folder of files, read as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = os.path.join(tables_dir, f"{name}.parquet")
    if lake.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_append(stream: DataFrame, out: str, checkpoint: str) -> None:
    q = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_complete(stream: DataFrame, finish, out: str, checkpoint: str) -> None:
    """Complete mode: after each micro-batch ``finish(batch)`` is written over ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(out)

    q = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_update(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Update mode: each micro-batch's changed rows are appended with ``batch_id``.

    A batch id is written at most once per folder, so a batch replayed after a failure
    replaces its own earlier attempt instead of adding to it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    q = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_with_totals(stream: DataFrame, step, out: str, totals: str, schema: StructType, checkpoint: str) -> None:
    """Micro-batches that carry totals of their own from one to the next.

    ``step(batch, totals)`` returns the rows to append and the new totals. Each batch reads
    the totals that the one before stored and stores its own beside them, under its id. A
    batch replayed after a failure so starts from the same totals and replaces its rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = lake.read_or_empty(spark, os.path.join(totals, str(batch_id - 1)), schema)
        rows, after = step(batch, before)
        rows.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
        after.write.mode("overwrite").parquet(os.path.join(totals, str(batch_id)))

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_update_log(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The appended update log, ``batch_id`` included (empty when nothing was emitted)."""
    return lake.read_or_empty(spark, out, schema)


def write_stream(stream: DataFrame, mode: str = "append", fmt: str = "console", **options):
    """Start a streaming query with the given output mode and sink; the console sink
    prints whole values."""
    writer = stream.writeStream.outputMode(mode).format(fmt)
    if fmt == "console":
        writer = writer.option("truncate", False)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer.start()
