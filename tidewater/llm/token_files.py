"""Token ids of a corpus in flat binary files that training jobs map into memory.

A corpus is a folder of parts in ascending ``doc_id`` order. Part ``<name>`` has

- ``<name>.ids``: the token ids of its documents one after another, little-endian
  unsigned integers of 16 bits (32 if the vocabulary needs them);
- ``<name>.offsets``: where each document begins in them, 64-bit, and the part's end;
- ``<name>.docs``: the document ids, 64-bit; the smallest 64-bit integer stands for NULL.

The table of parts has each part's ``name``, ``n_docs``, ``n_tokens``, ``width`` in bytes
and ``base``, the ids in all parts before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import row_key, slices, stored
from tidewater.llm.tokenization import WordEncoder

NO_ID = np.iinfo(np.int64).min
BATCH_BYTES = 4 << 20


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text with the tokenizer file and write the parts into ``folder``, a
    path or address that all executors reach. ``end_id`` closes each document; a NULL or
    empty text has only that. Documents of the same id stand next to each other.

    Returns the table of parts. A part written by a lost or repeated task is not in the
    table, since each attempt uses names of its own.
    """

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        number, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        total, n_docs = 0, 0
        with (
            files.open_output_stream(f"{root}/{name}.ids") as ids,
            files.open_output_stream(f"{root}/{name}.offsets") as offsets,
            files.open_output_stream(f"{root}/{name}.docs") as names,
        ):
            offsets.write(np.zeros(1, "<i8").tobytes())
            for batch in slices(batches, "text", BATCH_BYTES):
                coded = encoder.encode(batch.column("text").to_pylist())
                ids.write(end.join(coded) + end)
                ends = total + np.cumsum([len(x) // encoder.dtype.itemsize + 1 for x in coded])
                offsets.write(ends.astype("<i8").tobytes())
                names.write(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                total, n_docs = int(ends[-1]), n_docs + len(coded)
        yield pa.RecordBatch.from_pylist(
            [{"part": number, "name": name, "n_docs": n_docs, "n_tokens": total, "width": encoder.dtype.itemsize}]
        )

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("key"))
        .repartitionByRange("doc_id", "key")
        .sortWithinPartitions("doc_id", "key")
        .select("doc_id", "text")
    )
    parts = stored(
        ordered.mapInArrow(write_part, "part long, name string, n_docs long, n_tokens long, width long"), "token-parts"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(folder: str, file: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped where it lies on a mounted disk, else read."""
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    if not files.get_file_info(f"{root}/{file}").size:
        return np.zeros(0, dtype)
    if isinstance(files, pyarrow.fs.LocalFileSystem):
        return np.memmap(f"{root}/{file}", dtype, "r")
    with files.open_input_file(f"{root}/{file}") as f:
        return np.frombuffer(f.read(), dtype)


def read(parts: DataFrame, folder: str) -> DataFrame:
    """Per document of the parts: ``doc_id``, ``start`` (ids before it in the corpus),
    ``n_tokens`` and ``ids_crc32`` (of its ids as 32-bit integers)."""

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                if not part["n_docs"]:
                    continue
                name = part["name"]
                ids = _mapped(folder, f"{name}.ids", f"<u{part['width']}")
                offsets, docs = _mapped(folder, f"{name}.offsets", "<i8"), _mapped(folder, f"{name}.docs", "<i8")
                at = offsets.tolist()
                crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(docs), mask=np.array(docs == NO_ID)),
                        pa.array(offsets[:-1] + part["base"]),
                        pa.array(np.diff(offsets)),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = parts.repartition(max(1, parts.count()))
    return spread.mapInArrow(read_parts, "doc_id long, start long, n_tokens long, ids_crc32 long")
