"""Shared helpers for operators that read whole document texts in Arrow batches.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
which is how ``bytes.split()`` cuts; ``bytes.lower()`` changes A-Z only.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_path, ship_package

#: Rows and text bytes handled at once inside a task.
SLICE_ROWS = 1000
SLICE_BYTES = 4_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """doc_id and the text's UTF-8 bytes; other columns are not read."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches bounded by rows and by text bytes (one row at least)."""
    for batch in batches:
        sizes = np.array([len(x) if x is not None else 0 for x in _views(batch[column])], dtype=np.int64)
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and (total + size > SLICE_BYTES or i - start >= SLICE_ROWS):
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def _views(column: pa.Array) -> Iterator[memoryview | None]:
    for x in column:
        yield x.as_buffer() if x.is_valid else None


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The batch's texts as bytes; null reads as empty."""
    return [x if x is not None else b"" for x in batch[column].to_pylist()]


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | dict], schema: str) -> DataFrame:
    """Apply ``function`` to bounded batches; it returns a record batch or a dict of columns."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = function(batch)
            yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pydict(out)
        # Workers live on for other stages; what this one took goes back now.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)


def id_remainder(doc_id, modulus: int):
    """crc32 of the id's decimal text, modulo ``modulus``: the fold of a document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def fold_of(doc_id: int | None, modulus: int) -> int | None:
    """``id_remainder`` in plain Python."""
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % modulus


def within_bytes(rows: DataFrame, label: str, budget: int) -> DataFrame:
    """Whole documents (doc_id, text, ``label``) in order of their id's hash, until ``budget`` bytes of a label are full."""
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    before = F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("bytes_before", F.coalesce(before, F.lit(0))).where(F.col("bytes_before") < budget).drop("bytes_before")


def stored_run(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a fresh folder of the shared work area and read it back.

    Later jobs then start from files that every executor sees, so a lost
    executor repeats no work of the stages before.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Memo(dict):
    """A per-worker cache of ``function(key)`` for ``limit`` keys.

    Frequent keys come early, so a full cache is kept; it is emptied once
    ``patience`` times as many keys have missed it, as when the texts change.
    """

    def __init__(self, function: Callable, limit: int = 400_000, patience: int = 1):
        super().__init__()
        self.function, self.limit, self.patience, self.missed = function, limit, patience, 0

    def __missing__(self, key):
        value = self.function(key)
        if len(self) < self.limit:
            self[key] = value
        else:
            self.missed += 1
            if self.missed >= self.patience * self.limit:
                self.clear()
                self.missed = 0
        return value
