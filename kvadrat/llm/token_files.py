"""Token ids in patched frame-of-reference blocks, written and read by Spark.

Each block of ``BLOCK`` ids stores its minimum and packs the differences in
as many bits as a high percentile of them needs; the few larger ones go to an
exception list that patches the block when read.  An index of block starts
lets a reader unpack one block alone.

Files are Parquet rows: one row is a segment of a shard, with the packed
blocks as bytes and the documents in it.  Shards are ranges of doc_id, in
ascending order, so the ids of all files in order are one stream.  Spark's
writer commits them, so a lost executor leaves no half-written file.

Segment bytes (little endian): ids and blocks as u4; then per block its
minimum u4, start in 8-byte words u4, exception count u2 and width u1; then
the packed words u8; then per exception its place in the block u1 and its
difference u4.

Defined results: null encodes as the empty text (the end id alone); rows that
repeat a doc_id follow each other in order of their text; null ids come first;
an empty table gives files without rows; extra columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_path
from .texts import id_and_text, map_texts, texts_of
from .token_counts import encoder

BLOCK = 256
PERCENTILE = 0.98
SEGMENT_SCHEMA = "shard int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, blocks binary"


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _lanes(width: int):
    """For 64 packed values: each one's word and shift."""
    return [(i, (i * width) >> 6, (i * width) & 63) for i in range(64)]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(n, BLOCK) values of ``width`` bits to (n, BLOCK * width / 64) words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T.astype(np.uint64))
    out = np.zeros((width, lanes.shape[1]), dtype=np.uint64)
    for i, word, shift in _lanes(width):
        out[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    packed = np.ascontiguousarray(words.reshape(-1, width).T)
    out = np.empty((64, packed.shape[1]), dtype=np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i, word, shift in _lanes(width):
        value = packed[word] >> np.uint64(shift)
        if shift + width > 64:
            value |= packed[word + 1] << np.uint64(64 - shift)
        out[i] = value & mask
    return np.ascontiguousarray(out.T).reshape(len(words), BLOCK)


def pack_ids(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Any unsigned 32-bit ids as one segment's bytes."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.empty(blocks * BLOCK, dtype=np.uint32)
    padded[:n] = ids
    padded[n:] = ids[-1] if n else 0
    padded = padded.reshape(blocks, BLOCK)
    least = padded.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = padded - least[:, None]
    rank = min(BLOCK - 1, int(percentile * BLOCK))
    widths = np.maximum(1, _bit_lengths(np.partition(rest, rank, axis=1)[:, rank])) if blocks else np.zeros(0, np.int64)
    large = rest >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    block_of, place = np.nonzero(large)
    exceptions = rest[block_of, place]
    rest[block_of, place] = 0
    words = BLOCK // 64 * widths
    starts = np.cumsum(words) - words
    packed = np.empty(int(words.sum()), dtype="<u8")
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        packed[starts[at][:, None] + np.arange(BLOCK // 64 * width)] = _pack(rest[at], int(width))
    return b"".join([
        np.array([n, blocks], "<u4").tobytes(), least.astype("<u4").tobytes(), starts.astype("<u4").tobytes(),
        large.sum(axis=1).astype("<u2").tobytes(), widths.astype("u1").tobytes(), packed.tobytes(),
        place.astype("u1").tobytes(), exceptions.astype("<u4").tobytes(),
    ])


class Segment:
    """A packed segment, readable whole or block by block."""

    def __init__(self, data: bytes):
        self.n, blocks = (int(x) for x in np.frombuffer(data, "<u4", 2))
        at = 8
        columns = []
        for kind in ("<u4", "<u4", "<u2", "u1"):
            columns.append(np.frombuffer(data, kind, blocks, at))
            at += columns[-1].nbytes
        self.least, self.starts, self.counts, widths = columns
        self.widths = widths.astype(np.int64)
        self.words = np.frombuffer(data, "<u8", int(self.widths.sum()) * (BLOCK // 64), at)
        at += self.words.nbytes
        total = int(self.counts.sum())
        self.places = np.frombuffer(data, "u1", total, at)
        self.exceptions = np.frombuffer(data, "<u4", total, at + total)
        self.patches = np.cumsum(self.counts, dtype=np.int64) - self.counts

    def block(self, number: int) -> np.ndarray:
        """The ids of one block, found by the index of block starts."""
        width, start = int(self.widths[number]), int(self.starts[number])
        out = _unpack(self.words[None, start:start + BLOCK // 64 * width], width)[0]
        patch = slice(self.patches[number], self.patches[number] + self.counts[number])
        out[self.places[patch]] = self.exceptions[patch]
        return (out + self.least[number])[:self.n - number * BLOCK]

    def ids(self) -> np.ndarray:
        out = np.empty((len(self.widths), BLOCK), dtype=np.uint32)
        for width in np.unique(self.widths):
            at = np.flatnonzero(self.widths == width)
            words = self.words[self.starts[at][:, None].astype(np.int64) + np.arange(BLOCK // 64 * width)]
            out[at] = _unpack(words, int(width))
        out[np.repeat(np.arange(len(self.widths)), self.counts), self.places] = self.exceptions
        return (out + self.least[:, None]).reshape(-1)[:self.n]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id``, and write all ids in ascending doc_id order."""
    end = int(end_id).to_bytes(4, "little")
    count = {}

    def run(batch: pa.RecordBatch) -> dict:
        shard = TaskContext.get().partitionId()
        number = count[shard] = count.get(shard, -1) + 1
        found = encoder(tokenizer_path).encode([t.decode("utf-8", "replace") for t in texts_of(batch)])
        ids = np.frombuffer(b"".join([x + end for x in found]), dtype="<u4")
        return {
            "shard": pa.array([shard], pa.int32()), "segment": pa.array([number], pa.int32()), "n_ids": [len(ids)],
            "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "lengths": pa.array([[len(x) // 4 + 1 for x in found]], pa.list_(pa.int64())), "blocks": [pack_ids(ids)],
        }

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_texts(ordered, run, SEGMENT_SCHEMA).write.parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start in the stream, n_tokens and the crc32 of its ids."""
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(Segment(row["blocks"]).ids().astype("<u4", copy=False)).cast("B")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "segment": pa.array([row["segment"]] * len(ends), pa.int32()),
                    "place": starts, "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    rows = files.mapInArrow(run, "doc_id long, shard int, segment int, place long, n_tokens long, ids_crc32 long")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("shard", "segment", "n_ids")
    # One row per shard, so the window without a key stays small.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("all_ids")).select(
        "shard", F.coalesce(F.sum("all_ids").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"))
    inside = F.coalesce(F.sum("n_ids").over(before.partitionBy("shard").orderBy("segment")), F.lit(0))
    begins = sizes.select("shard", "segment", inside.alias("inside")).join(shards, "shard").select(
        "shard", "segment", (F.col("inside") + F.col("shard_start")).alias("begin"))
    return rows.join(begins, ["shard", "segment"]).select(
        "doc_id", (F.col("begin") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_stream(docs: DataFrame, tokenizer_path: str, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Write the files (to ``path`` or a fresh folder of the work area) and return what they hold."""
    path = path or new_run_path(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_path, path, end_id)
    return read_token_index(docs.sparkSession, path)
