"""Document blocks, and an exchange of per-block key statistics.

Corpus-wide questions such as "in how many documents does this shingle occur?"
need a shuffle of every key of every text.  Sending one row per key is costly
and puts all rows of a common key into one task.  Here documents are packed
into blocks of a few megabytes.  Each block sends every distinct key once, with
a value, packed into one binary row per bucket of the hash space.  The bucket
combines the values of equal keys and answers only the blocks whose own value
differs.  A key that a third of all documents hold adds one entry per block, so
no bucket grows with a key's frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.session import run_folder

BLOCK_BYTES = 2 << 20
BUCKET_KEYS = 1 << 20
REQUEST = "block long, bucket int, keys binary, vals binary"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Hand Python workers a few megabytes at a time, unless the session sets a size.

    Spark's default of 64 MB would put dozens of blocks into a worker that works on one."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 * BLOCK_BYTES))


def pack_blocks(docs: DataFrame, label: str, keep: Sequence[str] = ()) -> DataFrame:
    """Pack (doc_id, text, *keep) rows into blocks, stored in the shared folder.

    Each block row holds an Arrow table compressed with zstd.  The written
    table fixes which document is in which block, so a lost executor cannot
    change it."""
    spark = docs.sparkSession
    limit_batches(spark)
    path = run_folder(spark, label)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        held, size, n = [], 0, 0

        def row() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, table.schema, options=options) as out:
                out.write_table(table)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([first + n], pa.int64()), "size": pa.array([size], pa.int64()),
                "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            lengths = pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy()
            at = 0
            while at < batch.num_rows:
                fits = np.searchsorted(np.cumsum(lengths[at:]), BLOCK_BYTES - size, "right")
                upto = min(at + max(int(fits), 0 if held else 1), batch.num_rows)
                if upto > at:
                    held.append(batch.slice(at, upto - at))
                    size += int(lengths[at:upto].sum())
                at = upto
                if at < batch.num_rows:
                    yield row()
                    held, size, n = [], 0, n + 1
        if held:
            yield row()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                 *(F.col(f"`{c}`") for c in keep))
     .mapInArrow(pack, "block long, size long, docs binary")
     .write.option("compression", "uncompressed").parquet(path))
    return spark.read.schema("block long, size long, docs binary").parquet(path)


def unpack(packed: bytes) -> pa.Table:
    """The documents of one block."""
    return pa.ipc.open_stream(packed).read_all().combine_chunks()


def bucket_count(blocks: DataFrame, bytes_per_key: float) -> int:
    """Buckets so that each holds about ``BUCKET_KEYS`` keys at any corpus size."""
    size = blocks.agg(F.sum("size")).first()[0] or 0
    return max(1, int(size / bytes_per_key / BUCKET_KEYS) + 1)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each 64-bit key, from its upper half; it rises with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def request_rows(block: int, keys: np.ndarray, vals: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Ask about a block's sorted distinct 64-bit keys: one row per bucket."""
    cuts = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1, dtype=np.uint64))
    return rows_by_bucket(block, keys, vals, cuts)


def short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and lower half of each key, for questions that bear a rare false match.

    A bucket then needs 4 bytes a key, and as buckets hold a steady number of
    keys, the share of false matches stays the same at any corpus size."""
    return (bucket_of(keys, buckets) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def request_short_rows(block: int, keys: np.ndarray, vals: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Ask about a block's sorted distinct ``short_keys``: one row per bucket."""
    cuts = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
    return rows_by_bucket(block, keys.astype("u4"), vals, cuts)


def rows_by_bucket(block: int, keys: np.ndarray, vals: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_pydict({
        "block": pa.array(np.full(len(full), block), pa.int64()),
        "bucket": pa.array(full, pa.int32()),
        "keys": pa.array([keys[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary()),
        "vals": pa.array([vals[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())})


def combine_keys(requests: DataFrame, how: str, key_type: str, val_type: str) -> DataFrame:
    """Combine the values of equal keys over all blocks (``how``: sum or min).

    Returns (block, bucket, keys, vals) rows with the combined value of each
    key whose value differs from the one its block sent."""
    reduce = {"sum": np.add, "min": np.minimum}[how]

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), key_type) for x in table.column("keys")]
        keys = np.concatenate(parts)
        own = np.concatenate([np.frombuffer(x.as_buffer(), val_type) for x in table.column("vals")])
        sizes = np.array([len(x) for x in parts])
        del parts
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        total = np.empty(len(keys), dtype=np.int64)
        total[order] = np.repeat(reduce.reduceat(own[order].astype(np.int64), first),
                                 np.diff(first, append=len(keys)))
        changed = total != own
        blocks, bucket = table.column("block").to_pylist(), table.column("bucket")[0].as_py()
        rows, at = [], 0
        for block, n in zip(blocks, sizes):
            here = changed[at:at + n]
            if here.any():
                rows.append((block, keys[at:at + n][here].tobytes(), total[at:at + n][here].tobytes()))
            at += n
        return pa.table({
            "block": pa.array([r[0] for r in rows], pa.int64()),
            "bucket": pa.array([bucket] * len(rows), pa.int32()),
            "keys": pa.array([r[1] for r in rows], pa.binary()),
            "vals": pa.array([r[2] for r in rows], pa.binary())})

    return requests.groupBy("bucket").applyInArrow(answer, REQUEST)


def map_blocks(blocks: DataFrame, fn: Callable[[int, pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn(block, documents)`` to each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch.column("block"), batch.column("docs")):
                yield fn(block.as_py(), unpack(docs.as_buffer()))
    return blocks.select("block", "docs").mapInArrow(run, schema)


def map_answers(blocks: DataFrame, answers: DataFrame,
                fn: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``fn(block, documents, answers)`` to each block and its answers.

    A block's answers are at most its own distinct keys, so a group is bounded."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return fn(left.column("block")[0].as_py(), unpack(left.column("docs")[0].as_buffer()), right)
    return (blocks.select("block", "docs").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(run, schema))


def no_requests() -> pa.Table:
    return pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()),
                      ("vals", pa.binary())]).empty_table()


def answered(answers: pa.Table, key_type: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys (with their bucket above them when they are 32 bits long) and values, by key."""
    keys = [np.frombuffer(k.as_buffer(), key_type).astype(np.uint64) for k in answers.column("keys")]
    if key_type == "u4":
        keys = [k | (np.uint64(b) << np.uint64(32)) for k, b in zip(keys, answers.column("bucket").to_pylist())]
    vals = [np.frombuffer(v.as_buffer(), "i8") for v in answers.column("vals")]
    keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    vals = np.concatenate(vals) if vals else np.zeros(0, np.int64)
    order = np.argsort(keys)
    return keys[order], vals[order]
