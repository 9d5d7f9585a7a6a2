"""Pack tokenized documents into sequences of a fixed length.

Minimum bin slack: the longest piece that is left opens a sequence, and a
subset-sum over the lengths that are left finds the combination that fills it
best.  Pieces of one length are alike, so only their counts matter: the search
works on a table with one row per length, and a combination is repeated as long
as its lengths last.  The plan's size thus depends on the sequence length, not on
the number of documents.  Each piece then finds its place from its rank among
the pieces of its length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.llm.terms import text_slices
from promoscope.session import run_folder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = 0                           # id after each document
PART_CHARS = 1 << 20
_CUT = re.compile(r"(?<=\w)(?=[ \n])")  # no token reaches over such a place
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, rank long"


def load_encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, from the lines of a rank file."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + PART_CHARS) if len(text) - at > PART_CHARS else None
            upto = cut.start() if cut else len(text)
            part = text[at:upto]
            ids = encoding.encode(part, allowed_special="all") if END_OF_TEXT in part else encoding.encode_ordinary(part)
            parts.append(np.array(ids, "<u4"))
            at = upto
        return np.concatenate([*parts, np.array([SEPARATOR], "<u4")])

    return encode


def fullest_fill(left: Counter[int], room: int) -> Counter[int]:
    """The pieces, by length, whose total comes closest to ``room`` without passing it.

    Bit i of ``sums`` says that some choice of pieces has the total i."""
    sums, whole, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in left if n <= room), reverse=True):
        copies, take = min(left[length], room // length), 1
        while copies and not sums >> room:
            take = min(take, copies)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & whole
            copies -= take
            take *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], room: int) -> np.ndarray:
    """Which sequences take which pieces.

    Columns: length, rank of the first piece, pieces in each sequence, first
    sequence, offset of the first piece in it.  Sorted by length and rank."""
    left, used, sequence, rows = Counter(counts), Counter(), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest_fill(+left, room - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        left = +left
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, ranks: bytes, room: int, keep_ids: bool) -> DataFrame:
    """Tokenize whole texts and cut long ones; only a document's first piece can be shorter than ``room``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block = load_encoder(ranks), TaskContext.get().partitionId()
        seen = np.zeros(room + 1, np.int64)
        for batch in text_slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "")
                cuts = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    own = ids[a:b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(own), block, seen[b - a], own))
                    seen[b - a] += 1
            columns = list(zip(*rows))
            if not keep_ids:
                columns = columns[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = PIECES + (", ids array<long>" if keep_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, rank_file: str, room: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Give every piece of every document a place in a sequence of at most ``room`` tokens.

    ``rank_file`` is a byte-level BPE vocabulary in tiktoken's format.  Every
    document ends with id 0; only documents longer than ``room`` are cut.
    Returns doc_id, piece (from 0), start, length, ids_crc32, sequence_id and
    offset, with ``keep_ids`` also ids.  Offsets in a sequence leave no gap.

    Null and empty texts are one token long.  Rows without a doc_id and rows
    that repeat one are packed like any other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "packing")
    ranks = spark.read.format("binaryFile").load(rank_file).first().content if "://" in rank_file else open(rank_file, "rb").read()
    cut_documents(docs, ranks, room, keep_ids).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, room)
    first = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy() + batch.column("before").to_numpy()
            _, start, n, sequence, offset = plan[np.searchsorted(first, (length << 48) + rank, "right") - 1].T
            sequences, within = np.divmod(rank - start, np.maximum(n, 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence + sequences), pa.array(offset + within * length)],
                [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("block", "rank")]
    schema = ", ".join(f"{c} {t}" for c, t in pieces.select(*kept).dtypes) + ", sequence_id long, offset long"
    return pieces.join(starts, ["length", "block"]).mapInArrow(place, schema)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces that were packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p.ids)).alias("ids"))
