"""Removal of passages that an earlier document already holds.

Every window of ``window`` words is looked up exactly, and its words go when an
earlier document holds it.  Documents are packed into
reference blocks.  Every block is indexed by anchors: the least 5-word hash of
each window of ``window`` words.  Equal windows have equal anchors, so a block
only has to compare full windows under anchors that another document shares,
and a document meets exactly the blocks that can hold one of its windows.
The factors in the result, runs of words copied from one earlier document, are put
together from the repeated windows afterwards.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm import exchange
from promoscope.llm.words import shingles, split_words

SEED_WORDS = 5
_LAST = np.iinfo(np.int64).max
FACTORS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source_id", pa.int64())]))


def _windows(docs: pa.Table, window: int, anchors: bool) -> tuple:
    """Window hashes, their anchors, the row of each window and the words of a block."""
    words = split_words(docs.column("text"))
    grams = shingles(words.hashes, window)
    row = np.repeat(np.arange(docs.num_rows), np.diff(words.bounds))
    ok = row[:len(grams)] == row[window - 1:] if len(grams) else np.zeros(0, dtype=bool)
    least = None
    if anchors:
        seeds = shingles(words.hashes, min(SEED_WORDS, window))
        reach, span = 1, window - min(SEED_WORDS, window) + 1
        while reach < span:                     # sliding minimum by doubling
            step = min(reach, span - reach)
            seeds = np.minimum(seeds[:-step], seeds[step:]) if len(seeds) > step else seeds[:0]
            reach += step
        least = seeds[ok]
    return grams[ok], least, row[:len(grams)][ok], np.flatnonzero(ok), words


def _ids(docs: pa.Table) -> np.ndarray:
    return docs.column("doc_id").fill_null(_LAST).to_numpy()


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut every word covered by a window that also starts in an earlier document.

    ``docs`` has ``doc_id`` and ``text``; "earlier" means a smaller doc_id.
    Windows are judged on the input, not on what is left of it.  Returns one row
    per input row: doc_id, text (the kept words joined by one space), n_words,
    n_removed and factors (start and length in words, and the earliest document
    with that passage), then the other columns of ``docs``; one that is named
    like a result column is left out.

    Null and empty texts give an empty text.  Rows with equal doc_id don't cut
    each other; a null doc_id counts as the last.  An empty table gives no rows.
    """
    own = ("doc_id", "text", "n_words", "n_removed", "factors")
    rest = [f for f in docs.schema.fields if f.name.lower() not in own]
    blocks = exchange.pack_blocks(docs, "passages", [f.name for f in rest])
    anchor_buckets = exchange.bucket_count(blocks, 30)
    window_buckets = exchange.bucket_count(blocks, 12)

    def ask_anchors(block: int, table: pa.Table) -> pa.RecordBatch:
        keys = np.unique(exchange.short_keys(_windows(table, window, True)[1], anchor_buckets))
        return exchange.request_short_rows(block, keys, np.ones(len(keys), "u1"), anchor_buckets)

    def ask_windows(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return exchange.no_requests()
        shared, _ = exchange.answered(answers, "u4")
        grams, least, row, _, _ = _windows(table, window, True)
        seen = np.isin(exchange.short_keys(least, anchor_buckets), shared)
        grams, ids = grams[seen], _ids(table)[row[seen]]
        order = np.lexsort((ids, grams))
        keys, first = np.unique(grams[order], return_index=True)
        return pa.Table.from_batches([exchange.request_rows(block, keys, ids[order][first], window_buckets)])

    def cut(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        grams, _, row, at, words = _windows(table, window, False)
        ids = _ids(table)
        keys, group = np.unique(grams, return_inverse=True)
        earliest = np.full(len(keys), _LAST)
        np.minimum.at(earliest, group, ids[row])
        answered, vals = exchange.answered(answers, "u8")
        if len(answered):
            earliest[np.searchsorted(keys, answered)] = vals
        source = earliest[group]
        repeated = source < ids[row]
        at, source, row = at[repeated], source[repeated], row[repeated]
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + window, -1)
        removed = np.cumsum(edge)[:-1] > 0
        new = np.ones(len(at), dtype=bool)      # a factor goes on while its source does
        new[1:] = (np.diff(at) != 1) | (np.diff(source) != 0) | (np.diff(row) != 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        factors: list[list] = [[] for _ in range(table.num_rows)]
        for r, s, e, d in zip(row[first].tolist(), at[first].tolist(), at[last].tolist(), source[first].tolist()):
            factors[r].append({"start": s - int(words.bounds[r]), "length": e - s + window, "source_id": d})
        texts, n_removed = [], []
        for i, text in enumerate(table.column("text").to_pylist()):
            gone = removed[words.bounds[i]:words.bounds[i + 1]]
            parts = (text or "").encode().split()
            n_removed.append(int(gone.sum()))
            texts.append(b" ".join(compress(parts, (~gone).tolist()) if n_removed[-1] else parts).decode())
        return pa.table({"doc_id": table.column("doc_id"), "text": pa.array(texts, pa.string()),
                         "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "factors": pa.array(factors, FACTORS)}
                        | {f.name: table.column(f.name) for f in rest})

    anchors = exchange.combine_keys(exchange.map_blocks(blocks, ask_anchors, exchange.REQUEST), "sum", "u4", "u1")
    windows = exchange.combine_keys(exchange.map_answers(blocks, anchors, ask_windows, exchange.REQUEST),
                                    "min", "u8", "i8")
    schema = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("").alias("text"),
                         F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                         F.expr("cast(null as array<struct<start:int,length:int,source_id:long>>)").alias("factors"),
                         *(F.col(f"`{f.name}`") for f in rest)).schema
    return exchange.map_answers(blocks, windows, cut, schema)
