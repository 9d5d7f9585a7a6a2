"""Ranked lexical search in an index that is stratified by document length.

The score of a term depends on a document only through the term's frequency and
the length normaliser m.  So each block of the index groups its documents by equal
m, and a term's postings by frequency within such a stratum: one impact serves
all postings of a group.  For every query, the highest impacts of a stratum bound
the scores of its documents.  Strata are visited by falling bound, and the visit
ends when no bound reaches the k-th best score that the task has found so far.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.llm.terms import LETTERS_AND_DIGITS, lowered_runs, split_terms, text_slices
from promoscope.session import run_folder

QUERY_ROWS, QUERY_BYTES = 2_000, 8 << 20        # queries of one pass over the index
FIRST_VISIT = 8                                 # strata; every further visit takes twice as many
RESULT = "query int, doc_id long, score long"


@dataclass
class Postings:
    """The postings of one block of documents.

    A group holds the documents of one stratum in which a term has one frequency."""

    doc_ids: np.ndarray         # documents by normaliser
    strata: np.ndarray          # normaliser of each stratum
    terms: np.ndarray           # groups of term i are terms[i]:terms[i + 1]
    stratum: np.ndarray         # stratum of each group
    frequency: np.ndarray
    starts: np.ndarray          # documents of group i are documents[starts[i]:starts[i + 1]]
    documents: np.ndarray       # places in doc_ids


@dataclass
class Index:
    """Corpus counts and the table of index blocks (words, postings)."""

    n_documents: int
    n_terms: int
    blocks: DataFrame


def normaliser(lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """25 plus 75 times a document's length relative to the mean, rounded down."""
    known, back = np.unique(lengths, return_inverse=True)
    return np.array([25 + 75 * n * n_documents // n_terms for n in known.tolist()], np.int64)[back]


def index_texts(doc_ids: np.ndarray, texts: pa.Array, n_documents: int, n_terms: int) -> tuple[pa.Table, Postings]:
    """Names and document frequencies of the terms, and their postings."""
    found = split_terms(texts, LETTERS_AND_DIGITS)
    m = normaliser(np.diff(found.bounds), n_documents, n_terms)
    order = np.argsort(m, kind="stable")
    strata, stratum_of = np.unique(m[order], return_inverse=True)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))

    text, code, frequency = found.per_text()
    document = place[text]
    by_group = np.lexsort((document, frequency, stratum_of[document], code))
    document, code, frequency = document[by_group], code[by_group], frequency[by_group]
    stratum = stratum_of[document]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (stratum[1:] != stratum[:-1]) | (frequency[1:] != frequency[:-1])
    starts = np.flatnonzero(new)
    words = pa.table({"term": found.names, "n": np.bincount(code, minlength=len(found.names))})
    return words, Postings(doc_ids[order], strata, np.searchsorted(code[starts], np.arange(len(found.names) + 1)),
                           stratum[starts].astype(np.int32), frequency[starts].astype(np.int32),
                           np.append(starts, len(code)).astype(np.int32), document.astype(np.int32))


def build_index(docs: DataFrame) -> Index:
    """Index all texts of (doc_id, text), block by block, into the shared folder.

    Texts without a term don't count as documents; rows without a doc_id are left out."""
    spark = docs.sparkSession
    docs = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n = np.diff(lowered_runs(batch.column("text"), LETTERS_AND_DIGITS)[3])
            yield pa.RecordBatch.from_pydict({"documents": [int((n > 0).sum())], "terms": [int(n.sum())]})

    size = docs.select("text").mapInArrow(measure, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    n_documents, n_terms = size[0] or 0, size[1] or 0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, postings = index_texts(batch.column("doc_id").to_numpy(), batch.column("text"), n_documents, max(n_terms, 1))
            yield pa.RecordBatch.from_pydict({k: pa.array([zstandard.compress(pickle.dumps(v), 3)], pa.binary())
                                              for k, v in (("words", words), ("postings", postings))})

    path = run_folder(spark, "lexical-index")
    schema = "words binary, postings binary"
    docs.mapInArrow(index, schema).write.option("compression", "uncompressed").parquet(path)
    return Index(n_documents, n_terms, spark.read.schema(schema).parquet(path))


def _load(packed: pa.Scalar) -> pa.Table | Postings:
    return pickle.loads(zstandard.decompress(packed.as_py()))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges start:start + length, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def search_block(block: Postings, impact: np.ndarray, codes: np.ndarray, weights: np.ndarray, k: int,
                 best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Update a query's k best (scores, doc_ids) with the documents of a block."""
    first, n = block.terms[codes], block.terms[codes + 1] - block.terms[codes]
    groups, weight = _ranges(first, n), np.repeat(weights, n)
    gain, stratum = weight * impact[groups], block.stratum[groups]
    highest = np.append((stratum[1:] != stratum[:-1]), True)    # impacts rise with the frequency
    highest[np.cumsum(n)[n > 0] - 1] = True
    bounds = np.zeros(len(block.strata), np.int64)
    np.add.at(bounds, stratum[highest], gain[highest])

    order, at, step = np.argsort(-bounds, kind="stable"), 0, FIRST_VISIT
    scores = np.zeros(len(block.doc_ids), np.int64)
    while at < len(order):
        enough = max(int(best[0][-1]), 1) if len(best[0]) == k else 1
        visit = order[at:at + step]
        visit = visit[bounds[visit] >= enough]
        if not len(visit):
            break
        chosen = np.zeros(len(bounds), bool)
        chosen[visit] = True
        inside = chosen[stratum]
        start = block.starts[groups[inside]].astype(np.int64)
        length = block.starts[groups[inside] + 1] - start
        documents = block.documents[_ranges(start, length)]
        np.add.at(scores, documents, np.repeat(gain[inside], length))
        near = np.unique(documents)
        near = near[scores[near] >= enough]
        if len(near):
            found, ids = np.append(best[0], scores[near]), np.append(best[1], block.doc_ids[near])
            top = np.lexsort((ids, -found))[:k]
            best = found[top], ids[top]
        at, step = at + step, 2 * step
    return best


def _search_part(index: Index, texts: list[str], k: int) -> DataFrame:
    """The k best documents of every query that each task finds: (query, doc_id, score)."""
    terms = split_terms(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
    names = terms.names
    queries = [Counter(terms.codes[a:b].tolist()) for a, b in zip(terms.bounds[:-1], terms.bounds[1:])]

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(names), np.int64)
        for batch in batches:
            for packed in batch.column("words"):
                words = _load(packed)
                place = pc.index_in(words.column("term").combine_chunks(), value_set=names).fill_null(-1).to_numpy()
                n[place[place >= 0]] += words.column("n").to_numpy()[place >= 0]
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(len(n))), "n": pa.array(n)})

    held = dict(index.blocks.select("words").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    weight = np.array([math.floor(1000 * math.log((2 * index.n_documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(names))], np.int64)
    wanted = [(np.array(sorted(q), np.int64), np.array([q[t] for t in sorted(q)], np.int64)) for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for batch in batches:
            for words, postings in zip(batch.column("words"), batch.column("postings")):
                place = pc.index_in(names, value_set=_load(words).column("term").combine_chunks()).fill_null(-1).to_numpy()
                block = _load(postings)
                frequency = block.frequency.astype(np.int64)
                impact = 1_000_000_000 * frequency // (1000 * frequency + 8 * block.strata[block.stratum])
                for i, (own, repeats) in enumerate(wanted):
                    there = (place[own] >= 0) & (weight[own] > 0)
                    if there.any():
                        own, repeats = own[there], repeats[there]
                        best[i] = search_block(block, impact, place[own].astype(np.int64), weight[own] * repeats, k, best[i])
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat(np.arange(len(best)), [len(b[0]) for b in best]), pa.int32()),
            "doc_id": pa.array(np.concatenate([b[1] for b in best])), "score": pa.array(np.concatenate([b[0] for b in best]))})

    return index.blocks.mapInArrow(search, RESULT)


def search(index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every row of (item_id, text).

    Returns item_id, rank, doc_id and score, only scores above 0; equal scores are
    ranked by doc_id.  Queries without a term that some document holds return
    nothing, and each of several rows with one item_id gets its own list.  Rows of the
    corpus that repeat a doc_id are ranked one by one.  Large query sets are
    searched in parts, with one pass over the index for each.
    """
    spark = queries.sparkSession
    path = run_folder(spark, "search")
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = queries.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, -(-size[0] // QUERY_ROWS), -(-size[1] // QUERY_BYTES))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    results = []
    for part in range(parts):
        rows = queries.filter(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {part}")).collect()
        if rows and index.n_terms:
            ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
            (_search_part(index, [r.text for r in rows], k).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
             .join(ids, "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{path}/{part}"))
            results.append(f"{path}/{part}")
    schema = queries.select("item_id", F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"), F.lit(1).cast("long").alias("score")).schema
    return spark.read.schema(schema).parquet(*results) if results else spark.createDataFrame([], schema)
