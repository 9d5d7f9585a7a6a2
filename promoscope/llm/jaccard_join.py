"""Exact near-duplicate groups: Jaccard similarity join over word shingles.

The join works on an inverted index of shingles and skips through it in two ways.

*Index level.*  All sets are ordered by shingle frequency, rarest first.  Two
sets of sizes m and n can only link when they share at least t/(1+t)*(m+n)
shingles, so a shingle at a late position of a set cannot be their first common
one, and shingles that occur in one document alone never match.  Sets with too
few shared shingles leave the index, and list entries beyond the reach of their
position are skipped in whole size blocks.

*Answer level.*  Each index list names a pivot: the entry with the smallest share
of unshared shingles, which sits in the middle of a group of near copies.  Every
set of the list is compared with the pivot.  Its answers are then derived from
the pivot's: sets that link to the same pivot are already in one group, and for
the others the overlaps with the pivot bound their overlap with each other.
Only pairs that pass that bound are compared in a second step.

*Links inside groups.*  Once the groups are known, the links of every set are
counted within its group.  Large groups are dealt into parts, and each two parts
meet once.  There, too, the overlaps with a pivot accept or reject most pairs, and
only the undecided ones are compared.  Only counts leave this step, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm import exchange
from promoscope.llm.components import connected_components
from promoscope.llm.words import mix, shingles, split_words
from promoscope.session import run_folder

SETS = ("doc_id long, n_shingles long, set_hash binary, n_alone long, "
        "prefix array<long>, positions array<int>, shared binary")
PART_SETS, PART_SHINGLES = 256, 1 << 18     # limits of a part of a group
MOST_SENT = 100_000
SLAB = 8192                                 # shingles that are compared at a time


def _document_sets(docs: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, one after the other, and their bounds."""
    words = split_words(docs.column("text"), lower=True)
    sets = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        sets.append(np.unique(shingles(words.hashes[a:b], min(k, max(b - a, 1)))))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64),
            np.cumsum([0, *map(len, sets)]))


def shingle_sets(docs: DataFrame, threshold: int, k: int) -> DataFrame:
    """One row per document: set size and hash, and what the index needs of it.

    ``prefix`` (with ``positions``) holds the shingles under which the set must
    meet any partner, ``shared`` all its shingles that other documents hold too;
    both are null when too few are shared for any link."""
    blocks = exchange.pack_blocks(docs, "shingles")
    buckets = exchange.bucket_count(blocks, 6)

    def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known, back, n = np.unique(exchange.short_keys(keys, buckets), return_inverse=True, return_counts=True)
        return known, back, np.minimum(n, 255)

    def ask(block: int, table: pa.Table) -> pa.RecordBatch:
        known, _, n = counted(_document_sets(table, k)[0])
        return exchange.request_short_rows(block, known, n.astype("u1"), buckets)

    def describe(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, bounds = _document_sets(table, k)
        known, back, n = counted(keys)
        held, totals = exchange.answered(answers, "u4")
        n[np.searchsorted(known, held)] = totals
        count = n[back]
        rows: list[tuple] = []
        for doc_id, a, b in zip(table.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            own, df = keys[a:b], count[a:b]
            size, common = b - a, int((df > 1).sum())
            need = -(-threshold * size // 100)
            set_hash = np.array([own.sum(), mix(own ^ np.uint64(size)).sum()], np.uint64).tobytes()
            if not size or common < need:
                rows.append((doc_id, size, set_hash, size - common, None, None, None))
                continue
            order = np.lexsort((own, df))
            at = np.arange(size - common, size - need + 1)
            rows.append((doc_id, size, set_hash, size - common, own[order[at]].astype(np.int64), at, own[df > 1].tobytes()))
        return pa.table({
            "doc_id": pa.array([r[0] for r in rows], pa.int64()), "n_shingles": pa.array([r[1] for r in rows], pa.int64()),
            "set_hash": pa.array([r[2] for r in rows], pa.binary()), "n_alone": pa.array([r[3] for r in rows], pa.int64()),
            "prefix": pa.array([r[4] for r in rows], pa.list_(pa.int64())),
            "positions": pa.array([r[5] for r in rows], pa.list_(pa.int32())),
            "shared": pa.array([r[6] for r in rows], pa.binary())})

    totals = exchange.combine_keys(exchange.map_blocks(blocks, ask, exchange.REQUEST), "sum", "u4", "u1")
    return exchange.map_answers(blocks, totals, describe, SETS)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``overlap``, the number of common shingles, to pairs (a, b, ...)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [len(np.intersect1d(np.frombuffer(x.as_buffer(), "u8"), np.frombuffer(y.as_buffer(), "u8"), True))
                     for x, y in zip(batch.column("shared_a"), batch.column("shared_b"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("a", "b", "size_a", "size_b")] + [pa.array(found, pa.int64())],
                ["a", "b", "size_a", "size_b", "overlap"])

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("shared").alias(f"shared_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "size_a", "size_b", "shared_a", "shared_b")
            .mapInArrow(count, "a long, b long, size_a long, size_b long, overlap long"))


def _links(sets: list[np.ndarray], sizes: np.ndarray, low: np.ndarray, high: np.ndarray, threshold: int) -> np.ndarray:
    """Which of the sets numbered ``low`` (rows) link with which of ``high`` (columns).

    ``sets`` holds shared shingles only, ``sizes`` counts all."""
    held = np.array([len(s) for s in sets])
    starts = np.cumsum(held) - held
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    pivot = int(np.argmax(np.add.reduceat(n[column], starts) / held))
    in_pivot = np.zeros(len(n), np.int64)
    in_pivot[column[starts[pivot]:starts[pivot] + held[pivot]]] = 1
    near = np.add.reduceat(in_pivot[column], starts)
    far = held - near

    need = threshold * (sizes[low][:, None] + sizes[high])
    at_least = near[low][:, None] + near[high] - held[pivot]
    at_most = np.minimum(near[low][:, None], near[high]) + np.minimum(far[low][:, None], far[high])
    linked = (100 + threshold) * at_least >= need
    undecided = ~linked & ((100 + threshold) * at_most >= need)
    rows, columns = np.flatnonzero(undecided.any(axis=1)), np.flatnonzero(undecided.any(axis=0))
    if len(rows):
        common = np.where(n > 1, np.cumsum(n > 1) - 1, -1)[column]

        def slab(chosen: np.ndarray, start: int) -> np.ndarray:
            out = np.zeros((len(chosen), SLAB), np.float32)
            for i, j in enumerate(chosen):
                own = common[starts[j]:starts[j] + held[j]] - start
                out[i, own[(own >= 0) & (own < SLAB)]] = 1
            return out

        overlap = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, int((n > 1).sum()), SLAB):
            overlap += (slab(low[rows], start) @ slab(high[columns], start).T).astype(np.int64)
        chosen = np.ix_(rows, columns)
        linked[chosen] = (100 + threshold) * overlap >= need[chosen]
    return linked & (low[:, None] != high)


def _count_links(groups: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """With how many other sets of its group every set links: (set_hash, n_shingles, n_links)."""
    def count(table: pa.Table) -> pa.Table:
        _, once = np.unique(np.array(table.column("set_hash").to_pylist(), object), return_index=True)
        table = table.take(pa.array(once))
        part, other = table.column("part").to_numpy(), table.column("other").to_numpy()
        low, high = np.flatnonzero(part <= other), np.flatnonzero(part >= other)
        n = np.zeros(len(part), np.int64)
        if len(low) and len(high):
            linked = _links([np.frombuffer(x.as_buffer(), "u8") for x in table.column("shared")],
                            table.column("n_shingles").to_numpy(), low, high, threshold)
            n[high] = linked.sum(axis=0)
            n[low] = linked.sum(axis=1)
        return pa.table({"set_hash": table.column("set_hash"), "n_shingles": table.column("n_shingles"), "n_links": pa.array(n)})

    members = (groups.withColumnRenamed("node", "doc_id").join(sets.select("doc_id", "set_hash", "n_shingles"), "doc_id")
               .groupBy("component", "set_hash", "n_shingles").agg(F.min("doc_id").alias("doc_id")))
    parts = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume")).select(
        "component", "n", F.expr(f"least(n, greatest(ceil(n / {PART_SETS}), ceil(volume / {PART_SHINGLES})))").alias("parts"))
    dealt = members.join(parts, "component")
    larger = (dealt.filter("n > 2").join(sets.select("doc_id", "set_hash", "n_shingles", "shared"), ["doc_id", "set_hash", "n_shingles"])
              .withColumn("part", F.expr("pmod(xxhash64(set_hash), parts)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "part", "other", "set_hash", "n_shingles", "shared")
              .groupBy("component", "low", "high").applyInArrow(count, "set_hash binary, n_shingles long, n_links long")
              .groupBy("set_hash", "n_shingles").agg(F.sum("n_links").alias("n_links")))
    return dealt.filter("n <= 2").select("set_hash", "n_shingles", (F.col("n") - 1).alias("n_links")).unionByName(larger)


def near_duplicate_groups(docs: DataFrame, threshold: int = 75, k: int = 5, count_links: bool = True) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` percent.

    Words are runs of characters other than white space, with A-Z lower-cased;
    a set holds the distinct runs of ``k`` words, or the whole sequence where a
    text has fewer words.  Returns one row per distinct non-null doc_id:
    doc_id, n_shingles, n_links (how many other distinct sets are that similar to
    its own; copies of one set count once; left out without ``count_links``) and component_id,
    the smallest doc_id that links can reach.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat a doc_id count as one document with the largest of their
    sets.  Rows without a doc_id take no part.  Similarity is exact: no pair
    above the threshold is lost, whatever the sizes of groups.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    shingle_sets(docs.filter("doc_id is not null"), threshold, k).write.parquet(f"{folder}/sets")
    described = spark.read.schema(SETS).parquet(f"{folder}/sets")

    # copies of one set: the smallest doc_id stands for all
    able = described.filter("shared is not null")
    able.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    (able.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
     .select("doc_id", "set_hash", "n_shingles", "n_alone", "prefix", "positions", "shared").write.parquet(f"{folder}/distinct"))
    sets = spark.read.parquet(f"{folder}/distinct")

    (sets.select("doc_id", "n_shingles", F.expr("cast(n_alone * 1000000 / n_shingles as long)").alias("alone"),
                 F.expr("explode(arrays_zip(prefix, positions))").alias("e"))
     .select("doc_id", "n_shingles", "alone", F.col("e.prefix").alias("shingle"), F.col("e.positions").alias("position"))
     .write.parquet(f"{folder}/lists"))
    lists = spark.read.parquet(f"{folder}/lists")
    pivots = (lists.groupBy("shingle")
              .agg(F.min(F.struct("alone", "doc_id", "n_shingles")).alias("pivot"), F.count("*").alias("n"))
              .filter("n > 1")
              .select("shingle", F.col("pivot.doc_id").alias("pivot"), F.col("pivot.n_shingles").alias("pivot_size")))
    fits = F.expr(f"100 * least(size_a, size_b) >= {threshold} * greatest(size_a, size_b)")
    linked = F.expr(f"100 * overlap >= {threshold} * (size_a + size_b - overlap)")

    (_overlaps(lists.join(pivots, "shingle").filter("doc_id != pivot")
               .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"),
                       F.col("n_shingles").alias("size_a"), F.col("pivot_size").alias("size_b"))
               .distinct(), sets)
     .write.parquet(f"{folder}/with-pivot"))
    with_pivot = spark.read.parquet(f"{folder}/with-pivot")
    groups = connected_components(with_pivot.filter(linked))

    # lists whose sets are not yet all in one group: compare what the pivot's answers leave open
    entries = (lists.join(pivots, "shingle")
               .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .join(with_pivot.select(F.col("a").alias("doc_id"), F.col("b").alias("pivot"), "overlap"),
                     ["doc_id", "pivot"], "left")
               .select("shingle", "doc_id", "n_shingles", "position", F.coalesce("component", "doc_id").alias("component"),
                       F.coalesce("overlap", F.when(F.expr("doc_id = pivot"), F.col("n_shingles"))).alias("with_pivot")))
    open_lists = entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low < high").select("shingle")
    (entries.join(open_lists, "shingle", "left_semi")
     .withColumn("size_block", F.expr(f"cast(floor(ln(n_shingles) / ln(100 / {threshold})) as int)"))
     .write.parquet(f"{folder}/open"))
    left = spark.read.parquet(f"{folder}/open")
    right = left.select("shingle", F.explode(F.expr("array(size_block - 1, size_block, size_block + 1)")).alias("size_block"),
                        *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "n_shingles", "position", "component", "with_pivot")))
    need = f"ceil({threshold} * (n_shingles + n_shingles_b) / (100 + {threshold}))"
    rest = (left.join(right, ["shingle", "size_block"])
            .filter("doc_id < doc_id_b and component != component_b")
            .filter(f"least(n_shingles - position, n_shingles_b - position_b) >= {need}")
            .filter(f"least(with_pivot, with_pivot_b) + least(n_shingles - with_pivot, n_shingles_b - with_pivot_b) >= {need}")
            .select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"),
                    F.col("n_shingles").alias("size_a"), F.col("n_shingles_b").alias("size_b"))
            .filter(fits).distinct())
    _overlaps(rest, sets).filter(linked).write.parquet(f"{folder}/rest")
    between = with_pivot.filter(linked).unionByName(spark.read.parquet(f"{folder}/rest"))

    final = connected_components(between.select("a", "b"))
    classes = (copies.join(final.withColumnRenamed("node", "first"), "first", "left")
               .select("set_hash", "n_shingles", "n", F.coalesce("component", "first").alias("component")))
    if count_links:
        classes = classes.join(_count_links(final, sets, threshold), ["set_hash", "n_shingles"], "left")
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    # copies of a frequent set would meet in one task, so their class is sent to them; MOST_SENT classes at most
    rows, key = described.select("doc_id", "n_shingles", "set_hash"), ["set_hash", "n_shingles"]
    many = max(1000, (classes.agg(F.sum("n")).first()[0] or 0) // MOST_SENT)
    often = F.broadcast(classes.filter(F.col("n") > many))
    found = (rows.filter("n_shingles > 0").join(often.select(*key), key, "left_anti").join(classes.filter(F.col("n") <= many), key, "left")
             .unionByName(rows.join(often, key))
             .unionByName(rows.filter("n_shingles = 0"), allowMissingColumns=True))
    links = [F.max(F.coalesce("n_links", F.lit(0))).alias("n_links")] if count_links else []
    return found.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), *links,
                                       F.min(F.coalesce("component", "doc_id")).alias("component_id"))
