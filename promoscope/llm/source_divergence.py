"""How far the sources of each language differ in their vocabulary.

A first pass finds the terms that enough documents of a language hold.  Each
language's terms, sorted, become a minimal acyclic transducer that gives every term its
lexicographic ordinal.  A second pass runs all texts through it and counts
ordinals by source; no term text is shuffled there.  Equal values are ranked by
ordinal, which is the terms' own order.

A vocabulary of any size works: it is cut into ranges of terms with a transducer
each, and the texts are passed over once for as many of them as a broadcast may hold.
"""

from __future__ import annotations

import bisect
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.llm.sampling import hashed_sample
from promoscope.llm.terms import LETTERS, lowered_runs, split_terms, text_slices
from promoscope.llm.transducer import build_transducer
from promoscope.session import run_folder

RANGE_TERMS = 200_000               # terms of one transducer, about
BROADCAST_BYTES = 64 << 20          # transducers of one pass over the texts
BLOCK_CELLS = 1 << 21               # terms x sources that are compared at a time
MACHINES = "lang string, part int, n_terms long, size long, machine binary"
COUNTS = "lang string, source string, ordinal long, n long"
SCALE, PRIOR = 1_000_000_000, 5     # shares are in billionths; each count is raised by the prior


def _numbered(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    found = column.dictionary_encode()
    return found.dictionary, found.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """(lang, term) for terms that at least ``least`` documents of the language hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            terms = split_terms(batch.column("text"))
            langs, lang = _numbered(batch.column("lang"))
            text, code, _ = terms.per_text()
            both, n = np.unique(lang[text] * max(len(terms.names), 1) + code, return_counts=True)
            lang, code = np.divmod(both, max(len(terms.names), 1))
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(lang)), terms.names.take(pa.array(code)).cast(pa.binary()).cast(pa.string()),
                                              pa.array(n.astype(np.int64))], ["lang", "term", "n"])

    return (docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("lang", "term"))


def build_transducers(kept: DataFrame, range_terms: int = RANGE_TERMS) -> DataFrame:
    """One transducer for each language and range of terms."""
    parts = -(-kept.count() // range_terms)
    sample = hashed_sample(kept, "term", 100 * parts).select("term").distinct().toPandas()["term"] if parts > 1 else []
    borders = sorted(t.encode() for t in sample)[100::100]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = [bisect.bisect_right(borders, t.encode()) for t in batch.column("term").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], ["lang", "term", "part"])

    def build(table: pa.Table) -> pa.Table:
        machine = pickle.dumps(build_transducer(sorted(t.encode() for t in table.column("term").to_pylist())))
        return pa.table({"lang": table.column("lang").slice(0, 1), "part": table.column("part").slice(0, 1),
                         "n_terms": [table.num_rows], "size": [len(machine)], "machine": pa.array([machine], pa.binary())})

    return kept.mapInArrow(number, "lang string, term string, part int").groupBy("lang", "part").applyInArrow(build, MACHINES)


def _passes(machines: DataFrame) -> Iterator[Column]:
    """Conditions that split the transducers into sets that a broadcast may hold."""
    chosen, size = [], 0
    for r in machines.select("lang", "part", "size").orderBy("lang", "part").toLocalIterator():
        if chosen and size + r["size"] > BROADCAST_BYTES:
            yield F.struct("lang", "part").isin(chosen)
            chosen, size = [], 0
        chosen.append(F.struct(F.lit(r.lang).alias("lang"), F.lit(r.part).alias("part")))
        size += r["size"]
    if chosen:
        yield F.struct("lang", "part").isin(chosen)


def count_ordinals(docs: DataFrame, machines: DataFrame) -> DataFrame:
    """Run the texts through the transducers: occurrences by (lang, source, ordinal).

    An ordinal holds the number of its range above its place in it."""
    held = docs.sparkSession.sparkContext.broadcast([(r.lang, r.part, bytes(r.machine)) for r in machines.collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for lang, part, machine in held.value:
            known.setdefault(lang, []).append((part, pickle.loads(machine)))
        for batch in text_slices(batches):
            data, starts, ends, bounds = lowered_runs(batch.column("text"), LETTERS)
            langs, lang = _numbered(batch.column("lang"))
            sources, source = _numbered(batch.column("source"))
            lang, source = np.repeat(lang, np.diff(bounds)), np.repeat(source, np.diff(bounds))
            for i, name in enumerate(langs.to_pylist()):
                own = np.flatnonzero(lang == i)
                for part, machine in known.get(name, []):
                    ordinal = machine.ordinals(data, starts[own], ends[own])
                    there = ordinal >= 0
                    size = len(sources)
                    both, n = np.unique(ordinal[there] * size + source[own][there], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(n), pa.string()), sources.take(pa.array(both % size)),
                         pa.array((part << 32) + both // size), pa.array(n.astype(np.int64))], ["lang", "source", "ordinal", "n"])
                    own = own[~there]

    return (docs.select("lang", "source", "text").mapInArrow(run, COUNTS)
            .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exact for any count."""
    whole = "decimal(18,0)"
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + PRIOR).cast(whole),
                                      F.nullif(total + PRIOR * terms, F.lit(0)).cast(whole))


def _differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of shares over all kept terms, for each two sources of a language."""
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(1, min(4096, BLOCK_CELLS // most))
    blocks = shares.withColumn("block", F.expr(f"ordinal div {width}"))
    others = groups.filter("n_terms > 0").join(blocks.select("lang", F.col("block").alias("terms")).distinct(), "lang") \
        .select("lang", "terms", "source", "none")

    def compare(table: pa.Table, others: pa.Table) -> pa.Table:
        sources = others.column("source").to_pylist()
        place = {s: i for i, s in enumerate(sources)}
        terms, row = np.unique(table.column("ordinal").to_numpy(), return_inverse=True)
        grid = np.repeat(others.column("none").to_numpy()[:, None], len(terms), axis=1)
        grid[[place[s] for s in table.column("source").to_pylist()], row] = table.column("p").to_numpy()
        apart = np.concatenate([np.abs(grid - own).sum(axis=1) for own in grid])
        n = len(sources)
        return pa.table({"lang": pa.array([others.column("lang")[0].as_py()] * (n * n), pa.string()),
                         "source": pa.array(np.repeat(np.array(sources, object), n), pa.string()),
                         "item": pa.array(sources * n, pa.string()), "value": pa.array(apart)})

    return (blocks.select("lang", "block", "source", "ordinal", "p").groupBy("lang", "block")
            .cogroup(others.groupBy("lang", "terms")).applyInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """Compare the term shares of every source with those of its language and of the other sources.

    A language keeps the terms that ``least`` of its documents hold.  Returns lang,
    source, part, item, value, rank.  Part ``pair`` ranks the other sources of the
    language by the summed difference of shares, part ``term`` the ``top`` terms
    that the source uses more than its language does.

    Null texts are empty; null languages and sources are one value, the empty
    string, together with empty ones.  Repeated rows count each time.  Every source
    appears in its language's pairs, also without terms.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept_terms(docs, least).write.parquet(f"{folder}/terms")
    build_transducers(spark.read.schema("lang string, term string").parquet(f"{folder}/terms")).write.parquet(f"{folder}/machines")
    machines = spark.read.schema(MACHINES).parquet(f"{folder}/machines")

    spark.createDataFrame([], COUNTS).write.parquet(f"{folder}/counts")
    for chosen in _passes(machines):
        count_ordinals(docs, machines.filter(chosen)).write.mode("append").parquet(f"{folder}/counts")
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts")

    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(machines.groupBy("lang").agg(F.sum("n_terms").alias("n_terms")), "lang", "left")
              .fillna(0, ["total", "n_terms"])
              .withColumn("none", _share(F.lit(0), F.col("total"), F.col("n_terms"))))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shares = (counts.join(groups, ["lang", "source"])
              .select("lang", "source", "ordinal", "n", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p")))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("n_terms").alias("n_terms"))
    usual = (counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(whole, "lang")
             .select("lang", "ordinal", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("q")))
    by_value = Window.partitionBy("lang", "source")
    leading = (shares.join(usual, ["lang", "ordinal"]).filter("p > q")
               .select("lang", "source", "ordinal", F.expr("p - q").alias("value"))
               .withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "ordinal"))).filter(F.col("rank") <= top)
               .withColumn("part", F.expr("cast(shiftright(ordinal, 32) as int)")))

    def name(table: pa.Table, machine: pa.Table) -> pa.Table:
        known = pickle.loads(machine.column("machine")[0].as_py()) if table.num_rows else None
        names = [known.term(o & 0xFFFFFFFF).decode() for o in table.column("ordinal").to_pylist()]
        return pa.table([table.column("lang"), table.column("source"), pa.array(["term"] * len(names), pa.string()),
                         pa.array(names, pa.string()), table.column("value"), table.column("rank")], names=schema)

    schema = ["lang", "source", "part", "item", "value", "rank"]
    terms = (leading.groupBy("lang", "part").cogroup(machines.groupBy("lang", "part"))
             .applyInArrow(name, "lang string, source string, part string, item string, value long, rank int"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
             .join(_differences(shares, groups), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "item"))))
    return pairs.unionByName(terms)
