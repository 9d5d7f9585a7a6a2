"""Mixing document sources to target weights by Poisson replication.

Every document is repeated a random number of times.  The number follows a
Poisson distribution whose mean is its source's target rate: above one for
sources that should gain weight, below one for those that should lose it.  It
is found by inverting the distribution at a uniform value hashed from the seed
and the document, so reruns and lost tasks give the same mixture.  The copies
are then shuffled over the whole output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.session import run_folder

OWN = ("copy", "__source", "__rate", "__copies", "__order")


def uniform(seed: int, *keys: Column) -> Column:
    """A uniform value in [0, 1) hashed from the seed and the keys."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)).cast("double") / F.lit(2.0**53)


def poisson_count(rate: Column, seed: int, *keys: Column) -> Column:
    """A Poisson count with mean ``rate``, fixed by the seed and the keys.

    The count is the smallest n whose distribution function exceeds the hashed
    uniform value.  A mean over 500 is the sum of several draws with equal
    means, as its first probabilities are too small for a double."""
    draws = F.greatest(F.ceil(rate / 500), F.lit(1)).cast("int")
    mean = rate / draws

    def invert(draw: Column) -> Column:
        u = uniform(seed, draw, *keys)
        start = F.struct(F.exp(-mean).alias("p"), F.lit(0.0).alias("below"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sequence(F.lit(0), F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")), start,
            lambda s, i: F.struct((s["p"] * mean / (i + 1)).alias("p"), (s["below"] + s["p"]).alias("below"),
                                  (s["n"] + F.when(s["below"] + s["p"] <= u, 1).otherwise(0)).alias("n")))["n"]

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda n, d: n + invert(d))).otherwise(0)


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """Mean repetition rate per source, so that the output keeps the input's size.

    A source's size is the number of characters of its texts, counted over all
    documents.  ``weights`` gives target shares by source (any positive scale;
    sources that it leaves out get no documents).  Without it, a source's share
    follows its size to the power ``smoothing``."""
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("chars"),
                                       F.count("*").alias("n_docs"))
    sizes = sizes.withColumn("size", F.when(F.col("chars") > 0, F.col("chars")).otherwise(F.lit(1)).cast("double"))
    if weights is None:
        target = F.pow("size", F.lit(float(smoothing)))
    else:
        target = F.lit(0.0)
        for name, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight)).otherwise(target)
    sizes = sizes.withColumn("target", target)
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("target").alias("all_target"))
    return sizes.join(F.broadcast(total)).select(
        "source", "n_docs", "chars", (F.col("target") / F.col("all_target")).alias("share"),
        (F.col("target") / F.col("all_target") * F.col("all_size") / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5,
                seed: int = 20240607) -> DataFrame:
    """Repeat or drop documents until sources have their target shares, then shuffle.

    ``docs`` has doc_id, text and source.  Returns the columns of ``docs`` and
    ``copy`` (from 1); an input column of that name is replaced.  A null source
    is a source of its own.  Rows that repeat both doc_id and text are repeated
    alike.  Empty and null texts are mixed by their source's rate.  An empty
    table stays empty.
    """
    spark, columns = docs.sparkSession, [c for c in docs.columns if c.lower() not in OWN]
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    # stored first, so that the planner knows the size of the rate table when it picks the join
    path = run_folder(spark, "source-rates")
    source_rates(docs, weights, smoothing).select(key.alias("__source"), F.col("rate").alias("__rate")).write.parquet(path)
    rates = spark.read.schema("__source string, __rate double").parquet(path)
    copies = (docs.select(*(F.col(f"`{c}`") for c in columns), key.alias("__source")).join(rates, "__source")
              .withColumn("__copies", poisson_count(F.col("__rate"), seed, F.col("doc_id"), F.xxhash64("text"))))
    return (copies.filter("__copies > 0")
            .select(*(F.col(f"`{c}`") for c in columns), F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy"))
            .withColumn("__order", F.xxhash64(F.lit(seed), "doc_id", "copy"))
            .repartition("__order").sortWithinPartitions("__order").drop("__order"))
