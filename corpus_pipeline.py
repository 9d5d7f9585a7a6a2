"""From crawled documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns what the next one works
on.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm import queries
from promoscope.llm.jaccard_join import near_duplicate_groups
from promoscope.llm.pieces import encode_texts
from promoscope.llm.source_mixing import mix_sources
from promoscope.llm.substring_dedup import remove_repeated_passages
from promoscope.llm.text_quality import fit_quality_model, score_quality
from promoscope.session import run_folder, ship_package


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null texts are judged as empty ones."""
    ship_package(spark)
    model = fit_quality_model(docs, queries.read(spark, data_dir, "labels"))
    return score_quality(docs, model, keep=True).filter(F.col("score") >= queries.GOOD_FROM).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    ``docs`` has to be a stored table: rows are told apart by their place in its
    files, so that a repeated or missing doc_id costs no text.  Texts without words stay."""
    path = run_folder(spark, "copies")
    row = next(c for c in ("row", "stored_row", "row_in_files") if c not in docs.columns)
    docs = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(row))
    groups = near_duplicate_groups(docs.select(F.col(row).alias("doc_id"), "text"), count_links=False)
    groups.filter("doc_id != component_id").select(F.col("doc_id").alias(row)).write.parquet(path)
    return docs.join(spark.read.schema(f"`{row}` long").parquet(path), row, "left_anti").drop(row)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that a document with a smaller doc_id holds.

    Rows without a doc_id stay as they are, and so do passages that only rows with one doc_id share."""
    kept = remove_repeated_passages(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less; null is a source of its own."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with the byte where each token ends; a null text has only the end id."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    return encode_texts(docs, model, decode=False).select("doc_id", "ids", "ends")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = queries.read(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
