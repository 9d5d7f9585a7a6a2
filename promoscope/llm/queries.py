"""The operators of this subpackage over a folder of tables.

Each function takes (spark, data_dir) and reads whole tables: ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm.exchange import limit_batches
from promoscope.llm.jaccard_join import near_duplicate_groups
from promoscope.llm.language_id import fit_language_model, identify_languages
from promoscope.llm.lexical_search import build_index, search
from promoscope.llm.licence_notices import scan_licences
from promoscope.llm.mtree_search import top_inner_products
from promoscope.llm.packing import pack_documents
from promoscope.llm.pieces import encode_texts
from promoscope.llm.source_divergence import audit_sources
from promoscope.llm.source_mixing import mix_sources
from promoscope.llm.substring_dedup import remove_repeated_passages
from promoscope.llm.text_quality import fit_quality_model, score_quality
from promoscope.session import ship_package

GOOD_FROM = 0.3     # quality score from which a text counts as good
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ship_package(spark)
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(folds: int) -> Column:
    """Cross-validation fold of a document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others.

    Components are quantised to floor(64 * x); scores are exact inner products.
    Vectors with null, infinite or undefined components take no part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (read(spark, data_dir, "embeddings").filter("embedding is not null").filter(finite)
            .select(F.col("vec_id").alias("id"),
                    F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long")).alias("vector")))
    return top_inner_products(rows, rows.filter("id % 20 = 0"), 20).withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the labels of fold 0 of 5."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality_model(docs, read(spark, data_dir, "labels").filter(fold(5) != 0))
    return (score_quality(docs, model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the documents of fold 2 of 4."""
    docs = read(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(fold(4) != 2))
    return identify_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 75% of their 5-word shingles."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), 75, 5)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of all documents, and of their decoded text.

    The model file is in the folder that the environment variable TOKENIZER_DIR names."""
    encoded = encode_texts(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"),
                          F.element_at("ends", -1).cast("long").alias("n_bytes"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less, in random order."""
    return mix_sources(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    return (remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"), 13)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"),
                    F.size("factors").alias("n_factors")))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that every document names, with the paragraphs that do."""
    return scan_licences(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048.

    The rank file is in the folder that the environment variable TOKENIZER_DIR names."""
    return pack_documents(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS), 2048)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far sources differ from each other, and the terms that set each apart from its language."""
    return audit_sources(read(spark, data_dir, "documents"), 30, 50)


def passages_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match every benchmark text best."""
    return search(build_index(read(spark, data_dir, "documents")), read(spark, data_dir, "benchmark"), 10)
