"""The stages of the corpus pipeline over small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from corpus_rows import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Readable texts and junk, copies, near copies, and ids that repeat or are missing."""
    path, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(3)
    good = [" ".join(words(rng, 60 + i % 50)) + "." for i in range(300)]
    junk = [f"BUY### now{i}$$$ %%%{i} !!!! " * (3 + i % 9) for i in range(60)]
    texts = good + junk
    near = good[3].split()
    near[7] = "changed"
    texts += [good[0], good[0], " ".join(near), None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += [(5, good[6], "en", "s1", 1), (None, good[7], None, None, None), (8, good[8], "en", "s1", 1), (9, "another text of few words", "en", "s1", 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_one_copy_of_each_text_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_copy(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    before = {r.text for r in docs.collect()}
    near = [t for t in before if t and "changed" in t]
    assert sum(t in texts for t in [*near, next(t for t in before if t and near[0].split()[:7] == t.split()[:7] and t not in near)]) == 1
    long = [t for t in texts if t and len(t.split()) > 8 and "BUY" not in t]
    assert len(long) == len(set(long)) == 300
    assert texts.count(None) == texts.count("") == texts.count("another text of few words") == 1


def test_junk_goes_and_readable_texts_stay(spark, folder):
    kept = corpus_pipeline.keep_good_texts(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    assert not [r for r in kept if r.text and "BUY###" in r.text]
    assert sum(r.doc_id is not None and r.doc_id < 300 for r in kept) >= 300


def test_all_stages_run_in_order(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near duplicates", "repeated passages", "source mixing", "encoding"]
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(len(r.ids) == len(r.ends) for r in rows)
