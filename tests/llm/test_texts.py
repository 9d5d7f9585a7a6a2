"""Encoding, fingerprints, languages and quality of single texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from promoscope.llm.language_id import fit_language_model, identify_languages
from promoscope.llm.order_minhash import fingerprint, likeness
from promoscope.llm.pieces import encode_texts
from promoscope.llm.squeezed import expand, squeeze
from promoscope.llm.text_quality import FEATURES, estimate_prior, fit_quality_model, score_quality
from promoscope.llm.words import split_words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_tile_the_text(odd_docs, odd_rows):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r[0]: r[1] or "" for r in odd_rows}
    for r in encode_texts(odd_docs, MODEL).collect():
        assert r.ids == model.encode(texts[r.doc_id], add_eos=True)
        assert r.decoded == model.decode(r.ids)
        assert len(r.ends) == len(r.ids) and r.ends == sorted(r.ends) and r.ends[-1] == len(texts[r.doc_id].encode())


@pytest.mark.parametrize("single_spaces", [True, False])
def test_character_map_gives_the_pieces_and_spans_of_the_library(spark, tmp_path, single_spaces):
    with open(MODEL, "rb") as file:
        spec = ModelProto.FromString(file.read())
    rules = ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = single_spaces
    path = tmp_path / f"mapped{single_spaces}.model"
    path.write_bytes(spec.SerializeToString())
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["\uff46\uff55\uff4c\uff4c\u3000width", "cafe\u0301 \ufb01n\tx\n\ny  z ", " \u337f \u00a8 a\u2581 b", "\u1100\u1161\u11a8 \ud83d\ude00".encode("utf-16", "surrogatepass").decode("utf-16"),
             "\u00ad\x01", "   ", "", None, "e\u0301e\u0301\u0301 1\u20442", "plain text " * 300]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_texts(df, str(path)).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == model.encode(text, add_eos=True) and r.decoded == model.decode(r.ids), text
        whole = model.encode_as_offset_mapping(text)["offsets"]
        ends = [len(text[:end].encode()) for _, end in whole] + [len(text.encode())]
        spelled = {i for i, piece in enumerate(r.ids) if model.is_byte(piece)}
        assert [e for i, e in enumerate(r.ends) if i not in spelled] == [e for i, e in enumerate(ends) if i not in spelled], text


def test_fingerprints_follow_edits(spark):
    text = " ".join(f"word{i * i % 97} and{i}" for i in range(300))
    moved = text[len(text) // 2:] + text[:len(text) // 2]
    rows = [(text, text), (text, text[:-200] + "x" * 200), (text, moved), (text, text[::-1]), ("", ""), ("", text), (None, "a"), ("ab", "ab")]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")).select(likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == near[4] == near[7] == 1 and near[5] == near[6] == 0
    assert near[1] > 0.6 and near[3] < 0.1 and all(0 <= x <= 1 for x in near)


def test_languages_of_held_out_texts(spark):
    # made-up languages: each draws its words from its own letters
    letters = {"aa": "aeklmo", "bb": "btrsiu", "cc": "éèçxyz"}
    rows = [(i, " ".join("".join(s[(i * 7 + j * j + k) % 6] for k in range(2 + (i + j) % 4)) for j in range(5 + i % 90)), lang)
            for i, (lang, s) in enumerate(list(letters.items()) * 100)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 ?!", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs.filter("doc_id % 4 != 0"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held = [r for r in rows if r[0] % 4 == 0]
    assert sum(found[i].lang_pred == lang for i, _, lang in held) >= 0.97 * len(held)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_training_rows(no_docs, odd_docs):
    assert fit_language_model(no_docs) is None
    assert {r.lang_pred for r in identify_languages(odd_docs, None).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, odd_docs, no_docs):
    good = [(i, f"The {i} small houses stood near the old river, and people {i % 7} walked there. " * (1 + i % 4), 1) for i in range(240)]
    # lengths don't depend on the fold: trusted texts have to be typical of good ones
    bad = [(1000 + i, f"BUY### now{i}$$$ %%%{i} !!!! " * (2 + i % 9), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    docs, labels = rows.drop("quality"), rows.select("doc_id", "quality")
    model = fit_quality_model(docs, labels.filter("doc_id % 5 != 0"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all(scores[i] >= 0.3 for i, *_ in good if i % 5 == 0)
    assert sum(scores[i] < 0.3 for i, *_ in bad if i % 5 == 0) >= 11
    kept = score_quality(odd_docs, model, keep=True)
    assert kept.count() == odd_docs.count() and kept.filter(F.col("score").between(0, 1)).count() == kept.count()
    assert fit_quality_model(no_docs, labels) is None and score_quality(no_docs, model).count() == 0


def test_squeezed_texts_come_back(odd_docs):
    assert odd_docs.select("text", squeeze("text").alias("s")).filter(~F.col("text").eqNullSafe(expand("s"))).count() == 0


def test_share_of_good_texts_is_estimated_without_bad_labels():
    rng = np.random.default_rng(1)
    for share in (0.3, 0.6, 0.9):
        good, bad = rng.normal(0, 0.1, (2000, FEATURES)), rng.normal(0.3, 0.1, (2000, FEATURES))
        mixed = np.concatenate([good[1000:1000 + int(1000 * share)], bad[:1000 - int(1000 * share)]])
        assert abs(estimate_prior(good[:1000], mixed) - share) < 0.1


def test_long_words_hash_like_short_ones():
    text = "a" * 2_500_000 + " b" + "c" * 1_200_000
    long, rest = split_words(pa.array(["x " + text, text])), split_words(pa.array([text]))
    assert long.hashes[1:3].tolist() == long.hashes[3:].tolist() == rest.hashes.tolist() and len(set(rest.hashes.tolist())) == 2
