"""Packing of documents into sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from promoscope.llm.packing import fullest_fill, pack_documents, packed_sequences, plan_sequences

FOLDER = os.environ["TOKENIZER_DIR"]


def expected_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_fill_equals_all_combinations():
    rng = random.Random(3)
    for _ in range(60):
        left = Counter({rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)})
        room = rng.randint(0, 60)
        totals = {sum(n * length for n, length in zip(ns, left)) for ns in product(*(range(c + 1) for c in left.values()))}
        chosen = fullest_fill(left, room)
        assert chosen <= left and sum(n * length for length, n in chosen.items()) == max(t for t in totals if t <= room)


def test_plan_uses_every_piece_once_and_few_sequences():
    rng = random.Random(5)
    counts = Counter(rng.randint(1, 300) for _ in range(3000))
    plan = plan_sequences(counts, 300)
    used = Counter()
    for length, rank, n, _, _ in plan.tolist():
        assert rank == used[length] or rank > used[length]
    total = sum(length * n for length, n in counts.items())
    assert plan[:, 3].max() + 1 <= -(-total // 300) * 1.01 + 1
    assert not len(plan_sequences({}, 300))


def test_pieces_tile_documents_and_sequences(spark, odd_docs, odd_rows, no_docs):
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    packed = pack_documents(odd_docs, ranks, 256, keep_ids=True).persist()
    rows = packed.collect()
    texts = {r[0]: r[1] for r in odd_rows}
    by_doc: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and r.length == len(r.ids)
    assert by_doc.keys() == texts.keys()
    for doc_id, parts in by_doc.items():
        assert sum((p.ids for p in parts), []) == expected_ids(texts[doc_id])
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert all(p.length == 256 for p in parts[1:])

    places: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        places.setdefault(r.sequence_id, []).append(r)
    sequences = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    assert sequences.keys() == places.keys()
    for number, parts in places.items():
        assert sequences[number] == sum((p.ids for p in parts), []) and len(sequences[number]) <= 256
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
    assert pack_documents(no_docs, ranks).count() == 0


def test_special_string_and_long_text_are_tokenized_whole(spark):
    text = "one <|endoftext|> two\n\n" + "some words, 12 of them  \n" * 60_000
    row = spark.createDataFrame([(1, text), (None, text), (1, "x")], "doc_id long, text string")
    found = pack_documents(row, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), keep_ids=True).collect()
    whole = [i for r in sorted((r for r in found if r.doc_id is None), key=lambda r: r.piece) for i in r.ids]
    assert whole == expected_ids(text) and len({(r.sequence_id, r.offset) for r in found}) == len(found)
