"""Lexical search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from corpus_rows import words

from promoscope.llm import lexical_search
from promoscope.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> Counter:
    return Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(doc_id, terms_of(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(t.total() for _, t in held)
    df = Counter(t for _, terms in held for t in terms)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in held:
            m = 25 + 75 * terms.total() * n_docs // n_terms
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t, n in terms_of(text).items() if terms[t])
            scores += [(-score, doc_id)] if score else []
        out += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_search_equals_scores_of_all_documents(spark, odd_rows, monkeypatch):
    rng = random.Random(6)
    vocabulary = [*words(rng, 150), "É1", "x９", "A"]
    docs = [(r[0], r[1]) for r in odd_rows] + [
        (1000 + i, " ".join(rng.choice(vocabulary[:10 + i % 140]) for _ in range(i % 60))) for i in range(1500)]
    docs += [(5000 + i, docs[100][1]) for i in range(40)] + docs[60:70]       # copies, and repeated rows
    items = [(i, " ".join(rng.choices(vocabulary, k=1 + i % 30))) for i in range(60)] + [
        (100, None), (101, ""), (102, "?!"), (103, "unseen"), (104, docs[200][1]), (None, "a"), (105, docs[6][1] * 3)]
    monkeypatch.setattr(lexical_search, "QUERY_ROWS", 25)
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    found = search(index, spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    assert sorted((-1 if r.item_id is None else r.item_id, *r[1:]) for r in found) == \
        plain_search(docs, [(-1 if i is None else i, t) for i, t in items], 10)


def test_search_without_documents_or_queries(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(build_index(no_docs), items).count() == 0
    assert search(build_index(odd_docs), items.limit(0)).count() == 0
