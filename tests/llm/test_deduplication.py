"""Repeated passages and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

from promoscope.llm.components import connected_components
from promoscope.llm.jaccard_join import near_duplicate_groups
from promoscope.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_passages(rows, window=13):
    tokens = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    first = {}
    for i, t in sorted(tokens, key=lambda r: r[0]):
        for j in range(len(t) - window + 1):
            first.setdefault(tuple(t[j:j + window]), i)
    out = {}
    for i, t in tokens:
        gone = [False] * len(t)
        for j in range(len(t) - window + 1):
            if first[tuple(t[j:j + window])] < i:
                gone[j:j + window] = [True] * window
        out[i] = (" ".join(w for w, g in zip(t, gone) if not g), len(t), sum(gone))
    return out


def brute_groups(rows, percent=75, k=5):
    sets = {}
    for i, t, *_ in rows:
        t = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(t[j:j + k]) for j in range(max(len(t) - k + 1, min(len(t), 1)))}
    group, links = {i: i for i in sets}, {i: set() for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            if sets[a] != sets[b]:
                links[a].add(frozenset(sets[b]))
                links[b].add(frozenset(sets[a]))
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), len(links[i]), group[i]) for i, s in sets.items()}


def found_groups(docs):
    return {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in near_duplicate_groups(docs).collect()}


def test_passages_equal_brute_force(odd_docs, odd_rows):
    found = remove_repeated_passages(odd_docs)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed", "factors", "lang", "source", "n_chars", "score", "copy"]
    rows = found.collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == brute_passages(odd_rows)
    assert any(r.n_removed for r in rows)
    assert all(f.source_id < r.doc_id and f.length >= 13 for r in rows for f in r.factors)


def test_passages_of_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " end")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 20), (1, 0), (1, 0)]


def test_groups_equal_brute_force(odd_docs, odd_rows):
    assert found_groups(odd_docs) == brute_groups(odd_rows)


def test_chain_of_near_copies_is_one_group(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[5 * i:5 * i + 100])) for i in range(20)]
    found = found_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found == brute_groups(rows) and {c for *_, c in found.values()} == {0}


def test_links_inside_a_large_group_are_counted(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(600):
        text = list(base)
        for _ in range(rng.randrange(7)):
            text[rng.randrange(150)] = f"v{rng.randrange(40)}"
        rows.append((i, " ".join(text)))
    found = found_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found == brute_groups(rows)
    assert len({n for _, n, _ in found.values()}) > 20


def test_nothing_in_nothing_out(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    assert near_duplicate_groups(no_docs).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(5, 40)] + [(3, 2), (3, 2)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {
        **{i: 5 for i in range(5, 41)}, 2: 2, 3: 2}
