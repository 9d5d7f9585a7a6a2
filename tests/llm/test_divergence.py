"""The source audit and its transducer, against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from promoscope.llm import source_divergence
from promoscope.llm.source_divergence import audit_sources, build_transducers
from promoscope.llm.transducer import build_transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """The same result from dictionaries of (text, lang, source) rows."""
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        held[lang or ""].update(set(terms_of(text)))
        counts[lang or "", source or ""].update(terms_of(text))
    out = set()
    for lang in held:
        kept = sorted((t for t, n in held[lang].items() if n >= least), key=str.encode)
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count: Counter) -> list[int]:
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept]

        usual = shares(sum(own.values(), Counter()))
        p = {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = sorted((-sum(abs(a - b) for a, b in zip(p[s], p[o])), o.encode(), o) for o in own if o != s)
            out |= {(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(pairs)}
            above = sorted((q - a, t.encode(), t) for a, q, t in zip(p[s], usual, kept) if own[s][t] and a > q)[:top]
            out |= {(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(above)}
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 5))) for _ in range(300)] + ["ＡB", "Ünder"]
    rows = [(" ".join(rng.choice(words[:50 + 40 * (i % 6)]).title() + rng.choice(["", "1", "-x"]) for _ in range(i % 40)),
             ["en", "fr", None, ""][i % 4], [None, "a", "b", "ç", "z"][i % 5]) for i in range(900)]
    return rows + [(None, "de", "a"), ("", "de", "b"), ("Word", "de", "c"), ("only", "xx", None)] + rows[:40]


def test_transducer_numbers_terms_in_order():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))).encode() for _ in range(800)})
    machine = build_transducer(terms)
    data = np.frombuffer(b"".join(terms) + b"zzz", np.uint8)
    ends = np.cumsum([len(t) for t in terms])
    starts = ends - [len(t) for t in terms]
    assert machine.ordinals(data, starts, ends).tolist() == list(range(len(terms)))
    assert machine.ordinals(data, ends[-1:], ends[-1:] + 3).tolist() == [-1]
    assert [machine.term(i) for i in range(len(terms))] == terms
    assert len(machine.ends) < len({t[:i] for t in terms for i in range(len(t) + 1)}) / 3      # endings are shared
    assert not len(build_transducer([]).edges)


def test_audit_equals_plain_counting(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    assert {tuple(r) for r in audit_sources(docs, 5, 7).collect()} == plain_audit(rows, 5, 7)
    assert audit_sources(docs.limit(0)).count() == 0


def test_audit_of_a_vocabulary_in_ranges(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    monkeypatch.setattr(source_divergence, "BROADCAST_BYTES", 4000)
    monkeypatch.setattr(source_divergence, "build_transducers", lambda kept: build_transducers(kept, 60))
    assert {tuple(r) for r in audit_sources(docs, 5, 7).collect()} == plain_audit(rows, 5, 7)
