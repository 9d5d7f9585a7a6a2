"""Small made-up documents with the oddities that operators must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copy string, n_words string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeiou") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, empty, blank, one-word and long texts.

    The last three columns have names that results use too."""
    rng = random.Random(4)
    base, passage = words(rng, 120), words(rng, 30)
    texts: list[str | None] = [None, "", "  \n\t ", "Word", "a b c", "A  b\tC", " ".join(base), " ".join(base)]
    for edits in (1, 2, 3, 5, 9):
        near = list(base)
        for _ in range(edits):
            near[rng.randrange(len(near))] = "changed" + str(rng.random())
        texts.append(" ".join(near))
    texts += [" ".join(words(rng, 40) + passage + words(rng, 40)) for _ in range(6)]
    texts += [" ".join(words(rng, 20_000)), "x" * 50_000, "one two three four five " * 60, "é　ﬁ 😀 </s> \x00 ▁ ▁▁x"]
    return [(i * 3, t, "en" if i % 4 else None, "s" + str(i % 3) if i % 5 else None, len(t or ""), "s", "c", "w")
            for i, t in enumerate(texts)]
