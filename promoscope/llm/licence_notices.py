"""Licence notices in documents.

Notices are often wrapped.  A line that names a licence or a copyright is
classified alone and together with its neighbours in the same paragraph, by sparse
word n-grams with logistic regression; the window that fits best counts.  One class stands for everything that is no
known notice; a family is only reported when its calibrated probability is
high enough, and when the window also holds enough words of one of the
family's notice texts.  Notices that fail either test are reported as unknown.
SPDX tags name their licences exactly and are read as such.

The classifier names the licence; its version is read from the notice itself, and
a version that the licence doesn't have makes the notice unknown.  The model is
learned from the wordings in ``licence_wordings`` and calibrated on ways to name a
licence that it didn't learn from.  Its weights become a literal map, so documents
are scored by Spark's own functions in one pass without a shuffle.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.llm.licence_wordings import NAMES, OTHER_NAMES, OTHERS, PARAGRAPHS, SENTENCES, VERSIONS

UNKNOWN = "unknown"
# a notice holds at least one of these
CUES = ("licen", "copyright", "gpl", "redistribut", "permission is hereby", "public domain", "rights reserved",
        "creative commons", "cc by", "cc-by", "cc0", "mozilla public", "eclipse public", "waived all copyright")
_VERSION = (r"(?:version|v|licen[cs]e|gpl|gplv|apache|mpl|epl|cc0|attribution|sharealike|noncommercial|noderivatives|noderivs|by|sa|nc|nd)"
            r"[\s,.(/-]*(?:version|v\.?)?\s*(\d(?:\.\d)?)(?!\.?\d)(?!-clause)")
_WORD = "[a-z0-9.+]*[a-z0-9+]"
CONFIDENCE, OVERLAP = 0.5, 0.6
BEFORE, AFTER = 1, 5    # neighbouring lines that may belong to a notice
_SPDX_ID = r"\(*[a-z0-9][a-z0-9.+-]*\)*"
_SPDX = rf"spdx-license-identifier:\s*({_SPDX_ID}(?:\s+(?:and|or|with)\s+{_SPDX_ID})*)"


def _words(text: str) -> list[str]:
    return re.findall(_WORD, re.sub(r"plv(\d)", r"pl v\1", text.lower()))


def _word_columns(text: Column) -> Column:
    """``_words`` as a column: GPLv3 and the like are two words."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), r"plv(\d)", "pl v$1"), F.lit(f"({_WORD})"))


def _grams(text: str) -> list[str]:
    words = _words(text)
    return sorted({*words, *(" ".join(p) for p in zip(words, words[1:]))})


@lru_cache(maxsize=1)
def notice_model() -> tuple[list[str], dict[str, list[float]]]:
    """Licence names and the weight of each word n-gram for each of them.

    Every third way to name a licence is kept back.  The weights are divided by the
    temperature that fits the probabilities best to those sentences."""
    names = [*NAMES, UNKNOWN]
    rng = np.random.default_rng(3)
    known, held, prose = [], [], " ".join(OTHERS).split()
    for i, name in enumerate(names):
        for j, called in enumerate(NAMES.get(name, OTHER_NAMES)):
            for k, sentence in enumerate(SENTENCES):
                version = ["", " ", " version ", " v", ", Version "][(j + k) % 5]
                if version:
                    version += VERSIONS.get(name, [""])[k % len(VERSIONS.get(name, [""]))]
                (held if k % 3 == 1 else known).append((sentence.format(called + version), i))
        for text in PARAGRAPHS.get(name, OTHERS if name == UNKNOWN else []):
            words = text.split()
            known += [(text, i)] * 4 + [(" ".join(w for w in words if rng.random() > 0.2), i) for _ in range(8)]
            for at in range(0, len(words) - 10, 8):     # wrapped lines
                known.append((" ".join(words[at:at + 12]), i))
    column = {g: j for j, g in enumerate(sorted({g for text, _ in known for g in _grams(text)}))}
    # notices stand among other words, which say nothing about a licence
    known += [(f"{' '.join(rng.choice(prose, before))} {text} {' '.join(rng.choice(prose, 8 - before))}", i)
              for text, i in known if i < len(NAMES) for before in (2, 7)]

    def table(rows: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((len(rows), len(column) + 1), np.float32)
        x[:, -1] = 1
        for r, (text, _) in enumerate(rows):
            x[r, [column[g] for g in _grams(text) if g in column]] = 1
        return x, np.eye(len(names), dtype=np.float32)[[i for _, i in rows]]

    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    (x, y), (hx, hy) = table(known), table(held)
    w, balance = np.zeros((x.shape[1], len(names)), np.float32), (1 / y.sum(0))[y.argmax(1)][:, None] * len(y) / len(names)
    steepness = np.full_like(w, 1e-8)
    for _ in range(200):        # rare words take longer steps
        slope = x.T @ (balance * (softmax(x @ w) - y)) / len(y) + 1e-5 * w
        steepness += slope**2
        w -= 0.1 * slope / np.sqrt(steepness)
    heat = min(np.geomspace(0.1, 3, 30), key=lambda t: -np.log((softmax(hx @ w / t) * hy).sum(1) + 1e-12).mean())
    w /= heat
    return names, {g: w[j].astype(float).round(3).tolist() for g, j in [*column.items(), ("", len(column))]}


def licence_findings(text: Column) -> Column:
    """The notices of a text, in order, as an array of
    (paragraph, family, probability, overlap); null for a null text.

    ``paragraph`` holds the lines of the notice, joined by line feeds."""
    names, weights = notice_model()
    weight = F.from_json(F.lit(json.dumps(weights)), "map<string,array<double>>")
    def lookup(values: dict, kind: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"map<string,{kind}>")

    def words_of(texts: list[str]) -> list[list[str]]:
        return [sorted(set(_words(t))) for t in texts]

    called = lookup({n: words_of(ts) for n, ts in NAMES.items()}, "array<array<string>>")
    worded = lookup({n: words_of(PARAGRAPHS.get(n, [])) for n in NAMES}, "array<array<string>>")
    usual = sorted({w for t in words_of(SENTENCES) for w in t})
    versions = lookup(VERSIONS, "array<string>")

    def cue(s: Column) -> Column:
        found = F.lit(False)
        for word in CUES:
            found = found | F.contains(s, F.lit(word))
        return found

    def classify(window: Column) -> Column:
        paragraph = window["text"]
        words = _word_columns(paragraph)
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)),
                           lambda a, b: F.concat(a, F.lit(" "), b))     # the last has no partner and is null
        grams = F.concat(F.array(F.lit("")), F.array_distinct(F.concat(words, F.array_compact(pairs))))
        scores = F.aggregate(grams, F.array_repeat(F.lit(0.0), len(names)),
                             lambda s, g: F.zip_with(s, F.coalesce(F.element_at(weight, g), F.array_repeat(F.lit(0.0), len(names))),
                                                     lambda a, b: a + b))
        return F.struct(window.alias("window"), F.array_distinct(words).alias("words"), scores.alias("scores"))

    def decide(c: Column) -> Column:
        top = F.array_max(c["scores"])
        share = 1 / F.aggregate(c["scores"], F.lit(0.0), lambda s, x: s + F.exp(x - top))
        name = F.element_at(F.array(*map(F.lit, names)), F.array_position(c["scores"], top).cast("int"))
        named = F.exists(F.element_at(called, name), lambda t: F.size(F.array_except(t, c["words"])) == 0)
        overlap = F.coalesce(F.greatest(named.cast("double"), F.array_max(F.transform(
            F.element_at(worded, name), lambda t: F.size(F.array_intersect(t, c["words"])) / F.size(t)))), F.lit(0.0))
        # next to a notice, a line is only part of it when most of its words are
        line = F.array_distinct(_word_columns(c["window"]["line"]))
        own = F.concat(F.flatten(F.element_at(called, name)), F.flatten(F.element_at(worded, name)), F.array(*map(F.lit, usual)))
        belongs = (c["window"]["n"] == 1) | (F.size(F.array_intersect(line, own)) >= OVERLAP * F.size(line))
        said = F.regexp_extract(F.lower(c["window"]["text"]), _VERSION, 1)
        said = F.when(F.length(said) == 1, F.concat(said, F.lit(".0"))).otherwise(said)
        has = F.element_at(versions, name)
        exact = F.when(has.isNull(), name).when(said == "", F.concat(name, F.lit("-"), F.element_at(has, 1))) \
            .when(F.array_contains(has, said), F.concat(name, F.lit("-"), said))
        sure = (share >= CONFIDENCE) & (overlap >= OVERLAP) & F.coalesce(belongs, F.lit(False)) & exact.isNotNull()
        return F.struct(sure.alias("sure"), F.when(sure, overlap).otherwise(0.0).alias("fit"), (-c["window"]["n"]).alias("short"),
                        c["window"]["first"].alias("first"), c["window"]["n"].alias("n"), c["window"]["text"].alias("paragraph"),
                        F.when(sure, exact).otherwise(UNKNOWN).alias("family"), share.alias("probability"), overlap.alias("overlap"))

    def tagged(line: Column) -> Column:
        terms = F.regexp_replace(F.regexp_extract(F.lower(line), _SPDX, 1), r"\s+with\s+\S+|[()]", "")
        known = F.from_json(F.lit(json.dumps({i.lower(): i for n in NAMES for i in ([f"{n}-{v}" for v in VERSIONS[n]] if n in VERSIONS else [n])})), "map<string,string>")
        return F.transform(F.split(terms, r"\s+(?:and|or)\s+"), lambda t: F.struct(
            F.lit(0).alias("first"), F.lit(1).alias("n"), line.alias("paragraph"),
            F.coalesce(F.element_at(known, F.regexp_replace(t, r"(-only|-or-later|\+)$", "")), F.lit(UNKNOWN)).alias("family"),
            F.lit(1.0).alias("probability"), F.lit(1.0).alias("overlap")))

    def in_lines(lines: Column) -> Column:
        def at(line: Column, i: Column) -> Column:
            windows = F.array_distinct(F.flatten(F.array(*(F.array(*(
                F.struct(F.greatest(i - b, F.lit(0)).alias("first"), F.least(i + a, F.size(lines) - 1).alias("last"))
                for a in range(AFTER + 1))) for b in range(BEFORE + 1)))))
            texts = F.transform(windows, lambda w: F.struct(
                w["first"].alias("first"), (w["last"] - w["first"] + 1).alias("n"), line.alias("line"),
                F.array_join(F.slice(lines, w["first"] + 1, w["last"] - w["first"] + 1), "\n").alias("text")))
            best = F.transform(F.array(F.array_max(F.transform(F.transform(texts, classify), decide))), lambda f: F.struct(
                *(f[c].alias(c) for c in ("first", "n", "paragraph", "family", "probability", "overlap"))))
            return F.when(~cue(F.lower(line)), F.array()).when(F.lower(line).rlike(_SPDX), tagged(line)).otherwise(best)
        return F.flatten(F.transform(lines, at))

    def once(found: Column) -> Column:
        """Lines of one notice find it again; the first finding stays."""
        return F.filter(found, lambda f, k: (k == 0) | (f["family"] == UNKNOWN) | (f["n"] == 1) | ~F.coalesce(
            (F.get(found, k - 1)["family"] == f["family"]) & (f["first"] < F.get(found, k - 1)["first"] + F.get(found, k - 1)["n"]),
            F.lit(False)))

    paragraphs = F.filter(F.split(text, r"(?:\r\n|\r|\n)[ \t]*(?:\r\n|\r|\n)\s*"), lambda p: cue(F.lower(p)))
    by_paragraph = F.transform(F.transform(paragraphs, lambda p: in_lines(F.split(p, r"[\r\n]+"))), once)
    found = F.transform(F.flatten(by_paragraph), lambda f: F.struct(
        *(f[c].alias(c) for c in ("paragraph", "family", "probability", "overlap"))))
    return F.when(text.isNotNull(), F.when(cue(F.lower(text)), found).otherwise(F.array()))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Find the licence notices of every text of (doc_id, text).

    Returns doc_id, licences (the distinct families found, sorted; ``unknown``
    for lines with a licence cue that match no family) and notices, the
    findings with their evidence.  Null, empty and blank texts have none.
    Repeated rows are reported each.  Other columns are left out."""
    notices = F.coalesce(licence_findings(F.col("text")), F.array())
    return (docs.select("doc_id", notices.alias("notices"))
            .select("doc_id", F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"]))).alias("licences"), "notices"))
