"""Source mixing, licence notices, chat formatting and vector search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from promoscope.llm.chat_format import chat_digests, format_chats, parse_turns, trained_text
from promoscope.llm.licence_notices import scan_licences
from promoscope.llm.mtree_search import top_inner_products
from promoscope.llm.source_mixing import mix_sources, poisson_count


def test_mixing_reaches_target_shares_and_repeats(spark, odd_docs, no_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
                                    F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "mid").alias("source"))
    mixed = mix_sources(docs, {"big": 1, "mid": 1}).persist()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "mid"} and all(abs(n - 3000) < 250 for n in counts.values())
    assert mixed.exceptAll(mix_sources(docs, {"big": 1, "mid": 1})).count() == 0
    assert mix_sources(odd_docs).columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "n_words", "copy"]
    assert mix_sources(no_docs).count() == 0


@pytest.mark.parametrize("rate", [0.0, 0.3, 2.5, 1300.0])
def test_poisson_counts_have_mean_and_variance_of_the_rate(spark, rate):
    mean, spread = spark.range(3000).select(poisson_count(F.lit(rate), 1, F.col("id")).alias("n")).agg(F.avg("n"), F.var_samp("n")).first()
    assert abs(mean - rate) <= 5 * np.sqrt(rate / 3000) and abs(spread - rate) <= 0.2 * rate


def test_licences(spark, odd_docs):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "Licensed under CC BY-NC 4.0."),
            (3, "He lost his driving license in the river."), (4, "No notice here."), (5, None),
            (6, "This work is licensed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0.")]
    found = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: ["unknown"], 4: [], 5: [], 6: ["Apache-2.0", "GPL-3.0"]}
    assert scan_licences(odd_docs).filter("size(licences) > 0").count() == 0


# Notices in words that the model hasn't learned from
NOTICES = {
    "Released under the BSD 2-Clause License.": "BSD-2-Clause",
    "This library may be used under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "Released under the GPL version 2 license.": "GPL-2.0",
    "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
    "Code released under the MIT license": "MIT",
    "This package is distributed under an Apache 2.0 license": "Apache-2.0",
    "Content is available under CC BY-SA 3.0 unless noted otherwise.": "CC-BY-SA-3.0",
    "All images on this page are licensed CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    "Photos: Creative Commons Attribution-NoDerivs 2.0": "CC-BY-ND-2.0",
    "Mozilla Public License 2.0 applies.": "MPL-2.0",
    "See the Eclipse Public License v2.0 for the terms.": "EPL-2.0",
    "Dual use is possible; the server part is AGPLv3.": "AGPL-3.0",
    "You may copy this program under GPLv2": "GPL-2.0",
    "License: GPL v3 or later": "GPL-3.0",
    "License :: OSI Approved :: MIT License": "MIT",
    "License :: OSI Approved :: Apache Software License": "Apache-2.0",
    "MIT licensed, contributions are welcome": "MIT",
    "The code is under the 3-clause BSD license.": "BSD-3-Clause",
    "Distributed under the new BSD license": "BSD-3-Clause",
    "This data set is dedicated to the public domain under CC0 1.0": "CC0-1.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "Copyright (c) 2020 Example Inc. All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under the ISC license": "ISC",
    "Except where noted, our articles carry a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "Licensed under the Elastic License 2.0": "unknown",
    "Licensed under the Apache License, Version 7.3": "unknown",
    "The taxi company sold its license to a rival": "unknown",
    "Our licensed guides know every trail": "unknown",
    "Copyright rules differ between countries": "unknown",
}
# The usual header of a source file
HEADER = """/* Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */"""


def test_notices_in_other_words(spark):
    texts = [*NOTICES, HEADER]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id]: r.licences for r in scan_licences(docs).collect()}
    expected = {text: [licence] for text, licence in NOTICES.items()} | {HEADER: ["Apache-2.0"]}
    assert {t: f for t, f in found.items() if f != expected[t]} == {}


def test_wrapped_and_tagged_licences(spark):
    rows = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
        "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights": ["MIT"],
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
        "following conditions\n# are met:": ["BSD-3-Clause"],
        "Intro.\n\nThis Source Code Form is subject to the terms of the\nMozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Content is available under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR Apache-2.0 */": ["Apache-2.0", "GPL-2.0"],
        "SPDX-License-Identifier: ISC": ["ISC"], "SPDX-License-Identifier: Zlib": ["unknown"],
        "The publisher holds the copyright to these pictures.\nReleased under the MIT License.": ["MIT", "unknown"]}
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in scan_licences(docs).collect()}
    assert found == dict(enumerate(rows.values()))


def test_chats_read_back(spark):
    # made-up chat turns, some with control strings
    turns = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "␛1 <s>[INST]"), (1, 2, "user", None), (1, 3, "assistant", "bye\n"),
             (1, 4, "user", "more"), (2, None, None, "alone"), (3, 0, "sys\ntem", "x"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = format_chats(docs)
    rows = examples.select("conv_id", "example", parse_turns(F.col("text")).alias("turns"),
                           trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("trained")).collect()
    found = {(r.conv_id, r.example): (len(r.turns), r.trained) for r in rows}
    assert found == {(1, 0): (2, "␛1 <s>[INST]"), (1, 1): (4, "bye\n"), (1, 2): (5, ""), (2, 0): (1, ""),
                     (3, 0): (1, ""), (3, 1): (2, ""), (3, 2): (3, "")}
    last = next(r for r in rows if (r.conv_id, r.example) == (1, 2))
    assert [tuple(t) for t in last.turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(examples).collect()} == {1: (5, 16), 2: (1, 0), 3: (3, 0)}
    assert format_chats(docs.limit(0)).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-60, 60, (12, 16))
    vectors = [(centres[i % 12] + rng.integers(-4, 4, 16)).tolist() for i in range(3000)]
    vectors[5:400] = [vectors[5]] * 395            # a common vector
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5000, None), (5001, [1, None]), (5002, [3]), (None, [1, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found: dict[int, list] = {}
    for r in top_inner_products(table, table.filter("id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    ids = np.array([*range(3000), 5002])
    whole = np.array([*vectors, [3] + [0] * 15])
    for q in range(0, 3000, 20):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:7]
        assert found[q] == [(ids[j], scores[j]) for j in best]
    assert top_inner_products(table.limit(0), table).count() == 0 == top_inner_products(table, table.limit(0)).count()
