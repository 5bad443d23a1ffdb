"""The corpus operators on small made-up tables, against plain Python where that can state the result.

All texts, labels and URLs here are invented for the tests; odd rows (NULL, empty, repeated,
clashing columns) are deliberate.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.decontamination import benchmark_overlap, plain_words, winnow
from cohortlens.llm.fingerprints import edit_fingerprints
from cohortlens.llm.licences import MARKS, SENTENCES, find_licences
from cohortlens.llm.line_dedup import drop_common_lines
from cohortlens.llm.mixing import mix_to_targets
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.quality import score_quality
from cohortlens.llm.token_counts import attribute, count_tokens
from cohortlens.llm.toxicity import score_toxicity
from cohortlens.llm.url_rules import GlobAutomaton, judge_urls

WORDS = [a + b for a in "ka lo mi nu pe ra so ti vu ze".split() for b in "ban del fig hom jus".split()]


def prose(rng, size):
    return " ".join(rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    """60 texts, near and exact copies, a shared line, NULL, empty and repeated rows, a column named ``id``."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(20, 60)) for _ in range(40)]
    for text in texts[:8]:
        words = text.split()
        words[3] = "changed"
        texts += [text, " ".join(words)]
    texts = [f"{text}\n  Shared FOOTER line " if i % 3 == 0 else text for i, text in enumerate(texts)]
    rows = [(i, text, i % 2) for i, text in enumerate(texts)] + [(90, None, 0), (91, "", 0), (92, " \n", 1), (None, texts[0], 1)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, id int")


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, width, percent):
    rows = [(r.doc_id, shingles(r.text, width)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], len(r[1]), least[g]) for r, g in zip(rows, group)), key=str)
    got = near_duplicates(docs, width, percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_common_lines_go_and_others_keep_their_order(docs):
    got = drop_common_lines(docs, min_docs=10)
    assert got.columns == ["doc_id", "text", "id", "n_lines", "n_dropped"]
    for before, after in zip(sorted(docs.collect(), key=str), sorted(got.collect(), key=str)):
        lines = (before.text or "").split("\n")
        kept = [line for line in lines if line.strip().lower() != "shared footer line"]
        assert (after.text, after.n_lines, after.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_benchmark_overlap_finds_every_shared_window(spark):
    rng = random.Random(5)
    items = [prose(rng, 40) for _ in range(5)] + ["only three words", "", None]
    texts = []
    for size in (12, 13, 14, 30):
        words = items[size % 5].split()
        texts.append(" ".join(["before"] * 5 + words[3 : 3 + size] + ["after"] * 5).upper())
    texts += ["x only, three WORDS y", "", None, prose(rng, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert [got[i].n_hit for i in range(8)] == [0, 13, 14, 30, 3, 0, 0, 0]
    assert got[4]["items"] == ["5"] and got[6].n_words == 0 and not got[6].contaminated and got[3].contaminated


def test_winnowing_picks_one_hash_of_every_span():
    grams = np.random.default_rng(1).integers(0, 9, 200).astype(np.uint64)
    picked = set(winnow(grams, 7).tolist())
    assert all(picked & set(range(i, i + 7)) for i in range(194))
    assert plain_words("Été, FOO-1\x00b") == ["Été".encode(), b"foo", b"1", b"b"]


def test_url_rules(spark):
    urls = ["http://A.example.org/en/12?x", "http://example.org/de", "http://notexample.org", "http://x.com/fr/", None, "x.org/", "http://my-spam.net/com/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[2:] for r in sorted(judge_urls(pages).collect())]
    assert got == [
        ("a.example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/de", "org/", "allow"),
        ("notexample.org", "", None, "allow"),
        ("x.com", "/fr/", "com/fr/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("my-spam.net", "/com/fr/", None, "block"),
    ]


def test_globs_that_cross_machine_words():
    globs = ["a" * 70 + "*z", "*bc*d", "b"]
    got = GlobAutomaton(globs).match([b"a" * 70 + b"..z", b"a" * 69 + b"z", b"xbc--d", b"", b"b"])
    assert got.astype(int).tolist() == [[1, 0, 0], [0, 0, 0], [0, 1, 0], [0, 0, 0], [0, 0, 1]]


def test_licences(spark):
    assert all(any(mark in sentence for mark in MARKS) for sentence in SENTENCES if "creative" not in sentence)
    texts = ["is is is\nReleased under the MIT License.", "This program is free\nsoftware: x", "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", None, "", "licence plate"]
    got = [r.licences for r in sorted(find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())]
    assert got == [["MIT"], [], ["Apache-2.0", "CC-BY-NC-4.0"], [], [], []]


#: The standard notices, with made-up copyright lines.
NOTICES = {
    "Apache-2.0": """Copyright 2020 Example Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "MIT": """MIT License

Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "GPL-3.0": """Copyright (C) 2020 Example Authors

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD": """Copyright (c) 2020 Example Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
}
_BSD = NOTICES["BSD"] + """

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
_GNU = """Copyright (C) 2020 Example Authors

This library is free software%s you can redistribute it and/or
modify it under the terms of the GNU %sGeneral Public
License as published by the Free Software Foundation%s either
version %s of the License, or (at your option) any later version."""
NOTICES |= {
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """

3. Neither the name of Example Authors nor the names of its contributors may
   be used to endorse or promote products derived from this software without
   specific prior written permission.""",
    "GPL-2.0": _GNU % (";", "", ";", "2"),
    "LGPL-2.1": _GNU % (";", "Lesser ", ";", "2.1"),
    "LGPL-3.0": _GNU % (":", "Lesser ", ",", "3"),
    "AGPL-3.0": _GNU % (":", "Affero ", ",", "3"),
    "ISC": """Copyright (c) 2020 Example Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software.""",
    "CC0-1.0": """To the extent possible under law, Example Authors has waived all copyright
and related or neighboring rights to this work.""",
}
SENTENCES_OF = {"Apache-2.0": [17, 1, 2], "MIT": [7, 8], "GPL-3.0": [4, 5], "MPL-2.0": [15], "BSD": [13, 14]}
SENTENCES_OF |= {"BSD-2-Clause": [13, 14, 25], "BSD-3-Clause": [13, 14, 25, 26], "GPL-2.0": [18, 19], "LGPL-2.1": [21, 22]}
SENTENCES_OF |= {"LGPL-3.0": [23], "AGPL-3.0": [24], "ISC": [28], "Unlicense": [30], "CC0-1.0": [32]}


def test_standard_notices_however_their_lines_break(spark):
    forms = {
        "wrapped": lambda text: text,
        "windows": lambda text: text.replace("\n", "\r\n"),
        "comment": lambda text: "".join(f"# {line}\n" for line in text.split("\n")),
        "no blank lines": lambda text: text.replace("\n\n", "\n"),
        "a line each": lambda text: "\n\n".join(" ".join(part.split()) for part in text.split("\n\n")),
        "one line": lambda text: " ".join(text.split()),
    }
    rows = [(name, form, change(text)) for name, text in NOTICES.items() for form, change in forms.items()]
    got = find_licences(spark.createDataFrame(rows, "name string, form string, text string")).collect()
    want = {(name, form): (SENTENCES_OF[name], [name]) for name, form, _ in rows}
    # Here the sentence that names the licence does not begin a line, but the two that follow it are enough.
    want["Apache-2.0", "one line"] = ([1, 2], ["Apache-2.0"])
    assert {(r.name, r.form): (r.licence_sentences, r.licences) for r in got} == want


def test_two_notices_of_one_family_in_a_text(spark):
    two, three = NOTICES["BSD-2-Clause"], NOTICES["BSD-3-Clause"]
    texts = [f"{two}\n\n{three}", f"{three}\n\n{two}", f"{three}\n\n{three}", f"{NOTICES['BSD']}\n\n{three}"]
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    both = ["BSD-2-Clause", "BSD-3-Clause"]
    assert [r.licences for r in got] == [both, both, ["BSD-3-Clause"], ["BSD", "BSD-3-Clause"]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_token_counts_add_up(docs):
    for row in count_tokens(docs).collect():
        assert sum(row.section_tokens) == row.n_tokens
        assert len(row.section_tokens) == max(1, len((row.text or "").splitlines()))
    tokens, crossing = attribute(np.array([2, 5, 9]), np.array([0, 4]))
    assert tokens.tolist() == [1, 2] and crossing == 1


def test_fingerprints_follow_edits_not_neighbours(docs):
    rows = edit_fingerprints(docs, least=0.0, most=0.5).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.hashes for r in rows}
    assert texts[None] == texts[0]
    prose_rows = [r for r in rows if r.n_chars > 50]
    assert np.mean([r.near_edited for r in prose_rows]) > np.mean([r.near_next for r in prose_rows]) + 0.2


def test_toxicity_and_quality_learn_from_labels(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        toxic, junk = i % 5 == 0, i % 4 == 0
        words = prose(rng, 40).split()
        if toxic:
            words[rng.randrange(40)] = "zzgrub" + rng.choice(WORDS)
        rows.append((i, " ".join(f"{w}###" if junk else w for w in words), int(toxic), int(not junk), "s", None))
    table = spark.createDataFrame([*rows, (900, None, None, None, None, None)], "doc_id long, text string, toxic int, quality int, source string, lang string")
    labels, docs = table.filter("doc_id < 200").select("doc_id", "toxic", "quality"), table.drop("toxic", "quality")
    truth = {r[0]: r for r in rows}
    for r in score_toxicity(docs, labels).collect():
        assert r.doc_id == 900 or (r.score >= 0.5) == bool(truth[r.doc_id][2])
    for r in score_quality(docs, labels).collect():
        assert r.doc_id == 900 or r.good == bool(truth[r.doc_id][3])
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_mixing_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(w + "qqq" if i % 3 else w for w in prose(rng, 30).split()), "b" if i % 3 else "a") for i in range(90)]
    docs = spark.createDataFrame([*rows, (99, None, None)], "doc_id long, text string, domain string")
    got = mix_to_targets(docs, docs.filter("doc_id < 40").select("doc_id", "domain"), {"a": 3.0, "b": 1.0}).collect()
    total = sum(r.n_tokens for r in got)
    assert len(got) == 91 and min(r.rate for r in got) >= 0
    for domain, share in (("a", 0.75), ("b", 0.25)):
        assert abs(sum(r.rate * r.n_tokens * r.memberships[domain] for r in got) - share * total) < 0.01 * total


def test_mixing_reports_targets_out_of_reach(docs):
    labelled = docs.filter("doc_id < 40").selectExpr("doc_id", "'a' AS domain")
    got = mix_to_targets(docs.select("doc_id", "text"), labelled, {"a": 1.0}).collect()
    assert {str(r.missed_tokens) for r in got} == {"{}"}
    # No text has tokens, so nothing can be taken to meet the target.
    got = mix_to_targets(docs.filter("text IS NULL").select("doc_id", "text"), labelled, {"a": 1.0}, total_tokens=50.0).collect()
    assert [r.missed_tokens for r in got] == [{"a": 50.0}]


def test_quality_leans_on_site_and_section(spark):
    """Scores of sites and sections, recomputed from the text scores."""
    rng = random.Random(8)
    rows = [(i, prose(rng, 12) if rng.random() < 0.2 + 0.3 * (i % 3) else "## ** 1 | 2 | 3 $$", f"s{i % 3}" if i % 7 else None, f"p{i % 4}" if i % 5 else None) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, prose(rng, 12), "rare", "p0")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int("|" not in text)) for i, text, *_ in rows[:120]], "doc_id long, quality int")
    got = score_quality(docs, labels).collect()

    def logit(share):
        share = min(max(share, 1e-4), 1 - 1e-4)
        return np.log(share / (1 - share))

    def shrunk(rows, prior):
        return (sum(r.text_score for r in rows) + 20 * prior) / (len(rows) + 20)

    overall = sum(r.text_score for r in got) / len(got)
    for r in got:
        site = shrunk([o for o in got if o.source == r.source], overall)
        section = shrunk([o for o in got if (o.source, o.lang) == (r.source, r.lang)], site)
        quality = 1 / (1 + np.exp(logit(overall) - logit(r.text_score) - logit(section)))
        assert (r.site_score, r.section_score, r.quality_score) == pytest.approx((site, section, quality), rel=1e-6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int, domain string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates(none), drop_common_lines(none), benchmark_overlap(none, items), find_licences(none),
        edit_fingerprints(none), score_toxicity(none, labels), score_quality(none, labels),
        mix_to_targets(none, labels, {"a": 1.0}), judge_urls(none.withColumn("url", F.col("text"))),
    ]
    assert [df.count() for df in results] == [0] * len(results)
