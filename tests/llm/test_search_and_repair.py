"""Lexical search, secret scan and conversation repair against plain Python.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from cohortlens.llm import lexical_search
from cohortlens.llm.conversation_repair import FOLLOWS, cheapest_edits, conversation_digests, plan_repairs, repaired_turns, summarize_repairs
from cohortlens.llm.lexical_search import search_documents
from cohortlens.llm.secret_scan import (
    _CANDIDATES,
    KINDS,
    CharacterNetwork,
    SecretModel,
    _counted_logits,
    _summed_gradient,
    find_secrets,
    labelled_findings,
)

WORDS = [a + b for a in "ka lo mi nu pe ra so ti vu ze".split() for b in "ban del fig hom jus".split()]


def terms(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low))


def best_documents(docs, queries, best=10):
    counts = [(i, terms(text)) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(word for _, c in counts for word in c)
    for item, text in set(queries):
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // max(total, 1)
            weights = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) for w in c}
            score = sum(k * weights[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, k in terms(text).items() if w in c)
            scores += [(-score, doc_id is None, doc_id)] if score else []
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1):
            yield item, rank, doc_id, -score


@pytest.mark.parametrize("bucket,block", [(1024, 1024), (7, 3)])
def test_search_ranks_as_a_full_comparison(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(150)]
    texts += texts[:20] + [None, "", "...", "Ünal KABAN-kaban\x7fkaban", "kaban " * 200_000]
    docs = [*enumerate(texts), (None, texts[0])]
    queries = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 25)))) for i in range(8)]
    queries += [queries[0], (90, None), (91, "word that no document holds"), (None, "kaban")]
    table = spark.createDataFrame([(i, text, 1.0) for i, text in docs], "doc_id long, text string, score double")
    got = search_documents(table, spark.createDataFrame(queries, "item_id int, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(best_documents(docs, queries), key=str)


def test_search_of_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "kaban")], "doc_id long, text string")
    assert not search_documents(some, queries).collect()
    assert not search_documents(docs, some.withColumnRenamed("doc_id", "item_id")).collect()


def credential(rng, size=32):
    return "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=size))


def contexts(rng, secret):
    """A made-up credential or a harmless string of the same length class, with words around it."""
    inside = credential(rng) if secret else "-".join(rng.choices(WORDS, k=4)) + str(rng.randint(10, 99))
    before, after = " ".join(rng.choices(WORDS, k=4))[-20:], " ".join(rng.choices(WORDS, k=2))
    return [before + (" key: " if secret else " see "), inside, " " + after]


def test_network_finds_held_out_secrets():
    rng = random.Random(5)
    labels = np.array([float(i % 3 == 0) for i in range(900)])
    rows = [contexts(rng, label) for label in labels]
    model = SecretModel(rows[:600], labels[:600])
    found = model.secrets(rows[600:])
    held = labels[600:] == 1
    assert found[held].mean() >= 0.9 and found[~held].mean() <= 0.05


def test_network_learns_from_every_finding(spark):
    rng = random.Random(8)
    rows = [(contexts(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(9000)]
    texts = spark.createDataFrame([([(0, 3, 1, context, label)],) for context, label in rows * 2], f"candidates {_CANDIDATES.simpleString()}")
    findings = labelled_findings(texts).cache()
    assert findings.count() == len({(*context, label) for context, label in rows}) > 8500
    network, known = CharacterNetwork(), findings.where("not held").collect()
    sizes = Counter(row.label for row in known)
    labels = np.array([float(row.label) for row in known])
    weights = np.array([0.5 / sizes[row.label] for row in known])
    expected = network.gradient([row.context for row in known], labels, weights)
    got = _summed_gradient(findings.where("not held"), network, sizes)
    assert all(np.allclose(a, b, atol=1e-12) for a, b in zip(got, expected))
    held = findings.where("held")
    assert _counted_logits(held, network)["count"].sum() == held.count() == findings.count() - len(known)


def test_spans_of_rules_stay_and_unknown_forms_are_added(spark):
    rng = random.Random(6)
    plain = [f"{' '.join(rng.choices(WORDS, k=9))} {'-'.join(rng.choices(WORDS, k=4))}{rng.randint(10, 99)} end" for _ in range(120)]
    known = [f"{' '.join(rng.choices(WORDS, k=9))} token = {credential(rng)} end" for _ in range(120)]
    unknown = [f"{' '.join(rng.choices(WORDS, k=9))} broken = {credential(rng)} end" for _ in range(20)]
    odd = [None, "", "é API-KEY: x apikey:'Zz9_Zz9_Zz9_' AKIA" + "A1" * 8 + " " + "0f" * 9, "a1" * 300_000, "token=secret=short password=tiny"]
    texts = plain + known + unknown + odd
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert len(got) == len(texts) and find_secrets(docs).columns == ["doc_id", "base", "spans"]
    kinds = {i: [KINDS[s.kind] for s in r.spans] for i, r in got.items()}
    assert all(kinds[i] == ["assign"] for i in range(120, 240))
    assert sum(kinds[i] == ["model"] for i in range(240, 260)) >= 18
    assert sum(bool(kinds[i]) for i in range(120)) <= 6
    text = odd[2]
    assert [(KINDS[s.kind], text[s.start : s.end]) for s in got[262].base] == [
        ("assign", "apikey:'Zz9_Zz9_Zz9_"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 9)
    ]
    assert [(s.start, s.end) for s in got[263].base] == [(0, 600_000)]
    assert not got[260].spans and not got[261].spans
    assert [text[s.start : s.end] for text, s in [(odd[4], s) for s in got[264].base]] == ["token=secret=short"]
    assert not find_secrets(docs.limit(0)).collect()


def plain_repair(roles, faults):
    """The cheapest edits by plain recursion over places, states and inserts in a row."""

    @cache
    def best(i, state, inserted):
        role = "a" if state == 2 else "u"
        options = [(0, "")] if i == len(roles) and state in (0, 3) else []
        if inserted < 2:
            options.append((3, "I", best(i, FOLLOWS[state, role], inserted + 1)))
        if i < len(roles):
            extra = 3 * (faults[i] == "t")
            options.append((4, "D", best(i + 1, state, 0)))
            if faults[i] not in "bd":
                options.append((3 + extra, "R", best(i + 1, FOLLOWS[state, role], 0)))
                if (state, roles[i]) in FOLLOWS:
                    options.append((extra, "K", best(i + 1, FOLLOWS[state, roles[i]], 0)))
        return min((o[0] + o[2][0], o[1] + o[2][1]) if len(o) > 2 else o for o in options) if options else (10**9, "")

    return best(0, 0, 0)


def test_search_for_edits_finds_the_cheapest_and_first():
    rng = random.Random(7)
    for _ in range(400):
        size = rng.randint(0, 50)
        roles, faults = "".join(rng.choices("suuaaa-", k=size)), "".join(rng.choices("----bdt", k=size))
        assert cheapest_edits(roles, faults) == plain_repair(roles, faults)
    cost, edits = cheapest_edits("u" * 20_000, "-" * 20_000)
    assert cost == 30_000 and len(edits) >= 20_000


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "user", "Why?"), (1, 4, "assistant", "So."),
        (2, None, "assistant", None), (2, 3, None, "Cut"), (2, 9, "user", "x" * 2_000_000 + "."),
        (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."), (3, 5, "user", " \n"),
    ]
    turns = spark.createDataFrame([(*r, "kept out") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    every = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in summarize_repairs(turns, every).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got[1] == (1, 0, 1, 0, 1, 4, "KKDK", digest("system:Be brief.", "user:Why?", "assistant:So."))
    assert got[2] == (5, 1, 0, 1, 2, 11, "DDKI", digest("user:" + "x" * 2_000_000 + ".", "assistant:"))
    assert got[3] == (0, 1, 0, 0, 0, 4, "D", digest())
    assert got[4] == (0, 0, 0, 0, 0, 0, "", digest())
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Lost.", "assistant:Found."))
    assert not summarize_repairs(turns.limit(0), every.limit(0)).collect()
    repaired = repaired_turns(turns, plan_repairs(turns))
    assert repaired.columns == ["conv_id", "role", "text"] and repaired.count() == 7
    assert conversation_digests(repaired).count() == 3
