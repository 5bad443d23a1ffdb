"""The columns of the corpus queries against plain Python over the given tables, odd rows included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import decontamination, queries
from cohortlens.llm.decontamination import benchmark_overlap
from cohortlens.llm.fingerprints import edit_fingerprints
from cohortlens.llm.token_counts import LONG_BLANKS, PATTERN, token_ends

DATASETS = pytest.mark.parametrize("dataset", ["sf001", "odd"])
LOWER = {c: c + 32 for c in range(65, 91)}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(spark, data_dir, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns).collect()]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def hits(docs, items, window=13):
    """Per document: words, hit words and items with occurring windows."""
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            windows.setdefault(tuple(own[i : i + window]), set()).add(item)
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                owners = windows.get(tuple(own[i : i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    found |= owners
        yield doc_id, len(own), len(hit), sorted(str(i) for i in found if i is not None)


@DATASETS
def test_benchmark_contamination(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    docs, items = (rows_of(spark, data_dir, *t) for t in (("documents", "doc_id", "text"), ("benchmark", "item_id", "text")))
    want = [(d, n, h, len(i), digest(",".join(i)), h > 0 and 20 * h >= n) for d, n, h, i in hits(docs, items)]
    assert sorted(map(tuple, queries.benchmark_contamination(spark, data_dir).collect())) == sorted(want)


def test_benchmark_in_several_blocks(spark, sf001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = benchmark_overlap(docs.select("doc_id", "text"), items).drop("text").collect()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 8_000)
    assert sorted(benchmark_overlap(docs.select("doc_id", "text"), items).drop("text").collect()) == sorted(whole)


@DATASETS
def test_line_removal(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    docs = [(d, (text or "").split("\n")) for d, text in rows_of(spark, data_dir, "documents", "doc_id", "text")]

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = Counter(k for k, _ in {(key(line), d) for d, lines in docs for line in lines})
    want = []
    for d, lines in docs:
        kept = [line for line in lines if not key(line) or holders[key(line)] < 10]
        want.append((d, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    assert sorted(map(tuple, queries.common_line_removal(spark, data_dir).collect())) == sorted(want)


@DATASETS
def test_fingerprints_of_edited_texts(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    docs = sorted((d, text or "") for d, text in rows_of(spark, data_dir, "documents", "doc_id", "text"))
    got = {r["doc_id"]: r for r in queries.document_fingerprints(spark, data_dir).collect()}
    assert len(got) == len(docs)

    def alike(a, b):
        a, b = a.split("-"), b.split("-")
        return sum(x == y for x, y in zip(a, b)) / 16 if len(a) == len(b) == 16 else float(a == b)

    prints = {}
    for (d, text), (following, after) in zip(docs, docs[1:] + docs[:1]):
        row, quarter = got[d], len(text) // 4
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), digest(text[: len(text) - quarter] + after[:quarter]))
        assert row["near_edited"] == alike(row["fingerprint"], row["edited_fingerprint"])
        assert row["near_next"] == alike(row["fingerprint"], got[following]["fingerprint"])
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]


def test_fingerprints_with_many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1500")
    try:
        docs = spark.createDataFrame([(i, f"word{i % 7} and word{i % 3}") for i in range(40)], "doc_id long, text string")
        assert edit_fingerprints(docs).count() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_tokens_around_long_blanks_stay_the_same():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b"    ": 257, b" a": 258, b"\n\n": 259}
    encoding = tiktoken.Encoding("small", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    sizes = np.zeros(260, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    for text in ("a" + " " * 10_001 + "a b", " " * 12_000 + "\n" * 11_000, "\n" * 10_000 + "a" + " " * 10_000 + ".", "a a"):
        whole = np.cumsum(sizes[encoding.encode_to_numpy(text, disallowed_special=())])
        np.testing.assert_array_equal(token_ends(encoding, sizes, text), whole)
        assert bool(LONG_BLANKS.search(text)) == (len(text) > 3)
    assert token_ends(encoding, sizes, "a" + " " * 1_000_000 + "a")[-1] == 1_000_002
