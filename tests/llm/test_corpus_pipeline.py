"""The pipeline's stages on small made-up documents with odd rows and clashing column names.

All texts, labels and benchmark items are invented for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from test_corpus_operators import WORDS, prose

#: Names that the operators give to columns of their own.
CLASHING = "id string, score string, n_lines string, contaminated string, items string, rest string"
STAGES = dict(corpus_pipeline.STAGES)
FOOTER = "read more on our site"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """200 plain documents, then 40 toxic ones, 5 near copies, 5 with a benchmark passage, and odd rows."""
    rng = random.Random(21)
    folder = str(tmp_path_factory.mktemp("corpus"))
    plain = [prose(rng, 60) for _ in range(200)]
    toxic = [prose(rng, 50) + " zzgrub" + rng.choice(WORDS) + " zzgrub" for _ in range(40)]
    copies = [text + " end" for text in plain[:5]]
    items = [prose(rng, 30) for _ in range(5)]
    leaked = [prose(rng, 20) + " " + item for item in items]
    texts = [f"{text}\n{FOOTER}" for text in plain] + toxic + copies + leaked + [None, "", " \n"]
    rows = [(i, text, "en", len(text or ""), *["own"] * 6) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], f"doc_id long, text string, lang string, n_chars int, {CLASHING}")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 150), int(200 <= i < 240)) for i in [*range(150), *range(200, 230), 245]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def ids_after(stage, spark, corpus):
    folder, docs = corpus
    got = STAGES[stage](spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert all(value == "own" for row in rows for value in row[4:])
    return sorted(row.doc_id for row in rows), rows


def test_toxic_documents_go(spark, corpus):
    ids, _ = ids_after("toxicity", spark, corpus)
    assert ids == sorted([0, *range(200), *range(240, 253)])


def test_common_lines_go_and_every_document_stays(spark, corpus):
    ids, rows = ids_after("line_dedup", spark, corpus)
    assert ids == sorted([0, *range(253)])
    assert not any(FOOTER in row.text for row in rows)
    assert all(row.n_chars == len(row.text) for row in rows)


def test_one_of_each_group_of_copies_stays(spark, corpus):
    ids, _ = ids_after("near_dedup", spark, corpus)
    assert ids == [i for i in range(253) if not 240 <= i < 245]


def test_one_of_each_group_stays_when_ids_repeat(spark):
    rng = random.Random(4)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " end"), (None, d), (4, d + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text.removesuffix(" end")) for r in STAGES["near_dedup"](spark, docs, "").collect()]
    assert sorted(got) == [(1, a), (2, b), (3, c), (4, d)]


def test_documents_with_benchmark_passages_go(spark, corpus):
    ids, _ = ids_after("decontamination", spark, corpus)
    assert ids == sorted([0, *range(245), *range(250, 253)])


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_an_empty_table(spark, corpus, stage):
    folder, docs = corpus
    assert STAGES[stage](spark, docs.limit(0), folder).count() == 0


def test_a_whole_run_weighs_what_is_left(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).collect()
    assert sorted(row.doc_id for row in rows) == [*range(200), 250, 251, 252]
    assert all(row.rate >= 0 for row in rows)
    assert all(row.score == "own" and row.n_chars == len(row.text) and FOOTER not in row.text for row in rows)


def test_every_row_keeps_its_text_beside_its_rate(spark, corpus):
    folder, docs = corpus
    odd = docs.limit(3).withColumns({"text": F.lit("another text"), "rate": F.lit("old")})
    docs = docs.withColumn("rate", F.lit("old")).unionByName(odd)
    got = STAGES["mixing"](spark, docs, folder).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert all(r.rate >= 0 and r.n_tokens == len((r.text or "").split()) for r in got)
