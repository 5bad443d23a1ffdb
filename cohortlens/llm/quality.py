"""Document quality from text evidence and from the site that a document comes from.

A small classifier reads the text.  Its evidence is then combined with what is known of the
document's site and of the section within that site.  Sections with few documents lean
on their site, and sites with few documents on the whole corpus (hierarchical empirical Bayes).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import materialize
from cohortlens.llm.linear import fit_logistic, labelled_sample, sigmoid

MAX_TRAINING_DOCS = 10_000


def text_shape(text: str | None) -> list[float]:
    """Shares that tell prose from noise: symbols, capitals, repetition, table cells, short lines."""
    text = text or ""
    words = text.split()
    size, chars = max(len(words), 1), max(len(text), 1)
    letters = max(sum(len(word) for word in words), 1)
    lines = text.split("\n")
    marked = sum(1 for word in words if not word[-1].isalnum() and len(word) > 2 and not word[-2].isalnum())
    return [
        marked / size,
        sum(1 for word in words if word.isupper() and len(word) > 1) / size,
        sum(a == b for a, b in zip(words, words[1:])) / size,
        words.count("|") / size,
        len(set(words)) / size,
        min(letters / size, 20) / 20,
        sum(map(text.count, "#*%&$<>{}")) / chars,
        1 - len(set(lines)) / len(lines),
        1 / size,
    ]


def _logit(share: Column) -> Column:
    bounded = F.least(F.greatest(share, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(bounded / (1 - bounded))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    site_col: str = "source",
    section_col: str = "lang",
    pseudo_docs: float = 20.0,
    max_training_docs: int = MAX_TRAINING_DOCS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``text_score``, ``site_score``, ``section_score``, ``quality_score`` and ``good`` added.

    ``text_score`` is the classifier's probability that the text is good.  It is fitted on at
    most about ``max_training_docs`` documents with a ``quality`` label.  ``site_score`` is the
    mean of it over the site, shrunk towards the corpus mean as if the site had
    ``pseudo_docs`` more documents of average quality; ``section_score`` is the section's mean shrunk
    towards its site in the same way.  ``quality_score`` takes the section's score as the prior of
    the text's evidence, and ``good`` marks scores of at least 0.5.

    NULL sites and sections are groups of their own.  NULL and empty texts are scored like any text
    without words.  Without labels of both kinds ``text_score`` is the share of good labels (0.5 if
    there are none).  Columns that carry one of the added names are replaced, all others kept.
    """
    added = ["text_score", "site_score", "section_score", "quality_score", "good"]
    kept = docs.drop(*added)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col(id_col).alias("doc_id"), "quality")
    sample = labelled_sample(texts, labels, "quality", "doc_id", max_training_docs)

    @F.pandas_udf("array<double>")
    def shape(column: pd.Series) -> pd.Series:
        return pd.Series([text_shape(text) for text in column], dtype=object)

    rows = sample.select("label", shape("text").alias("shape")).collect()
    marks = np.array([row["label"] for row in rows], float)
    if len(set(marks >= 0.5)) < 2:
        text_score = F.lit(float(marks.mean()) if len(marks) else 0.5)
    else:
        weights = fit_logistic(np.array([row["shape"] for row in rows], float), marks)

        @F.pandas_udf("double")
        def classify(column: pd.Series) -> pd.Series:
            shapes = np.array([text_shape(text) for text in column], float).reshape(len(column), -1)
            return pd.Series(sigmoid(shapes @ weights[:-1] + weights[-1]) if len(column) else [], dtype=float)

        text_score = classify(F.col(text_col))

    evidence = materialize(docs.select(site_col, section_col, text_score.alias("p")))
    sections = evidence.groupBy(F.col(site_col).alias("site"), F.col(section_col).alias("section")).agg(
        F.sum("p").alias("good"), F.count(F.lit(1)).alias("n")
    )
    overall = sections.agg(F.sum("good") / F.greatest(F.sum("n"), F.lit(1))).first()[0]
    overall = 0.5 if overall is None else float(overall)
    sites = sections.groupBy(F.col("site").alias("of")).agg(
        ((F.sum("good") + pseudo_docs * overall) / (F.sum("n") + pseudo_docs)).alias("site_score")
    )
    known = sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).select(
        "site",
        "section",
        "site_score",
        ((F.col("good") + pseudo_docs * F.col("site_score")) / (F.col("n") + pseudo_docs)).alias("section_score"),
    )
    known = known.select(F.struct("site", "section").alias("__place"), F.struct("site_score", "section_score").alias("__known"))
    scored = kept.withColumn("__text", text_score).withColumn(
        "__at", F.struct(F.col(site_col).alias("site"), F.col(section_col).alias("section"))
    )
    joined = scored.join(known, F.col("__at").eqNullSafe(F.col("__place")), "left")
    log_odds = _logit(F.col("__text")) - _logit(F.lit(overall)) + _logit(F.col("__known.section_score"))
    quality = 1 / (1 + F.exp(-log_odds))
    return joined.select(
        *kept.columns,
        F.col("__text").alias("text_score"),
        F.col("__known.site_score").alias("site_score"),
        F.col("__known.section_score").alias("section_score"),
        quality.alias("quality_score"),
        (quality >= 0.5).alias("good"),
    )
