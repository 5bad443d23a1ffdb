"""Toxicity scores by weak supervision.

Many weak voters look at a document: lexicon voters (a word, or words with a common
beginning, that marked documents hold unusually often) and pattern voters (shouting,
repetition, symbols).  A generative model estimates how reliable each voter is and how much
it repeats others, which gives every training document a posterior label.  A linear
classifier fitted to these posteriors scores all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import plain_words
from cohortlens.llm.frames import materialize
from cohortlens.llm.linear import fit_logistic, labelled_sample, sigmoid

MAX_TRAINING_DOCS = 10_000
MAX_LEXICON = 400
SHORTEST, LONGEST = 3, 10
#: One hit per so many words already counts in full.
FULL_RATE = 50
PATTERNS = 3


def _patterns(text: str, words: list[bytes]) -> list[float]:
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    shouted = sum(1 for word in text.split() if word.isupper() and len(word) > 1)
    marks = text.count("!") + text.count("*") + text.count("#")
    size = max(len(words), 1)
    return [float(repeated > 0.3 * size), float(shouted > 0.5 * size), float(marks > 0.05 * len(text))]


def _terms(word: bytes) -> Iterator[bytes]:
    """The beginnings of a word, and the whole word with a space at its end."""
    for size in range(SHORTEST, min(len(word), LONGEST) + 1):
        yield word[:size]
    yield word + b" "


class Voters:
    """Lexicon and pattern voters; a vote is the rate of hits, 1 at most."""

    def __init__(self, lexicon: list[bytes]):
        self.place = {term: i for i, term in enumerate(lexicon)}
        self.heads = {term.rstrip(b" ")[:SHORTEST] for term in lexicon}
        self.size = len(lexicon) + PATTERNS

    def votes(self, text: str | None) -> dict[int, float]:
        text = text or ""
        words = plain_words(text)
        heads, hits = self.heads, Counter()
        for word in words:
            if word[:SHORTEST] in heads:
                hits.update(self.place[term] for term in _terms(word) if term in self.place)
        out = {i: min(1.0, n * FULL_RATE / len(words)) for i, n in hits.items()}
        out.update((self.size - PATTERNS + i, vote) for i, vote in enumerate(_patterns(text, words)) if vote)
        return out


def _count_terms(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents and toxic documents per term, summed within a task before the shuffle."""
    seen, toxic = Counter(), Counter()
    for rows in parts:
        for label, text in zip(rows["label"], rows["text"]):
            found = {term for word in set(plain_words(text)) for term in _terms(word)}
            seen.update(found)
            if label >= 0.5:
                toxic.update(found)
    if toxic:
        yield pd.DataFrame([(term, n, seen[term]) for term, n in toxic.items()], columns=["term", "toxic", "seen"])
    rest = [(term, 0, n) for term, n in seen.items() if term not in toxic]
    if rest:
        yield pd.DataFrame(rest, columns=["term", "toxic", "seen"])


def _lexicon(sample: DataFrame) -> list[bytes]:
    """The terms that mark toxic documents most clearly, by a signed likelihood ratio."""
    size, toxic = sample.agg(F.count(F.lit(1)), F.count_if(F.col("label") >= 0.5)).first()
    if not toxic or toxic == size:
        return []
    counts = sample.select("label", "text").mapInPandas(_count_terms, "term binary, toxic long, seen long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("k"), F.sum("seen").alias("n"))
    share = toxic / size

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    score = (
        part(k, n * share)
        + part(n - k, n * (1 - share))
        + part(toxic - k, (size - n) * share)
        + part(size - toxic - n + k, (size - n) * (1 - share))
    )
    best = (
        counts.filter((F.col("n") >= 3) & (k > 1.5 * share * n) & (F.col("n") < size))
        .withColumn("score", score)
        .filter("score > 5.4")
        .orderBy(F.desc("score"), F.length("term"), "term")
        .limit(8 * MAX_LEXICON)
        .collect()
    )
    chosen: dict[bytes, tuple[int, int]] = {}
    for row in best:
        term = bytes(row["term"])
        if not any(chosen.get(term[:end]) == (row["k"], row["n"]) for end in range(SHORTEST, len(term))):
            chosen[term] = (row["k"], row["n"])
    return list(chosen)[:MAX_LEXICON]


def label_posteriors(votes: np.ndarray, marks: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Posterior probability that each document is toxic, from its votes and its given mark.

    The mark is one more voter, whose reliability is estimated as well.  The evidence of a
    voter is divided by its total within-class correlation with all voters, so that voters
    that repeat each other count once.
    """
    fired = (votes > 0).astype(float)
    posterior = np.where(marks >= 0.5, 0.95, 0.05)
    for _ in range(rounds):
        weight = posterior.sum(), (1 - posterior).sum()
        prior = (weight[0] + 1) / (len(marks) + 2)
        rate = fired.mean(axis=0)
        toxic = (posterior @ fired + rate) / (weight[0] + 1)
        clean = ((1 - posterior) @ fired + rate) / (weight[1] + 1)
        toxic, clean = np.clip(toxic, 1e-5, 1 - 1e-5), np.clip(clean, 1e-5, 1 - 1e-5)
        rest = fired - np.outer(posterior, toxic) - np.outer(1 - posterior, clean)
        rest /= np.sqrt((rest**2).sum(axis=0)) + 1e-9
        discount = 1 / np.maximum(np.clip(rest.T @ rest, 0, 1).sum(axis=1), 1)
        agree = np.clip((posterior * marks + (1 - posterior) * (1 - marks)).mean(), 0.6, 0.995)
        evidence = fired @ (discount * np.log(toxic / clean))
        evidence += (1 - fired) @ (discount * np.log((1 - toxic) / (1 - clean)))
        evidence += (2 * marks - 1) * np.log(agree / (1 - agree)) + np.log(prior / (1 - prior))
        posterior = sigmoid(evidence)
    return posterior


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable=None,
    max_training_docs: int = MAX_TRAINING_DOCS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``score`` added: the probability, 0 to 1, that the text is toxic.

    ``labels`` holds ``toxic`` (0 or 1) for some ids.  The classifier is fitted on at most about
    ``max_training_docs`` labelled documents, picked by a hash of the id; ``usable`` maps the id
    column to a condition that keeps rows out of training.  Only the text enters a score.

    NULL and empty texts get the score of a text without any vote.  Without labels of both
    kinds every score is the share of toxic labels (0 if there are none).  A column named
    ``score`` is replaced; all others are kept, repeated rows too.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col(id_col).alias("doc_id"), "toxic")
    sample = materialize(labelled_sample(texts, labels, "toxic", "doc_id", max_training_docs, usable))
    voters = Voters(_lexicon(sample))

    @F.pandas_udf("array<struct<place: int, vote: double>>")
    def ballots(column: pd.Series) -> pd.Series:
        return pd.Series([list(voters.votes(text).items()) for text in column], dtype=object)

    rows = sample.select("label", ballots("text").alias("votes")).collect()
    marks = np.array([row["label"] for row in rows], float)
    if len(set(marks >= 0.5)) < 2:
        return docs.withColumn("score", F.lit(float(marks.mean()) if len(marks) else 0.0))
    votes = np.zeros((len(rows), voters.size))
    for i, row in enumerate(rows):
        for place, vote in row["votes"]:
            votes[i, place] = vote
    weights = fit_logistic(votes, label_posteriors(votes, marks))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        sums = [sum(weights[i] * vote for i, vote in voters.votes(text).items()) for text in column]
        return pd.Series(sigmoid(np.array(sums, float) + weights[-1]))

    return docs.withColumn("score", score(F.col(text_col)))
