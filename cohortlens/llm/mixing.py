"""Sampling rates that bring a corpus to target shares per domain.

A naive Bayes classifier, fitted on labelled documents, gives every document a soft membership in
each domain.  Projected gradient steps then fit one rate per document, zero or more, such
that the expected tokens of each domain meet its target.  Documents stay in Spark; a
step sends one sum per domain to the driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import materialize
from cohortlens.llm.linear import hash_share

MAX_TRAINING_DOCS = 10_000
FEATURES = 1 << 12
#: A document's evidence is worth that of so many independent words at most.
EVIDENCE_WORDS = 30


def _words(text: Column) -> Column:
    return F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")


def _feature(word: Column) -> Column:
    """Word endings tell languages and kinds of text apart and are few enough to count."""
    return F.pmod(F.xxhash64(F.substring(word, -3, 3)), F.lit(FEATURES))


def _log_likelihoods(docs: DataFrame, labelled: DataFrame, domains: list[str], limit: int) -> DataFrame:
    """One row with ``table``: per feature an array of log likelihoods, one per domain."""
    known = labelled.filter(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    share = limit / max(known.count(), 1)
    if share < 1:
        known = known.filter(hash_share("doc_id", share))
    words = docs.join(F.broadcast(known), "doc_id").select("domain", F.explode(_words(F.col("text"))).alias("word"))
    per_domain = [F.count_if(F.col("domain") == domain).alias(f"n{i}") for i, domain in enumerate(domains)]
    counts = words.groupBy(_feature(F.col("word")).alias("feature")).agg(*per_domain)
    totals = counts.agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains)))).first()
    every = docs.sparkSession.range(FEATURES).join(counts, F.col("id") == F.col("feature"), "left")
    logs = F.array(
        *(F.log((F.coalesce(f"n{i}", F.lit(0)) + 0.5) / (total + 0.5 * FEATURES)) for i, total in enumerate(totals))
    )
    listed = F.array_sort(F.collect_list(F.struct("id", logs.alias("logs"))))
    return materialize(every.agg(listed.getField("logs").alias("table")))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], limit: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``p0``, ``p1``, ...: a probability per domain."""
    table = _log_likelihoods(docs, labelled, domains, limit).select("table").scalar()
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    words = rows.select("row", "doc_id", F.explode(_words(F.col("text"))).alias("word"))
    scored = words.select("row", "doc_id", "word", F.element_at(table, (_feature(F.col("word")) + 1).cast("int")).alias("logs"))
    sums = scored.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.count_if(F.col("word") != "").alias("n_tokens"),
        F.count(F.lit(1)).alias("n"),
        *(F.sum(F.col("logs")[i]).alias(f"s{i}") for i in range(len(domains))),
    )
    scale = F.least(F.col("n"), F.lit(EVIDENCE_WORDS)) / F.col("n")
    top = F.greatest(*(F.col(f"s{i}") for i in range(len(domains)))) if len(domains) > 1 else F.col("s0")
    odds = sums.select("doc_id", "n_tokens", *(F.exp((F.col(f"s{i}") - top) * scale).alias(f"e{i}") for i in range(len(domains))))
    whole = reduce(lambda a, b: a + b, [F.col(f"e{i}") for i in range(len(domains))])
    return odds.select("doc_id", "n_tokens", *((F.col(f"e{i}") / whole).alias(f"p{i}") for i in range(len(domains))))


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    total_tokens: float | None = None,
    tolerance: float = 1e-4,
    least_gain: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``memberships`` (domain to probability), ``rate`` and ``missed_tokens``.

    ``labelled(doc_id, domain)`` gives the domain of some documents, and ``targets`` the weight of each
    domain in the mix.  ``rate`` is how often a document should be taken on average: 0 leaves
    it out, 2 takes it twice.  Summed over all documents, rate x tokens x membership comes
    to the domain's weight x ``total_tokens`` (by default the corpus size), within ``tolerance``.
    If the targets are out of reach, the steps end once one brings the squared distance down by less than ``least_gain`` of it.
    ``missed_tokens`` then tells what each domain lacks, or has too much of (below 0).  It is the same in all rows, and empty if the targets are met.

    Tokens are words.  NULL and empty texts have none and keep rate 1 up to the pull of their domains.
    A domain that no labelled document has is learned from nothing, so its target may stay unmet.
    Rows that repeat an id get a rate each; an empty table gives an empty result.
    """
    domains = sorted(targets)
    weight = sum(targets.values())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    soft = domain_posteriors(texts, labelled, domains)
    current = materialize(soft.withColumn("rate", F.lit(1.0)))
    size = range(len(domains))
    tokens = F.col("n_tokens").cast("double")
    # p(d) * (p(0) + p(1) + ...) sums to p(d), which bounds the curvature and so the step.
    totals = current.agg(F.sum(tokens), *(F.sum(tokens * F.col(f"p{i}")) for i in size)).first()
    corpus, curvature = totals[0] or 0.0, totals[1:]
    wanted = [targets[domain] / weight * (corpus if total_tokens is None else total_tokens) for domain in domains]
    distance = float("inf")
    for step in count(1):
        sums = current.agg(*(F.coalesce(F.sum(tokens * F.col("rate") * F.col(f"p{i}")), F.lit(0.0)) for i in size)).first()
        off = [total - goal for total, goal in zip(sums, wanted)]
        met = max(map(abs, off)) <= tolerance * sum(wanted)
        before, distance = distance, sum(off[i] ** 2 / curvature[i] for i in size if curvature[i])
        if met or distance == 0 or distance > (1 - least_gain) * before:
            break
        pull = [F.col(f"p{i}") * (off[i] / curvature[i]) for i in size if curvature[i]]
        current = current.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - reduce(lambda a, b: a + b, pull)))
        if step % 8 == 0:
            current = materialize(current)
    missed = {} if met else dict(zip(domains, off))
    missed = F.create_map(*(part for domain, tokens_off in missed.items() for part in (F.lit(domain), F.lit(-tokens_off))))
    memberships = F.create_map(*(part for i, domain in enumerate(domains) for part in (F.lit(domain), F.col(f"p{i}"))))
    return current.select(F.col("doc_id").alias(id_col), "n_tokens", memberships.alias("memberships"), "rate", missed.cast("map<string,double>").alias("missed_tokens"))
