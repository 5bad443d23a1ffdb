"""Survival analyses and models on the immune balance profile.

The per-sample signature means and balance state come from
:func:`cohortlens.plans.analyses.immune_balance_profile`; this module adds
censoring-aware survival curves, a log-rank test, a Cox model, a logistic
model of death and an unsupervised clustering of the signature means.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.functions import labels as L
from cohortlens.operators import models, survival
from cohortlens.operators.matrix import signature_matrix
from cohortlens.operators.ranking import materialize
from cohortlens.plans import analyses as A
from cohortlens.sources.cohort import Cohort

SIGNATURES = list(schemas.SIGNATURE_SETS)


def _usable_profile(c: Cohort) -> DataFrame:
    return survival.usable(A.immune_balance_profile(c))


def kaplan_meier_by_immune_state(c: Cohort) -> DataFrame:
    """Kaplan-Meier curve per immune balance state (status 0 censored)."""
    return survival.kaplan_meier(_usable_profile(c), "immune_state").orderBy("immune_state", "time")


def km_median_survival_by_state(c: Cohort) -> DataFrame:
    """Kaplan-Meier median survival, sample count and deaths per immune balance state."""
    return survival.km_median(_usable_profile(c), "immune_state").orderBy("immune_state")


def logrank_immune_states(c: Cohort) -> DataFrame:
    """Log-rank test of survival differences between immune balance states."""
    return survival.logrank(_usable_profile(c), "immune_state")


COX_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("hazard_ratio", T.DoubleType()),
    T.StructField("standard_error", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_events", T.LongType()),
])


def _cox_table(c: Cohort, rows: DataFrame, terms: list[str]) -> DataFrame:
    beta, se, n_rows, n_events = survival.cox_breslow(c.spark, rows, terms)
    found = [(float(b), math.exp(float(b)), float(s)) if b == b else (None,) * 3 for b, s in zip(beta, se)]
    out = [(t, *estimates, n_rows, n_events) for t, estimates in zip(terms, found)]
    return c.spark.createDataFrame(out, COX_SCHEMA)


def cox_signature_model(c: Cohort) -> DataFrame:
    """Cox proportional hazards fit of survival on the three signature means."""
    return _cox_table(c, models.complete_features(_usable_profile(c), SIGNATURES), SIGNATURES)


# Ordinal stage for models: the simplified stage's number; any other value is left out.
STAGE_RANKS = {"Stage I": 1, "Stage II": 2, "Stage III": 3, "Stage IV": 4}


def stage_rank(stage="cancer_stage") -> F.Column:
    """1 to 4 for Stage I to IV (sub-stages folded in), NULL for anything else."""
    simplified = L.simplify_stage(stage)
    rank = F.lit(None).cast("double")
    for label, value in reversed(list(STAGE_RANKS.items())):
        rank = F.when(simplified == label, F.lit(float(value))).otherwise(rank)
    return rank


def cox_stage_adjusted_signatures(c: Cohort) -> DataFrame:
    """Cox fit of survival on the three signature means, adjusted for age and ordinal stage.

    Each usable profile row is joined to the sample's phenotype rows with a
    known age and a stage of I to IV; a sample listed twice in phenotype
    enters once per listing, as an inner join does.  Rows missing any
    covariate are left out.
    """
    clinical = c.phenotype.where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.col("age").cast("double").alias("age"), stage_rank().alias("stage_rank")
    )
    terms = [*SIGNATURES, "age", "stage_rank"]
    rows = models.complete_features(_usable_profile(c).join(clinical, "patient_id"), terms)
    return _cox_table(c, rows, terms)


def mortality_classifier(c: Cohort) -> DataFrame:
    """Logistic regression of death on the three signature means; NULL coefficients unless some died and some lived."""
    rows = models.complete_features(
        A.immune_balance_profile(c).where(F.col("survival_status").isin(0, 1)), SIGNATURES
    )
    rows = rows.cache()
    n_rows = rows.count()
    if rows.select("survival_status").distinct().count() == 2:
        intercept, coefs = models.logistic_fit(rows, SIGNATURES, "survival_status")
    else:
        intercept, coefs = None, [None] * len(SIGNATURES)
    rows.unpersist()
    schema = T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ])
    out = [("intercept", intercept, n_rows)] + [(t, b, n_rows) for t, b in zip(SIGNATURES, coefs)]
    return c.spark.createDataFrame(out, schema)


def kmeans_signature_clusters(c: Cohort, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of samples by their three signature means.

    Every mapped sample with all three means (not NULL, not NaN) is assigned a
    cluster; the cluster numbers are arbitrary labels.  Without such samples there are no rows.
    """
    sig = models.complete_features(signature_matrix(c, with_row_count=False), SIGNATURES)
    if sig.isEmpty():
        return sig.select("patient_id", *SIGNATURES, F.lit(0).alias("cluster"))
    return models.kmeans_assign(sig, SIGNATURES, k=k, seed=seed).select("patient_id", *SIGNATURES, "cluster")


def _staged_survival(c: Cohort) -> DataFrame:
    """Distinct usable (sample, simplified stage, time, status) records of staged samples.

    A sample listed twice in phenotype or survival with the same values counts
    once, so repeated deliveries do not weigh a sample twice in a curve.
    """
    staged = A.staged_outcomes(c).select("patient_id", "simplified_stage", "survival_time", "survival_status")
    return survival.usable(staged.distinct())


def kaplan_meier_by_stage(c: Cohort) -> DataFrame:
    """Kaplan-Meier curve per simplified stage (status 0 censored)."""
    return survival.kaplan_meier(_staged_survival(c), "simplified_stage").orderBy("simplified_stage", "time")


def km_median_survival_by_stage(c: Cohort) -> DataFrame:
    """Kaplan-Meier median survival, sample count and deaths per simplified stage.

    Unlike the plain median of recorded times, censored samples count as at
    risk until they leave follow-up, so short follow-up does not read as death.
    """
    return survival.km_median(_staged_survival(c), "simplified_stage").orderBy("simplified_stage")


def logrank_stages(c: Cohort) -> DataFrame:
    """Log-rank test of survival differences between Stage I, II, III and IV; other stage texts are no groups."""
    return survival.logrank(_staged_survival(c).where(F.col("simplified_stage").isin(list(STAGE_RANKS))), "simplified_stage")


def _ici_group_survival(c: Cohort) -> DataFrame:
    return survival.usable(A.ici_score_groups(c).select(*schemas.OUTCOME, "ici_response_group"))


def kaplan_meier_by_ici_group(c: Cohort) -> DataFrame:
    """Kaplan-Meier curve per score-based checkpoint-inhibitor response group."""
    return survival.kaplan_meier(_ici_group_survival(c), "ici_response_group").orderBy("ici_response_group", "time")


def logrank_ici_groups(c: Cohort) -> DataFrame:
    """Log-rank test of survival differences between score-based response groups."""
    return survival.logrank(_ici_group_survival(c), "ici_response_group")


def _tertile_pair_survival(c: Cohort) -> DataFrame:
    rows = A.marker_tertile_rows(c)
    pair = F.concat_ws("/", F.col("cd8a_group"), F.col("ifng_group")).alias("tertile_pair")
    return survival.usable(rows.select(*schemas.OUTCOME, pair))


def kaplan_meier_by_marker_tertiles(c: Cohort) -> DataFrame:
    """Kaplan-Meier curve per CD8A/IFNG tertile pair (for example ``high/low``)."""
    return survival.kaplan_meier(_tertile_pair_survival(c), "tertile_pair").orderBy("tertile_pair", "time")


def logrank_marker_tertiles(c: Cohort) -> DataFrame:
    """Log-rank test of survival differences between the CD8A/IFNG tertile pairs."""
    return survival.logrank(_tertile_pair_survival(c), "tertile_pair")


def _rule_group_survival(c: Cohort) -> DataFrame:
    return survival.usable(A.ici_rule_rows(c).select(*schemas.OUTCOME, "ici_response_stratification"))


def kaplan_meier_by_rule_group(c: Cohort) -> DataFrame:
    """Kaplan-Meier curve per rule-based checkpoint-inhibitor response stratum."""
    return survival.kaplan_meier(_rule_group_survival(c), "ici_response_stratification").orderBy(
        "ici_response_stratification", "time")


def logrank_rule_groups(c: Cohort) -> DataFrame:
    """Log-rank test of survival differences between rule-based response strata."""
    return survival.logrank(_rule_group_survival(c), "ici_response_stratification")


REFERENCE_STATE = "balanced_immune_state"
OTHER_STATES = [
    "activation_dominant_effective_immunity",
    "activation_dominant_exhausted_immunity",
    "suppression_dominant_immune_blockade",
]


def cox_immune_state_hazards(c: Cohort) -> DataFrame:
    """Cox fit of survival on immune balance state indicators, against the balanced state.

    One row per other state with at least one death among the usable rows.  A
    state without deaths has no finite hazard ratio, so its rows are left out.
    If the balanced state has no death there is nothing to compare with, and the
    estimates are NULL.
    """
    # Sample-level rows, checkpointed so that the counts and the fit read the expression table once.
    rows = materialize(_usable_profile(c).select(*schemas.OUTCOME, "immune_state"))
    died = F.col("survival_status") == 1
    deaths = rows.agg(*(F.count_if(died & (F.col("immune_state") == s)).alias(s) for s in [REFERENCE_STATE, *OTHER_STATES])).first()
    states = [s for s in OTHER_STATES if deaths[s]]
    rows = rows.where(F.col("immune_state").isin([REFERENCE_STATE, *states]))
    if not deaths[REFERENCE_STATE]:
        size, events = rows.count(), sum(deaths[s] for s in states)
        return c.spark.createDataFrame([(s, None, None, None, size, events) for s in states], COX_SCHEMA)
    if not states:
        return c.spark.createDataFrame([], COX_SCHEMA)
    indicators = rows.select(
        "survival_time", "survival_status",
        *[(F.col("immune_state") == s).cast("double").alias(s) for s in states],
    )
    return _cox_table(c, indicators, states)


def stage_immune_concordance(c: Cohort) -> DataFrame:
    """Whether clinical stage or immune context orders patients better by survival.

    All predictors are judged on the same subjects: those with a usable outcome, a stage of I to IV, a
    checkpoint-inhibitor score and all three signature means.
    """
    scores = survival.usable(A.ici_score_groups(c)).where(F.col("survival_time") < float("inf"))
    stages = c.phenotype.select("patient_id", stage_rank().alias("cancer_stage")).distinct()
    predictors = ["cancer_stage", "ici_score", *SIGNATURES]
    rows = scores.join(signature_matrix(c, with_row_count=False), "patient_id").join(stages, "patient_id")
    return survival.concordance(models.complete_features(rows, predictors), predictors)
