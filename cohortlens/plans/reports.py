"""Report tables: summaries that the cohort's figures and prose are drawn from.

Each report aggregates the rows of one analysis in
:mod:`cohortlens.plans.analyses`.  All aggregates are partial-then-final
built-ins; exact percentiles keep one map of distinct values per group, which
stays small for survival days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import labels as L
from cohortlens.functions import scores as S
from cohortlens.operators import stats
from cohortlens.operators.matrix import marker_matrix, signature_matrix
from cohortlens.operators.ranking import materialize
from cohortlens.operators.resampling import bootstrap_intervals
from cohortlens.plans import analyses as A
from cohortlens.sources.cohort import Cohort


def cohort_age_summary(c: Cohort, low: float = 50, high: float = 79) -> DataFrame:
    """People counted, weighted median age and share aged ``low`` to ``high`` inclusive."""
    dist = A.age_distribution(c)
    age = F.col("age").cast("double")
    people = F.sum("patient_count")
    return dist.agg(
        F.coalesce(people, F.lit(0)).cast("long").alias("people"),
        F.percentile(age, F.lit(0.5), F.col("patient_count")).alias("median_age"),
        F.try_divide(
            F.sum(F.when(age.between(low, high), F.col("patient_count")).otherwise(0)).cast("double"),
            people.cast("double"),
        ).alias("share_50_79"),
    )


def stage_mapping(c: Cohort) -> DataFrame:
    """Every raw stage value (NULL and empty included) with both simplified forms."""
    return (
        c.phenotype.groupBy("cancer_stage")
        .agg(F.count_distinct("patient_id").alias("sample_count"))
        .select(
            "cancer_stage",
            L.simplify_stage().alias("simplified_stage"),
            L.stage_group().alias("stage_group"),
            "sample_count",
        )
        .orderBy(F.col("cancer_stage").asc_nulls_last())
    )


def marker_means_by_stage(c: Cohort) -> DataFrame:
    """Sample count and mean CD8A and IFNG per simplified stage (staged, followed-up samples)."""
    per_sample = marker_matrix(c, schemas.PRESENCE_PANEL)
    stages = (
        c.phenotype.where(F.col("patient_id").isNotNull() & L.known_stage())
        .select("patient_id", L.simplify_stage().alias("simplified_stage"))
        .distinct()
    )
    followed = c.survival.where(F.col("patient_id").isNotNull()).select("patient_id")
    rows = per_sample.join(stages, "patient_id").join(followed, "patient_id", "left_semi")
    return (
        rows.groupBy("simplified_stage")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.avg("cd8a_expression").alias("mean_cd8a"),
            F.avg("ifng_expression").alias("mean_ifng"),
        )
        .orderBy("simplified_stage")
    )


def survival_spread_by_tertiles(c: Cohort) -> DataFrame:
    """Five-number summary of survival time per CD8A x IFNG tertile group pair."""
    return (
        A.marker_tertile_rows(c)
        .groupBy("cd8a_group", "ifng_group")
        .agg(F.count(F.lit(1)).alias("sample_count"), *stats.five_numbers("survival_time"))
        .orderBy("cd8a_group", "ifng_group")
    )


def survival_rate_grid(c: Cohort) -> DataFrame:
    """Share alive at last contact among known statuses, CD8A groups by IFNG groups."""
    groups = ["low", "mid", "high"]
    alive = F.try_divide(
        F.count_if(F.col("survival_status") == 0).cast("double"), F.count("survival_status").cast("double")
    )
    return (
        A.marker_tertile_rows(c)
        .groupBy("cd8a_group")
        .pivot("ifng_group", groups)
        .agg(alive)
        .select("cd8a_group", *[F.col(g).cast("double").alias(g) for g in groups])
        .orderBy("cd8a_group")
    )


def presence_phenotype_overlap(c: Cohort) -> DataFrame:
    """Samples per pair of immune presence and checkpoint phenotype labels."""
    return (
        A.phenotype_rows(c)
        .groupBy("immune_prescence", "immune_phenotype")
        .agg(F.count(F.lit(1)).alias("sample_count"))
        .orderBy("immune_prescence", "immune_phenotype")
    )


def survival_spread_by_state(c: Cohort) -> DataFrame:
    """Five-number summary of survival time per tumour immune state.

    One state is partly defined by survival time, so its spread is circular;
    the summary is descriptive only.
    """
    return (
        A.quadrant_rows(c)
        .groupBy("tumour_immune_state")
        .agg(F.count(F.lit(1)).alias("sample_count"), *stats.five_numbers("survival_time"))
        .orderBy("tumour_immune_state")
    )


def state_score_profile(c: Cohort) -> DataFrame:
    """Sample count and mean unrounded axes and composite per tumour immune state."""
    return (
        A.quadrant_rows(c)
        .groupBy("tumour_immune_state")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.avg("immune_activation_axis").alias("mean_activation_axis"),
            F.avg("immune_suppression_axis").alias("mean_suppression_axis"),
            F.avg("composite_ici_score").alias("mean_composite_score"),
        )
        .orderBy("tumour_immune_state")
    )


def _group_outcomes(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            stats.exact_median("survival_time").alias("median_survival"),
            stats.event_rate("survival_status").alias("mortality_rate"),
        )
        .orderBy(F.col("mortality_rate").desc_nulls_first(), key)
    )


def ici_group_outcomes(c: Cohort) -> DataFrame:
    """Samples, median survival and mortality per score-based response group."""
    return _group_outcomes(A.ici_score_groups(c), "ici_response_group")


def rule_group_outcomes(c: Cohort) -> DataFrame:
    """Samples, median survival and mortality per rule-based response stratum."""
    return _group_outcomes(A.ici_rule_rows(c), "ici_response_stratification")


def immune_state_by_stage(c: Cohort) -> DataFrame:
    """Distinct samples per simplified stage and immune balance state."""
    profile = A.immune_balance_profile(c).select("patient_id", "immune_state")
    stages = c.phenotype.where(F.col("patient_id").isNotNull() & L.known_stage()).select(
        "patient_id", L.simplify_stage().alias("simplified_stage")
    )
    return (
        profile.join(stages, "patient_id")
        .groupBy("simplified_stage", "immune_state")
        .agg(F.count_distinct("patient_id").alias("sample_count"))
        .orderBy("simplified_stage", "immune_state")
    )


def quadrant_by_stage(c: Cohort) -> DataFrame:
    """Distinct samples per stage group and tumour immune state (unknown stages kept)."""
    quads = A.quadrant_rows(c).select("patient_id", "tumour_immune_state")
    stages = c.phenotype.where(F.col("patient_id").isNotNull()).select(
        "patient_id", L.stage_group().alias("stage_group")
    )
    return (
        quads.join(stages, "patient_id")
        .groupBy("stage_group", "tumour_immune_state")
        .agg(F.count_distinct("patient_id").alias("sample_count"))
        .orderBy("stage_group", "tumour_immune_state")
    )


def signature_by_stage(c: Cohort) -> DataFrame:
    """Mean activation, suppression and exhaustion signature per simplified stage."""
    sig = signature_matrix(c, with_row_count=False)
    stages = (
        c.phenotype.where(F.col("patient_id").isNotNull() & L.known_stage())
        .select("patient_id", "cancer_stage")
        .distinct()
        .select("patient_id", L.simplify_stage().alias("simplified_stage"))
    )
    return (
        sig.join(stages, "patient_id")
        .groupBy("simplified_stage")
        .agg(
            F.count_distinct("patient_id").alias("sample_count"),
            F.avg("immune_activation_strength").alias("mean_activation"),
            F.avg("immune_checkpoint_suppression_strength").alias("mean_suppression"),
            F.avg("immune_exhaustion_pressure").alias("mean_exhaustion"),
        )
        .orderBy("simplified_stage")
    )


def outcome_intervals(c: Cohort) -> DataFrame:
    """The reported medians and mortality rates with 95 % intervals, which show how they vary with the people in the cohort."""
    person, time, status = S.person_id().alias("person"), F.col("survival_time"), F.col("survival_status")

    def behind(report: str, rows: DataFrame, group: str, value: Column) -> DataFrame:
        return rows.select(F.lit(report).alias("report"), F.col(group).alias("group_name"), person, value.cast("double").alias("value"))

    phenotypes = materialize(A.phenotype_outcomes(c))
    profile = A.immune_balance_profile(c)
    medians = behind("median_survival_by_stage", A.staged_outcomes(c), "simplified_stage", time).unionByName(
        behind("median_survival_by_phenotype", phenotypes, "immune_phenotype", time)
    )
    rates = behind("mortality_by_phenotype", phenotypes, "immune_phenotype", status).unionByName(
        behind("immune_state_outcomes", profile, "immune_state", F.coalesce(status == 1, F.lit(False)))
    )
    by = ["report", "group_name"]
    return bootstrap_intervals(medians, by, "person", "value", median=True).unionByName(
        bootstrap_intervals(rates, by, "person", "value", median=False)
    )
