"""The cohort analyses: clinical summaries, marker tertiles, scores and immune states.

Each function takes a :class:`~cohortlens.sources.cohort.Cohort` and returns a
lazy DataFrame with the documented columns.  Labels and cut points follow the
rules in :mod:`cohortlens.functions.labels`.  Summaries of survival ignore
censoring and are descriptive, not clinical predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import labels as L
from cohortlens.functions import scores as S
from cohortlens.operators import stats
from cohortlens.operators.joins import annotate_genes, clinical_outcomes, distinct_outcomes
from cohortlens.operators.matrix import expression_name, marker_matrix, marker_outcomes, signature_matrix, signature_outcomes
from cohortlens.operators.ranking import materialize, ntile, ntile_columns
from cohortlens.sources.cohort import Cohort
from cohortlens.sources.merge import outcome_versions


def outcome_tiebreak() -> list[Column]:
    """Tie-break of the outcome grain: patient_id, survival_time, survival_status ascending, NULLs last."""
    return [
        F.col("patient_id").asc_nulls_last(),
        F.col("survival_time").asc_nulls_last(),
        F.col("survival_status").asc_nulls_last(),
    ]


def tile_name(gene: str) -> str:
    return f"{gene.lower()}_tile"


def add_marker_tiles(df: DataFrame, genes: Sequence[str], k: int, tiebreak: Sequence[Column],
                     keys: Sequence[str] = tuple(schemas.OUTCOME)) -> DataFrame:
    """Add ``<gene>_tile``: ascending NTILE(k) of each marker, NULLs last, over all rows.

    ``keys`` identify a row; all markers are ranked in one distributed pass.
    """
    return ntile_columns(df, k, {tile_name(g): expression_name(g) for g in genes}, tiebreak, keys)


# ---------------------------------------------------------------------------
# Clinical summaries
# ---------------------------------------------------------------------------


def age_distribution(c: Cohort, above: float = 1) -> DataFrame:
    """Distinct people (12-character id prefixes) per recorded age above ``above``."""
    ph = c.phenotype.where(F.col("age").isNotNull() & (F.col("age") > F.lit(above)))
    return (
        ph.select("age", S.person_id().alias("person"))
        .groupBy("age")
        .agg(F.count_distinct("person").alias("patient_count"))
        .orderBy(F.col("patient_count").desc_nulls_first(), F.col("age").asc())
    )


def staged_outcomes(c: Cohort) -> DataFrame:
    """Phenotype joined to survival, samples with a known stage, plus ``simplified_stage``."""
    return clinical_outcomes(c).where(L.known_stage()).withColumn("simplified_stage", L.simplify_stage())


def survival_band_by_stage(c: Cohort) -> DataFrame:
    """Joined clinical rows per survival band and simplified stage."""
    return (
        staged_outcomes(c)
        .groupBy(L.survival_band().alias("stratified_survival"), "simplified_stage")
        .agg(F.count(F.lit(1)).alias("patient_count"))
        .orderBy(F.col("stratified_survival").asc_nulls_last(), "simplified_stage")
    )


def median_survival_by_stage(c: Cohort) -> DataFrame:
    """Exact median survival (named ``avg_survival_days``) and joined rows per stage."""
    return (
        staged_outcomes(c)
        .groupBy("simplified_stage")
        .agg(
            stats.exact_median("survival_time").alias("avg_survival_days"),
            F.count(F.lit(1)).alias("patient_count"),
        )
        .orderBy(F.col("avg_survival_days").desc_nulls_first(), "simplified_stage")
    )


def mean_survival_by_stage(c: Cohort) -> DataFrame:
    """Joined rows and mean survival days (2 places) per simplified stage."""
    return (
        staged_outcomes(c)
        .groupBy("simplified_stage")
        .agg(
            F.count(F.lit(1)).alias("patient_count"),
            S.round_half_away(F.avg("survival_time"), 2).alias("avg_survival_days"),
        )
        .orderBy(F.col("patient_count").desc_nulls_first(), "simplified_stage")
    )


def marker_by_stage(c: Cohort, gene: str = "CD8A") -> DataFrame:
    """Distinct samples per raw expression value of ``gene`` and stage group.

    Grouping on a raw measurement keeps every distinct value as its own group,
    so most groups are tiny; that is the intended resolution.  Both sides are
    de-duplicated at the sample grain before the join, which leaves the
    distinct-sample counts unchanged and keeps repeated measurements out of the
    join.
    """
    values = (
        annotate_genes(c.gene_expression, c.gene_map, [gene])
        .where(F.col("patient_id").isNotNull())
        .select("patient_id", "gene_name", "expression")
        .distinct()
    )
    stages = (
        c.phenotype.where(F.col("patient_id").isNotNull() & L.known_stage())
        .select("patient_id", L.stage_group().alias("stage_group"))
        .distinct()
    )
    return (
        values.join(stages, "patient_id")
        .groupBy("gene_name", "expression", "stage_group")
        .agg(F.count_distinct("patient_id").alias("patient_count"))
        .orderBy(F.col("patient_count").desc_nulls_first(), "stage_group", "expression")
    )


def survival_band_by_marker(c: Cohort, gene: str = "CD8A") -> DataFrame:
    """Distinct samples per survival band, vital status and raw value of ``gene``."""
    values = (
        annotate_genes(c.gene_expression, c.gene_map, [gene])
        .where(F.col("patient_id").isNotNull())
        .select("patient_id", "expression")
        .distinct()
    )
    outcomes = distinct_outcomes(c.survival).select(
        "patient_id", L.survival_band().alias("stratified_survival"), "survival_status"
    )
    return (
        values.join(outcomes, "patient_id")
        .groupBy("stratified_survival", "survival_status", "expression")
        .agg(F.count_distinct("patient_id").alias("patient_count"))
        .orderBy(F.col("survival_status").asc_nulls_last(), "stratified_survival", "expression")
    )


# ---------------------------------------------------------------------------
# Marker tertiles and checkpoint labels
# ---------------------------------------------------------------------------


def immune_presence_by_stage(c: Cohort) -> DataFrame:
    """CD8A and IFNG levels and cohort-wide tertile groups per followed-up, staged sample.

    Tertiles span all staged samples, not each stage.
    """
    genes = schemas.PRESENCE_PANEL
    per_sample = marker_matrix(c, genes)
    stages = (
        c.phenotype.where(F.col("patient_id").isNotNull() & L.known_stage())
        .select("patient_id", L.simplify_stage().alias("simplified_stage"))
        .distinct()
    )
    followed = c.survival.where(F.col("patient_id").isNotNull()).select("patient_id")
    rows = per_sample.join(stages, "patient_id").join(followed, "patient_id", "left_semi")
    tiebreak = [F.col("patient_id").asc_nulls_last(), F.col("simplified_stage").asc_nulls_last()]
    tiled = add_marker_tiles(rows, genes, 3, tiebreak, keys=["patient_id", "simplified_stage"])
    return tiled.select(
        "patient_id",
        "cd8a_expression",
        "ifng_expression",
        "simplified_stage",
        L.tertile_label("cd8a_tile").alias("cd8a_group"),
        L.tertile_label("ifng_tile").alias("ifng_group"),
    ).orderBy(
        F.col("cd8a_expression").desc_nulls_first(),
        F.col("ifng_expression").desc_nulls_first(),
        "patient_id",
        "simplified_stage",
    )


def _outcome_order() -> list[Column]:
    return [
        F.col("survival_time").desc_nulls_first(),
        F.col("survival_status").desc_nulls_first(),
        F.col("patient_id").asc_nulls_last(),
    ]


def marker_tertile_rows(c: Cohort) -> DataFrame:
    """CD8A and IFNG levels with cohort-wide tertile groups and outcome, no stage filter, unsorted."""
    genes = schemas.PRESENCE_PANEL
    tiled = add_marker_tiles(marker_outcomes(c, genes), genes, 3, outcome_tiebreak())
    return tiled.select(
        *schemas.OUTCOME,
        "cd8a_expression",
        "ifng_expression",
        L.tertile_label("cd8a_tile").alias("cd8a_group"),
        L.tertile_label("ifng_tile").alias("ifng_group"),
    )


def marker_tertile_survival(c: Cohort) -> DataFrame:
    """The marker tertile rows, longest survival first."""
    return marker_tertile_rows(c).orderBy(*_outcome_order())


def checkpoint_tiles(c: Cohort, ranked: Sequence[str] = schemas.CHECKPOINT_PANEL) -> DataFrame:
    """Samples with all five markers, and the ascending tertile of each marker in ``ranked``."""
    rows = complete_rows(marker_outcomes(c, schemas.CHECKPOINT_PANEL), schemas.CHECKPOINT_PANEL)
    return add_marker_tiles(rows.select(*schemas.OUTCOME, *map(expression_name, ranked)), ranked, 3, outcome_tiebreak())


def phenotype_outcomes(c: Cohort) -> DataFrame:
    """Outcome and checkpoint phenotype of the samples with all five markers; only the two markers behind it are ranked."""
    phenotype = L.checkpoint_class("pdcd1_tile", "lag3_tile").alias("immune_phenotype")
    return checkpoint_tiles(c, ["PDCD1", "LAG3"]).select(*schemas.OUTCOME, phenotype)


def phenotype_rows(c: Cohort, tiles: DataFrame | None = None) -> DataFrame:
    """Checkpoint tertile groups, immune presence and checkpoint phenotype labels, unsorted."""
    t = tiles if tiles is not None else checkpoint_tiles(c)
    return t.select(
        *schemas.OUTCOME,
        L.tertile_label("pdcd1_tile").alias("pdcd1_group"),
        L.tertile_label("cd274_tile").alias("cd274_group"),
        L.tertile_label("lag3_tile").alias("lag3_group"),
        L.immune_presence("cd8a_tile", "ifng_tile").alias("immune_prescence"),
        L.checkpoint_class("pdcd1_tile", "lag3_tile").alias("immune_phenotype"),
    )


def checkpoint_phenotypes(c: Cohort, tiles: DataFrame | None = None) -> DataFrame:
    """The checkpoint phenotype rows, longest survival first."""
    return phenotype_rows(c, tiles).orderBy(*_outcome_order())


def ici_rule_rows(c: Cohort, as_written: bool = False, tiles: DataFrame | None = None) -> DataFrame:
    """Rule-based checkpoint-inhibitor response stratification of complete samples, unsorted.

    With ``as_written=True`` the desert branch tests a label that the presence
    rule never emits, so desert samples end up ``uncertain``.
    """
    t = tiles if tiles is not None else checkpoint_tiles(c)
    desert = L.DESERT_LABEL_AS_TESTED if as_written else L.DESERT_LABEL
    presence = L.immune_presence_detailed("cd8a_tile", "ifng_tile")
    phenotype = L.exhaustion_class("pdcd1_tile", "lag3_tile", "cd274_tile")
    return t.select(
        *schemas.OUTCOME,
        L.response_rule(presence, phenotype, desert).alias("ici_response_stratification"),
    )


def ici_rule_groups(c: Cohort, as_written: bool = False, tiles: DataFrame | None = None) -> DataFrame:
    """The response stratification, longest survival first."""
    return ici_rule_rows(c, as_written, tiles).orderBy(*_outcome_order())


# ---------------------------------------------------------------------------
# Standardised scores
# ---------------------------------------------------------------------------


def checkpoint_matrix(c: Cohort) -> DataFrame:
    """Five-marker values per outcome row, materialised once for the score analyses."""
    return materialize(marker_outcomes(c, schemas.CHECKPOINT_PANEL))


def standardize(df: DataFrame, genes: Sequence[str], moments: dict) -> DataFrame:
    """Append ``<gene>_z`` = (value - mean) / sd, NULL when the value or sd is NULL or sd is 0."""
    cols = {}
    for g in genes:
        _, mean, sd = moments[expression_name(g)]
        mean_c = F.lit(mean).cast("double")
        sd_c = F.lit(sd).cast("double")
        cols[S.z_name(g)] = S.zscore(F.col(expression_name(g)), mean_c, sd_c)
    return df.withColumns(cols)


def complete_rows(df: DataFrame, genes: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for g in genes:
        cond = cond & F.col(expression_name(g)).isNotNull()
    return df.where(cond)


def quadrant_rows(c: Cohort, matrix: DataFrame | None = None) -> DataFrame:
    """Standardised axes, composite score, survival quartile and tumour immune state, unrounded and unsorted.

    Moments use each marker's own non-NULL values (every sample with any of the five markers).
    """
    genes = schemas.CHECKPOINT_PANEL
    m = matrix if matrix is not None else checkpoint_matrix(c)
    moments = stats.column_moments(m, [expression_name(g) for g in genes])
    scored = standardize(m, genes, moments).withColumns(S.immune_axes())
    quartiled = ntile(
        scored,
        4,
        [F.col("survival_time").asc_nulls_last(), F.col("patient_id").asc_nulls_last(),
         F.col("survival_status").asc_nulls_last()],
        "survival_risk_quartile",
    )
    return quartiled.withColumn(
        "tumour_immune_state",
        L.quadrant_state("immune_activation_axis", "immune_suppression_axis", "survival_risk_quartile"),
    )


def immune_quadrants(c: Cohort, matrix: DataFrame | None = None) -> DataFrame:
    """The quadrant rows with their four scores rounded to three places, highest composite score first.

    The state is decided on the unrounded axes.
    """
    axes = ["immune_activation_axis", "immune_suppression_axis", "exhaustion_score", "composite_ici_score"]
    return quadrant_rows(c, matrix).select(
        *schemas.OUTCOME,
        *[S.round_half_away(a, 3).alias(a) for a in axes],
        "survival_risk_quartile",
        "tumour_immune_state",
    ).orderBy(F.col("composite_ici_score").desc_nulls_first(), *_outcome_order())


def ici_score_groups(c: Cohort, matrix: DataFrame | None = None) -> DataFrame:
    """Checkpoint-inhibitor score and its descending tertile response group.

    All samples with any marker are scored, but the moments come only from
    samples with all five markers.  NULL scores rank first.
    """
    genes = schemas.CHECKPOINT_PANEL
    m = matrix if matrix is not None else checkpoint_matrix(c)
    moments = stats.column_moments(complete_rows(m, genes), [expression_name(g) for g in genes])
    scored = standardize(m, genes, moments).withColumn("ici_score", S.ici_score())
    tiled = ntile(scored, 3, [F.col("ici_score").desc_nulls_first(), *outcome_tiebreak()], "_response_tile")
    return tiled.select(
        *schemas.OUTCOME,
        "ici_score",
        L.response_label("_response_tile").alias("ici_response_group"),
    )


# ---------------------------------------------------------------------------
# Signature balance
# ---------------------------------------------------------------------------


def immune_balance_profile(c: Cohort) -> DataFrame:
    """Per outcome row: the three signature means, balance metrics and immune state.

    No gene filter is applied before grouping: a sample measured only on genes
    outside the three sets is kept, with NULL means, as ``balanced_immune_state``.
    """
    sig = signature_outcomes(c)
    return sig.withColumns(S.balance_metrics()).withColumn(
        "immune_state",
        L.balance_state("immune_activation_strength", "immune_checkpoint_suppression_strength",
                        "immune_exhaustion_pressure"),
    ).select(
        *schemas.OUTCOME,
        "immune_activation_strength",
        "immune_checkpoint_suppression_strength",
        "immune_exhaustion_pressure",
        "immune_effector_balance",
        "immune_system_activity_load",
        "immune_dysfunction_gap",
        "immune_state",
    )


def state_outcomes(profile: DataFrame) -> DataFrame:
    """Sample count, mean survival and mortality (status 1 over all rows) per immune state."""
    return (
        profile.groupBy("immune_state")
        .agg(
            F.count(F.lit(1)).alias("number_of_samples"),
            F.avg("survival_time").alias("mean_survival_time"),
            stats.event_rate("survival_status").alias("mortality_rate"),
        )
        .orderBy(F.col("mortality_rate").desc_nulls_first(), "immune_state")
    )


def immune_state_outcomes(c: Cohort) -> DataFrame:
    """Sample count, mean survival and mortality per immune balance state."""
    return state_outcomes(immune_balance_profile(c).select(*schemas.OUTCOME, "immune_state"))


def immune_outcomes_by_month(c: Cohort) -> DataFrame:
    """The immune state outcomes as they were known at the end of every month with or between revisions.

    A sample's state depends on its measurements alone.  So its outcomes are summed by the months in which they
    held, and only these few sums are spread over the months.
    """
    state = L.balance_state(*schemas.SIGNATURE_SETS)
    states = signature_matrix(c, with_row_count=False).select("patient_id", state.alias("immune_state"))
    held = outcome_versions(c.survival, c.survival_updates).join(states, "patient_id")
    sums = held.groupBy("immune_state", "first_month", "last_month").agg(
        F.count(F.lit(1)).alias("samples"), F.count("survival_time").alias("timed"),
        F.sum("survival_time").alias("days"), F.count_if(F.col("survival_status") == 1).alias("deaths"),
    )
    month = F.col("month")
    return (
        sums.withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .groupBy(F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("month"), "immune_state")
        .agg(
            F.sum("samples").alias("number_of_samples"),
            F.try_divide(F.sum("days"), F.sum("timed").cast("double")).alias("mean_survival_time"),
            (F.sum("deaths") / F.sum("samples")).alias("mortality_rate"),
        )
    )


# ---------------------------------------------------------------------------
# Phenotype summaries
# ---------------------------------------------------------------------------


def median_survival_by_phenotype(phenotypes: DataFrame) -> DataFrame:
    """Exact median survival per checkpoint immune phenotype."""
    return (
        phenotypes.groupBy("immune_phenotype")
        .agg(stats.exact_median("survival_time").alias("median_survival"))
        .orderBy(F.col("median_survival").desc_nulls_last(), "immune_phenotype")
    )


def mortality_by_phenotype(phenotypes: DataFrame) -> DataFrame:
    """Mean vital status per checkpoint immune phenotype among known statuses."""
    return (
        phenotypes.where(F.col("immune_phenotype").isNotNull())
        .groupBy("immune_phenotype")
        .agg(stats.indicator_mean("survival_status").alias("mortality_rate"))
        .orderBy(F.col("mortality_rate").desc_nulls_last(), "immune_phenotype")
    )


# ---------------------------------------------------------------------------
# Building blocks exposed as their own results
# ---------------------------------------------------------------------------

# Marker order of the per-marker moment tables.
MOMENT_MARKERS = ["CD8A", "IFNG", "PDCD1", "CD274", "LAG3"]


def cohort_marker_moments(c: Cohort) -> DataFrame:
    """Mean and sample sd of each checkpoint marker over the outcome rows that have it."""
    m = marker_outcomes(c, schemas.CHECKPOINT_PANEL)
    return stats.moments_table(m, {g: expression_name(g) for g in MOMENT_MARKERS})


def complete_case_moments(c: Cohort) -> DataFrame:
    """Mean and sample sd of each checkpoint marker over complete five-marker rows only."""
    m = complete_rows(marker_outcomes(c, schemas.CHECKPOINT_PANEL), schemas.CHECKPOINT_PANEL)
    return stats.moments_table(m, {g: expression_name(g) for g in MOMENT_MARKERS})


def standardized_markers(c: Cohort, matrix: DataFrame | None = None) -> DataFrame:
    """Per outcome row, z-scores of the five markers against the cohort moments."""
    genes = schemas.CHECKPOINT_PANEL
    m = matrix if matrix is not None else checkpoint_matrix(c)
    moments = stats.column_moments(m, [expression_name(g) for g in genes])
    return standardize(m, genes, moments).select(*schemas.OUTCOME, *[S.z_name(g) for g in MOMENT_MARKERS])


def marker_tertiles(c: Cohort) -> DataFrame:
    """Ascending cohort-wide tertile of each checkpoint marker (NULLs last), all rows kept."""
    genes = schemas.CHECKPOINT_PANEL
    tiled = add_marker_tiles(marker_outcomes(c, genes), genes, 3, outcome_tiebreak())
    return tiled.select(*schemas.OUTCOME, *[tile_name(g) for g in MOMENT_MARKERS])


def survival_quartiles(c: Cohort) -> DataFrame:
    """Ascending quartile of survival time (NULLs last) per distinct survival record."""
    rows = distinct_outcomes(c.survival)
    return ntile(
        rows,
        4,
        [F.col("survival_time").asc_nulls_last(), F.col("patient_id").asc_nulls_last(),
         F.col("survival_status").asc_nulls_last()],
        "survival_risk_quartile",
    )
