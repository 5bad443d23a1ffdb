"""Runnable jobs: each reads the cohort tables from a folder and returns a result.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
cohort tables as ``<table>.parquet``, and returns a lazy DataFrame.  They are
the entry points a scheduler or notebook calls; the analyses themselves live
in :mod:`cohortlens.plans.analyses` and take a :class:`Cohort`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens import schemas
from cohortlens.operators import matrix
from cohortlens.plans import analyses as A
from cohortlens.plans import approx, batch_ranges, genome, outcomes, people, prediction, quality, reports, runs, sample_ids, treatment
from cohortlens.session import output_root
from cohortlens.sources import files, merge
from cohortlens.sources.cohort import Cohort, read_table


def _cohort(spark: SparkSession, data_dir: str) -> Cohort:
    return Cohort.from_parquet(spark, data_dir)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people per recorded age above 1."""
    return A.age_distribution(_cohort(spark, data_dir))


def survival_band_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined clinical rows per survival band and simplified stage."""
    return A.survival_band_by_stage(_cohort(spark, data_dir))


def median_survival_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median survival and row count per simplified stage."""
    return A.median_survival_by_stage(_cohort(spark, data_dir))


def mean_survival_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and rounded mean survival per simplified stage."""
    return A.mean_survival_by_stage(_cohort(spark, data_dir))


def marker_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples per raw CD8A value and stage group."""
    return A.marker_by_stage(_cohort(spark, data_dir))


def survival_band_by_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples per survival band, status and raw CD8A value."""
    return A.survival_band_by_marker(_cohort(spark, data_dir))


def immune_presence_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """CD8A/IFNG levels and tertile groups per followed-up, staged sample."""
    return A.immune_presence_by_stage(_cohort(spark, data_dir))


def marker_tertile_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """CD8A/IFNG levels, tertile groups and outcome per sample with either marker."""
    return A.marker_tertile_survival(_cohort(spark, data_dir))


def checkpoint_phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint tertile groups and presence/phenotype labels of complete samples."""
    return A.checkpoint_phenotypes(_cohort(spark, data_dir))


def immune_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised axes, survival quartile and tumour immune state."""
    return A.immune_quadrants(_cohort(spark, data_dir))


def ici_score_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint-inhibitor score and descending tertile response group."""
    return A.ici_score_groups(_cohort(spark, data_dir))


def ici_rule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based checkpoint-inhibitor response stratification."""
    return A.ici_rule_groups(_cohort(spark, data_dir))


def immune_balance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample signature means, balance metrics and immune state."""
    return A.immune_balance_profile(_cohort(spark, data_dir))


def immune_state_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample count, mean survival and mortality per immune balance state."""
    return A.immune_state_outcomes(_cohort(spark, data_dir))


def median_survival_by_phenotype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survival per checkpoint immune phenotype."""
    return A.median_survival_by_phenotype(A.phenotype_outcomes(_cohort(spark, data_dir)))


def mortality_by_phenotype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality among known statuses per checkpoint immune phenotype."""
    return A.mortality_by_phenotype(A.phenotype_outcomes(_cohort(spark, data_dir)))


def cohort_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """People counted, median age and share aged 50 to 79."""
    return reports.cohort_age_summary(_cohort(spark, data_dir))


def stage_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw stage value with its simplified forms and sample count."""
    return reports.stage_mapping(_cohort(spark, data_dir))


def marker_means_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample count and mean CD8A and IFNG per simplified stage."""
    return reports.marker_means_by_stage(_cohort(spark, data_dir))


def survival_spread_by_tertiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number survival summary per CD8A x IFNG tertile pair."""
    return reports.survival_spread_by_tertiles(_cohort(spark, data_dir))


def survival_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share alive at last contact by CD8A and IFNG tertile group."""
    return reports.survival_rate_grid(_cohort(spark, data_dir))


def presence_phenotype_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per immune presence and checkpoint phenotype pair."""
    return reports.presence_phenotype_overlap(_cohort(spark, data_dir))


def survival_spread_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number survival summary per tumour immune state."""
    return reports.survival_spread_by_state(_cohort(spark, data_dir))


def state_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample count and mean axes per tumour immune state."""
    return reports.state_score_profile(_cohort(spark, data_dir))


def ici_group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per score-based response group."""
    return reports.ici_group_outcomes(_cohort(spark, data_dir))


def rule_group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per rule-based response stratum."""
    return reports.rule_group_outcomes(_cohort(spark, data_dir))


def immune_state_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immune balance states against simplified stage."""
    return reports.immune_state_by_stage(_cohort(spark, data_dir))


def quadrant_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumour immune states against stage group."""
    return reports.quadrant_by_stage(_cohort(spark, data_dir))


def outcome_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported survival medians and mortality rates with 95 % intervals."""
    return reports.outcome_intervals(_cohort(spark, data_dir))


def signature_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signatures per simplified stage."""
    return reports.signature_by_stage(_cohort(spark, data_dir))


def batch_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, samples, load window, late rows and repeats per batch."""
    return quality.batch_load_summary(_cohort(spark, data_dir))


def person_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples and measurements per person."""
    return quality.person_sample_counts(_cohort(spark, data_dir))


def repeated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and gene pairs measured more than once."""
    return quality.repeated_measurements(_cohort(spark, data_dir))


def unmapped_expression_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene ids matching no lookup row."""
    return quality.unmapped_expression_genes(_cohort(spark, data_dir))


def gene_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several symbols and symbols with several ids."""
    return quality.gene_lookup_conflicts(_cohort(spark, data_dir))


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables hold each sample and its signature genes."""
    return quality.cohort_coverage(_cohort(spark, data_dir))


def gene_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every gene symbol across the cohort."""
    return genome.gene_summary_stats(_cohort(spark, data_dir))


def all_gene_tertiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample tertile of every gene symbol."""
    return genome.all_gene_tertiles(_cohort(spark, data_dir))


def gene_survival_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality in the top versus bottom tertile of every gene."""
    return genome.gene_survival_scan(_cohort(spark, data_dir))


def gene_logrank_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test of bottom versus top tertile for every gene."""
    return genome.gene_logrank_scan(_cohort(spark, data_dir))


def gene_cox_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox model of survival on the expression of every gene."""
    return genome.gene_cox_scan(_cohort(spark, data_dir))


def heldout_gene_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's risk of death from its whole gene profile, by a model that never saw the person."""
    return prediction.heldout_gene_risk(_cohort(spark, data_dir))


def tumour_normal_gene_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum test of tumour against normal tissue for every gene."""
    return genome.tumour_normal_gene_scan(_cohort(spark, data_dir))


def batch_corrected_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement, free of the shift of its delivery batch."""
    return quality.batch_corrected_expression(_cohort(spark, data_dir))


def stage_immune_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well stage and immune scores order patients by survival."""
    return outcomes.stage_immune_concordance(_cohort(spark, data_dir))


def tumour_patient_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tumour sample per person with tidy clinical data and the latest outcome."""
    return people.tumour_patient_cohort(_cohort(spark, data_dir))


def gene_stage_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean expression of every symbol per simplified stage."""
    return genome.gene_stage_means(_cohort(spark, data_dir))


def gene_coexpression_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genes whose expression follows each gene most closely."""
    return genome.gene_coexpression_partners(_cohort(spark, data_dir))


def gene_survival_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expression level of every gene that best separates long from short survival."""
    return genome.gene_survival_cutpoints(_cohort(spark, data_dir))


def immune_set_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each immune gene set ranks above a sample's other genes."""
    return genome.immune_set_enrichment(_cohort(spark, data_dir))


def expression_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten main components of the expression matrix per sample."""
    return genome.expression_components(_cohort(spark, data_dir))


def panel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of the twelve signature genes."""
    return genome.panel_correlation(_cohort(spark, data_dir))


def sample_gene_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole gene profile per sample as a map."""
    return genome.sample_gene_vectors(_cohort(spark, data_dir))


def approx_median_survival_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median survival per simplified stage."""
    return approx.approx_median_survival_by_stage(_cohort(spark, data_dir))


def approx_marker_tertile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tertile cuts of each checkpoint marker."""
    return approx.approx_marker_tertile_cuts(_cohort(spark, data_dir))


def approx_people_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people per simplified stage."""
    return approx.approx_people_per_stage(_cohort(spark, data_dir))


def approx_gene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every gene symbol."""
    return approx.approx_gene_quantiles(_cohort(spark, data_dir))


def approx_samples_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct samples per gene symbol."""
    return approx.approx_samples_per_gene(_cohort(spark, data_dir))


def marker_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide per-sample matrix of the twelve signature genes."""
    return matrix.marker_matrix(_cohort(spark, data_dir), schemas.SIGNATURE_GENES)


def signature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample mean of each signature gene set, with the mapped row count."""
    return matrix.signature_matrix(_cohort(spark, data_dir))


def cohort_marker_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample sd of each checkpoint marker over the samples that have it."""
    return A.cohort_marker_moments(_cohort(spark, data_dir))


def complete_case_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample sd of each checkpoint marker over complete samples."""
    return A.complete_case_moments(_cohort(spark, data_dir))


def standardized_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample z-scores of the five checkpoint markers."""
    return A.standardized_markers(_cohort(spark, data_dir))


def marker_tertiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-wide ascending tertile of each checkpoint marker."""
    return A.marker_tertiles(_cohort(spark, data_dir))


def survival_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending survival-time quartile per distinct survival record."""
    return A.survival_quartiles(_cohort(spark, data_dir))


def kaplan_meier_by_immune_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve per immune balance state."""
    return outcomes.kaplan_meier_by_immune_state(_cohort(spark, data_dir))


def km_median_survival_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier median survival per immune balance state."""
    return outcomes.km_median_survival_by_state(_cohort(spark, data_dir))


def logrank_immune_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test across immune balance states."""
    return outcomes.logrank_immune_states(_cohort(spark, data_dir))


def kaplan_meier_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve per simplified stage."""
    return outcomes.kaplan_meier_by_stage(_cohort(spark, data_dir))


def km_median_survival_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier median survival per simplified stage."""
    return outcomes.km_median_survival_by_stage(_cohort(spark, data_dir))


def logrank_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test across simplified stages."""
    return outcomes.logrank_stages(_cohort(spark, data_dir))


def kaplan_meier_by_ici_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve per score-based response group."""
    return outcomes.kaplan_meier_by_ici_group(_cohort(spark, data_dir))


def logrank_ici_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test across score-based response groups."""
    return outcomes.logrank_ici_groups(_cohort(spark, data_dir))


def kaplan_meier_by_marker_tertiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve per CD8A/IFNG tertile pair."""
    return outcomes.kaplan_meier_by_marker_tertiles(_cohort(spark, data_dir))


def logrank_marker_tertiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test across CD8A/IFNG tertile pairs."""
    return outcomes.logrank_marker_tertiles(_cohort(spark, data_dir))


def kaplan_meier_by_rule_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve per rule-based response stratum."""
    return outcomes.kaplan_meier_by_rule_group(_cohort(spark, data_dir))


def logrank_rule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test across rule-based response strata."""
    return outcomes.logrank_rule_groups(_cohort(spark, data_dir))


def cox_signature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox model of survival on the signature means."""
    return outcomes.cox_signature_model(_cohort(spark, data_dir))


def cox_stage_adjusted_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox model of survival on the signature means, adjusted for age and stage."""
    return outcomes.cox_stage_adjusted_signatures(_cohort(spark, data_dir))


def cox_immune_state_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox hazard ratios of immune balance states against the balanced state."""
    return outcomes.cox_immune_state_hazards(_cohort(spark, data_dir))


def mortality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of death on the signature means."""
    return outcomes.mortality_classifier(_cohort(spark, data_dir))


def kmeans_signature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of the signature means."""
    return outcomes.kmeans_signature_clusters(_cohort(spark, data_dir))


def survival_from_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up time and outcome from the contact log, checked against the survival table."""
    return treatment.survival_from_contacts(read_table(spark, data_dir, "contacts"), read_table(spark, data_dir, "survival"))


def ici_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted response groups against the responses under checkpoint inhibitors."""
    return treatment.ici_response_validation(_cohort(spark, data_dir), read_table(spark, data_dir, "treatments"))


def ici_survival_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rates before and after the start of checkpoint inhibitors per response group."""
    tables = [read_table(spark, data_dir, name) for name in ("treatments", "contacts")]
    return treatment.ici_survival_benefit(_cohort(spark, data_dir), *tables)


def ici_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response to checkpoint inhibitors predicted from the whole gene profile."""
    return prediction.ici_response_model(_cohort(spark, data_dir), read_table(spark, data_dir, "treatments"))


# ---------------------------------------------------------------------------
# Loading, storing and merging.  These write under the session's output root.
# ---------------------------------------------------------------------------


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    source = os.path.join(data_dir, f"{table}.parquet")
    return files.load_table(spark, source, table, f"{output_root(spark)}/{table}", fmt="parquet")


def load_gene_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expression delivery into a typed table in table column order."""
    return _load(spark, data_dir, "gene_expression")


def load_phenotype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clinical attributes with age as an exact decimal."""
    return _load(spark, data_dir, "phenotype")


def load_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-sample survival table."""
    return _load(spark, data_dir, "survival")


def load_gene_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gene id to symbol lookup."""
    return _load(spark, data_dir, "gene_map")


def store_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four cohort tables in a fresh store and report their row counts."""
    _, counts = files.store_cohort(_cohort(spark, data_dir), output_root(spark), mode="append")
    return counts


def validate_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity counts per table and rule; unusable measurements are quarantined."""
    return quality.validate_cohort(_cohort(spark, data_dir), output_root(spark))


def survival_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival with follow-up revisions merged in, written as a table."""
    c = _cohort(spark, data_dir)
    path = f"{output_root(spark)}/survival_merged"
    merge.survival_upsert(c.survival, c.survival_updates).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def immune_state_outcomes_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immune balance state outcomes on survival after merging follow-up revisions."""
    c = _cohort(spark, data_dir)
    return A.immune_state_outcomes(c.with_survival(merge.survival_upsert(c.survival, c.survival_updates)))


def immune_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immune balance state outcomes as known at each month's end."""
    return A.immune_outcomes_by_month(_cohort(spark, data_dir))


def batch_append_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append expression batches to a store so that each batch is stored exactly once."""
    source = files.read_delivery(spark, os.path.join(data_dir, "gene_expression.parquet"), "gene_expression",
                                 fmt="parquet")
    return merge.batch_append(source, f"{output_root(spark)}/gene_expression_batches")


def repair_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and contacts written with repaired sample ids, and a report of each repair."""
    return sample_ids.repair_sample_ids(_cohort(spark, data_dir), read_table(spark, data_dir, "contacts"), output_root(spark))


def batch_range_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene summaries per quarter, answered from stored summaries per batch."""
    path = f"{output_root(spark)}/batch_summaries"
    batch_ranges.store_batch_summaries(*[read_table(spark, data_dir, name) for name in ("gene_expression", "gene_map")], path)
    return batch_ranges.quarter_summaries(spark, path)


def export_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint phenotypes written as a header CSV folder and read back."""
    result = A.checkpoint_phenotypes(_cohort(spark, data_dir))
    return files.result_csv(result, f"{output_root(spark)}/checkpoint_phenotypes_csv")


def run_cohort_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every standard analysis as its own table and report row counts."""
    return runs.run_cohort_analyses(_cohort(spark, data_dir), output_root(spark))
