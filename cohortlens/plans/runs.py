"""Runs that read the cohort once and write many results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.operators.ranking import materialize
from cohortlens.plans import analyses as A
from cohortlens.sources.cohort import Cohort

ANALYSIS_NAMES = [
    "age_distribution", "survival_band_by_stage", "median_survival_by_stage", "mean_survival_by_stage",
    "marker_by_stage", "survival_band_by_marker", "immune_presence_by_stage", "marker_tertile_survival",
    "checkpoint_phenotypes", "immune_quadrants", "ici_score_groups", "ici_rule_groups",
    "immune_balance_profile", "immune_state_outcomes", "median_survival_by_phenotype", "mortality_by_phenotype",
]


def read_once(c: Cohort) -> Cohort:
    """The cohort with every table read once, and only the measurements that the standard analyses use.

    Measurements of signature genes are kept as they are, repeats included.  Of all other mapped
    genes a sample keeps one row without a value, which tells that it was measured.
    """
    signature = F.coalesce(F.bool_or(F.col("gene_name").isin(schemas.SIGNATURE_GENES)), F.lit(False))
    gene_map = materialize(c.gene_map)
    ids = gene_map.where(F.col("gene_id").isNotNull()).groupBy("gene_id").agg(signature.alias("signature"))
    wanted = F.col("signature")
    folded = (
        c.gene_expression.join(ids, F.col("gene") == F.col("gene_id"))
        .groupBy("patient_id", F.when(wanted, F.col("gene")).alias("of"), F.when(wanted, F.col("expression")).alias("expression"))
        .agg(F.min("gene").alias("gene"), F.count(F.lit(1)).alias("n"))
    )
    copies = F.when(F.col("of").isNull(), 1).otherwise(F.col("n")).cast("int")
    rows = materialize(folded.select("patient_id", "gene", "expression", copies.alias("copies")))
    return replace(
        c,
        gene_expression=rows.select("patient_id", "gene", "expression", F.explode(F.sequence(F.lit(1), "copies"))).drop("col"),
        phenotype=materialize(c.phenotype),
        survival=materialize(c.survival),
        gene_map=gene_map,
    )


def standard_analyses(c: Cohort) -> dict[str, Callable[[], DataFrame]]:
    """The standard analyses of ``c``, sharing their expensive steps.

    The five-marker matrix and the checkpoint tertiles are each materialised
    once, on first use, and feed every analysis built on them.
    """
    shared: dict[str, DataFrame] = {}

    def matrix() -> DataFrame:
        if "matrix" not in shared:
            shared["matrix"] = A.checkpoint_matrix(c)
        return shared["matrix"]

    def tiles() -> DataFrame:
        if "tiles" not in shared:
            shared["tiles"] = materialize(A.checkpoint_tiles(c))
        return shared["tiles"]

    return {
        "age_distribution": lambda: A.age_distribution(c),
        "survival_band_by_stage": lambda: A.survival_band_by_stage(c),
        "median_survival_by_stage": lambda: A.median_survival_by_stage(c),
        "mean_survival_by_stage": lambda: A.mean_survival_by_stage(c),
        "marker_by_stage": lambda: A.marker_by_stage(c),
        "survival_band_by_marker": lambda: A.survival_band_by_marker(c),
        "immune_presence_by_stage": lambda: A.immune_presence_by_stage(c),
        "marker_tertile_survival": lambda: A.marker_tertile_survival(c),
        "checkpoint_phenotypes": lambda: A.checkpoint_phenotypes(c, tiles=tiles()),
        "immune_quadrants": lambda: A.immune_quadrants(c, matrix=matrix()),
        "ici_score_groups": lambda: A.ici_score_groups(c, matrix=matrix()),
        "ici_rule_groups": lambda: A.ici_rule_groups(c, tiles=tiles()),
        "immune_balance_profile": lambda: A.immune_balance_profile(c),
        "immune_state_outcomes": lambda: A.immune_state_outcomes(c),
        "median_survival_by_phenotype": lambda: A.median_survival_by_phenotype(A.phenotype_rows(c, tiles=tiles())),
        "mortality_by_phenotype": lambda: A.mortality_by_phenotype(A.phenotype_rows(c, tiles=tiles())),
    }


def run_cohort_analyses(c: Cohort, output_dir: str) -> DataFrame:
    """Write every standard analysis of ``c`` to ``<output_dir>/<name>`` and count its rows.

    Each table is read once, so all analyses see the same rows.  Results are overwritten on a rerun, never appended; an
    analysis that fails fails the run.  Returns ``analysis, row_count`` read
    from the written tables.
    """
    spark = c.spark
    counts = []
    for name, analysis in standard_analyses(read_once(c)).items():
        path = f"{output_dir}/{name}"
        analysis().write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    schema = T.StructType([T.StructField("analysis", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema).select("analysis", F.col("row_count"))
