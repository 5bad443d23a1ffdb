"""Approximate summaries for very large cohorts.

Exact medians and distinct counts keep per-group state that grows with the
data; these variants use mergeable sketches instead: Greenwald-Khanna
quantile summaries (``percentile_approx``) and HyperLogLog++
(``approx_count_distinct``).  Their state per group is bounded by the chosen
accuracy, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import labels as L
from cohortlens.functions import scores as S
from cohortlens.operators.joins import annotate_genes, clinical_outcomes
from cohortlens.operators.matrix import expression_name, marker_outcomes
from cohortlens.sources.cohort import Cohort

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.  1000 keeps
# the error within one rank up to n = 1000 and within 0.1% of n beyond.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _valid(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def approx_median_survival_by_stage(c: Cohort) -> DataFrame:
    """Exact joined-row count and an approximate median survival per simplified stage."""
    return (
        clinical_outcomes(c).where(L.known_stage())
        .groupBy(L.simplify_stage().alias("simplified_stage"))
        .agg(
            F.count(F.lit(1)).alias("patient_count"),
            F.percentile_approx(_valid("survival_time"), 0.5, QUANTILE_ACCURACY).alias("approx_median_days"),
        )
    )


def approx_marker_tertile_cuts(c: Cohort) -> DataFrame:
    """Approximate tertile cut values of each checkpoint marker across outcome rows."""
    m = marker_outcomes(c, schemas.CHECKPOINT_PANEL)
    genes = ["CD8A", "IFNG", "PDCD1", "CD274", "LAG3"]
    aggs = []
    for g in genes:
        col = expression_name(g)
        aggs += [
            F.count(col).alias(f"n_{g}"),
            F.percentile_approx(_valid(col), [1 / 3, 2 / 3], QUANTILE_ACCURACY).alias(f"q_{g}"),
        ]
    wide = m.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(g).alias("marker"),
                F.col(f"n_{g}").cast("long").alias("value_count"),
                F.col(f"q_{g}")[0].alias("cut_1"),
                F.col(f"q_{g}")[1].alias("cut_2"),
            )
            for g in genes
        ]
    )
    return wide.select(F.inline(rows))


def approx_people_per_stage(c: Cohort) -> DataFrame:
    """Approximate distinct people per simplified stage (HyperLogLog++)."""
    return (
        c.phenotype.where(F.col("patient_id").isNotNull() & L.known_stage())
        .groupBy(L.simplify_stage().alias("simplified_stage"))
        .agg(F.approx_count_distinct(S.person_id(), DISTINCT_RSD).alias("approx_people"))
    )


def approx_gene_quantiles(c: Cohort) -> DataFrame:
    """Exact valid-value count and approximate quartiles of every gene symbol."""
    v = _valid("expression")
    return (
        annotate_genes(c.gene_expression, c.gene_map, None)
        .where(F.col("gene_name").isNotNull())
        .groupBy("gene_name")
        .agg(
            F.count(v).alias("value_count"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
        )
        .select("gene_name", "value_count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                F.col("q")[2].alias("q75"))
    )


def approx_samples_per_gene(c: Cohort) -> DataFrame:
    """Exact row count and approximate distinct samples of every gene symbol."""
    return (
        annotate_genes(c.gene_expression, c.gene_map, None)
        .where(F.col("gene_name").isNotNull() & F.col("patient_id").isNotNull())
        .groupBy("gene_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("patient_id", DISTINCT_RSD).alias("approx_samples"),
        )
    )
