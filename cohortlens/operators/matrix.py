"""Per-sample matrices built from the long expression table.

Both matrices are conditional aggregates over the annotated fact rows grouped
by sample.  Spark computes them with a partial aggregate before the shuffle, so
a sample holding a large share of all rows (a reference sample re-run in every
batch, say) is folded down on the map side and never lands in one task whole.
Conditional aggregation plans one shuffle; ``pivot`` would plan two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators.joins import annotate_genes, attach_outcomes
from cohortlens.sources.cohort import Cohort


def expression_name(gene: str) -> str:
    return f"{gene.lower()}_expression"


def marker_columns(genes: Sequence[str]) -> list[Column]:
    """Largest value of each gene per group (NULLs ignored, NaN largest, NULL if absent)."""
    return [
        F.max(F.when(F.col("gene_name") == F.lit(g), F.col("expression"))).alias(expression_name(g))
        for g in genes
    ]


def signature_columns(gene_sets: Mapping[str, Sequence[str]]) -> list[Column]:
    """Mean expression per gene set over rows (repeats count each time)."""
    return [
        F.avg(F.when(F.col("gene_name").isin(list(genes)), F.col("expression"))).alias(name)
        for name, genes in gene_sets.items()
    ]


def marker_matrix(c: Cohort, genes: Sequence[str] = schemas.SIGNATURE_GENES) -> DataFrame:
    """One row per sample with any mapped row of ``genes``; one column per gene."""
    annotated = annotate_genes(c.gene_expression, c.gene_map, genes)
    return (
        annotated.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*marker_columns(genes))
    )


def marker_outcomes(c: Cohort, genes: Sequence[str]) -> DataFrame:
    """Marker matrix at the outcome grain: one row per distinct survival row of a sample.

    Only samples with at least one mapped row of ``genes`` and a survival row
    appear.
    """
    return attach_outcomes(marker_matrix(c, genes), c.survival)


def signature_matrix(c: Cohort, gene_sets: Mapping[str, Sequence[str]] = schemas.SIGNATURE_SETS,
                     with_row_count: bool = True) -> DataFrame:
    """Per-sample mean expression of each gene set, for every mapped sample.

    The join with the lookup is not cut to the panel: a sample whose mapped
    rows are all outside the sets still appears, with NULL means.
    """
    annotated = annotate_genes(c.gene_expression, c.gene_map, None)
    aggs = signature_columns(gene_sets)
    if with_row_count:
        aggs.append(F.count(F.lit(1)).alias("measured_rows"))
    return annotated.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(*aggs)


def signature_outcomes(c: Cohort, gene_sets: Mapping[str, Sequence[str]] = schemas.SIGNATURE_SETS) -> DataFrame:
    """Signature means at the outcome grain (one row per distinct survival row)."""
    return attach_outcomes(signature_matrix(c, gene_sets, with_row_count=False), c.survival)
