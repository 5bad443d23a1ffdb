"""Joins of the fact table with the lookup and the clinical tables.

No join carries a hint.  Spark broadcasts a side only when its size in bytes, from
file statistics or measured at run time, is below
``spark.sql.autoBroadcastJoinThreshold``; the gene lookup usually is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.sources.cohort import Cohort


def panel_lookup(gene_map: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """``gene_id, gene_name`` rows of the lookup, restricted to ``symbols`` if given.

    Repeated lookup rows are kept: an id listed twice annotates each of its
    measurements twice, exactly as an inner join does.
    """
    lookup = gene_map.select("gene_id", "gene_name").where(F.col("gene_id").isNotNull())
    if symbols is not None:
        lookup = lookup.where(F.col("gene_name").isin(list(symbols)))
    return lookup


def annotate_genes(
    expression: DataFrame,
    gene_map: DataFrame,
    symbols: Sequence[str] | None = None,
    columns: Sequence[str] = ("patient_id", "expression"),
) -> DataFrame:
    """Attach ``gene_name`` to each measurement (inner join on gene = gene_id).

    With a panel of ``symbols`` the lookup is first cut to the panel.  When the
    panel resolves to few ids, they also become an ``IN`` filter on the fact
    scan, which Parquet row-group statistics and dictionaries can use to skip
    data; the join then only sees panel rows.
    """
    lookup = panel_lookup(gene_map, symbols)
    fact = expression.select("gene", *columns).where(F.col("gene").isNotNull())
    if symbols is not None:
        ids = [r[0] for r in lookup.select("gene_id").distinct().limit(schemas.MAX_PUSHDOWN_IDS + 1).collect()]
        if len(ids) <= schemas.MAX_PUSHDOWN_IDS:
            fact = fact.where(F.col("gene").isin(ids))
    return fact.join(lookup, fact["gene"] == lookup["gene_id"], "inner").drop("gene_id")


def distinct_outcomes(survival: DataFrame) -> DataFrame:
    """Distinct ``patient_id, survival_time, survival_status`` rows with a non-NULL id."""
    return survival.select(*schemas.OUTCOME).where(F.col("patient_id").isNotNull()).distinct()


def attach_outcomes(per_sample: DataFrame, survival: DataFrame) -> DataFrame:
    """Join per-sample aggregates to each distinct outcome row of that sample.

    Aggregating the fact table by sample *before* this join is exact for
    maxima and means: an inner join with k copies of a survival row repeats all
    of the sample's measurements k times, which changes neither.  The join then
    runs between two sample-level tables instead of fact x survival.
    """
    out = distinct_outcomes(survival).join(per_sample, "patient_id", "inner")
    rest = [c for c in per_sample.columns if c != "patient_id"]
    return out.select(*schemas.OUTCOME, *rest)


def clinical_outcomes(c: Cohort) -> DataFrame:
    """Phenotype inner-joined to survival on the sample id; repeated rows multiply."""
    ph = c.phenotype.where(F.col("patient_id").isNotNull())
    sv = c.survival.where(F.col("patient_id").isNotNull())
    return ph.join(sv, "patient_id", "inner")
