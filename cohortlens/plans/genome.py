"""Genome-wide analyses: every gene symbol, not only the immune panel.

These read the whole fact table joined to the whole lookup.  The lookup is
broadcast only after a size check.  Work is folded to the (gene, sample) grain
with partial aggregation before any shuffle, so repeated measurements and hot
samples collapse early.
"""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.functions import labels as L
from cohortlens.operators import profiles, survival
from cohortlens.operators.coexpression import closest_partners
from cohortlens.operators.cutpoints import best_cutpoints
from cohortlens.operators.joins import annotate_genes, distinct_outcomes
from cohortlens.operators.matrix import expression_name, marker_matrix
from cohortlens.operators.ranking import materialize, ntile, numbered_rows
from cohortlens.sources.cohort import Cohort


def _valid(col: str = "expression") -> Column:
    """The value when neither NULL nor NaN, else NULL."""
    return F.when(~F.isnan(F.col(col)), F.col(col))


def annotated(c: Cohort) -> DataFrame:
    """Every measurement with its symbol(s); NULL symbols dropped."""
    return annotate_genes(c.gene_expression, c.gene_map, None).where(F.col("gene_name").isNotNull())


def gene_summary_stats(c: Cohort) -> DataFrame:
    """Per symbol: rows, samples, NULL and NaN counts, and moments of the valid values."""
    v = _valid()
    return (
        annotated(c)
        .groupBy("gene_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("patient_id").alias("sample_count"),
            F.count_if(F.col("expression").isNull()).alias("null_count"),
            F.count_if(F.isnan("expression")).alias("nan_count"),
            F.avg(v).alias("mean_expression"),
            F.stddev_samp(v).alias("sd_expression"),
            F.min(v).alias("min_expression"),
            F.max(v).alias("max_expression"),
        )
    )


def gene_sample_values(c: Cohort) -> DataFrame:
    """Largest valid value per (gene_name, patient_id)."""
    return (
        annotated(c)
        .where(F.col("patient_id").isNotNull() & F.col("expression").isNotNull() & ~F.isnan("expression"))
        .groupBy("gene_name", "patient_id")
        .agg(F.max("expression").alias("expression"))
    )


def all_gene_tertiles(c: Cohort) -> DataFrame:
    """Per (gene_name, sample): the sample's tertile of that gene across the cohort.

    The tiles are computed per gene by the distributed NTILE, so no gene's
    samples need to fit in one task.
    """
    values = gene_sample_values(c)
    return ntile(
        values,
        3,
        [F.col("expression").asc(), F.col("patient_id").asc()],
        "tertile",
        partition_by=["gene_name"],
    ).select("gene_name", "patient_id", "expression", "tertile")


def gene_survival_scan(c: Cohort) -> DataFrame:
    """Per gene: mortality in its bottom versus top expression tertile.

    Survival is folded to per-sample row and death counts before the join, so
    repeated survival rows multiply the counts exactly as an inner join would,
    without multiplying the (gene x sample) rows.
    """
    outcomes = (
        c.survival.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("survival_status") == 1).alias("deaths"))
    )
    joined = all_gene_tertiles(c).join(outcomes, "patient_id")
    t = F.col("tertile")
    low_n = F.sum(F.when(t == 1, F.col("rows")).otherwise(0))
    high_n = F.sum(F.when(t == 3, F.col("rows")).otherwise(0))
    low_d = F.sum(F.when(t == 1, F.col("deaths")).otherwise(0))
    high_d = F.sum(F.when(t == 3, F.col("deaths")).otherwise(0))
    out = joined.groupBy("gene_name").agg(
        low_n.cast("long").alias("low_n"),
        high_n.cast("long").alias("high_n"),
        F.try_divide(low_d.cast("double"), F.when(low_n > 0, low_n).cast("double")).alias("low_mortality"),
        F.try_divide(high_d.cast("double"), F.when(high_n > 0, high_n).cast("double")).alias("high_mortality"),
    )
    return out.withColumn("mortality_difference", F.col("high_mortality") - F.col("low_mortality"))


def gene_stage_means(c: Cohort) -> DataFrame:
    """Mean expression of every symbol per simplified stage.

    Measurements are folded to (gene, sample) sums and counts, and phenotype to
    (sample, stage) row counts; the join of the two then weights each sample by
    its phenotype rows, which equals averaging the fully joined rows.
    """
    v = _valid()
    per_sample = (
        annotated(c).where(F.col("patient_id").isNotNull())
        .groupBy("gene_name", "patient_id")
        .agg(F.sum(v).alias("s"), F.count(v).alias("n"))
    )
    stages = (
        c.phenotype.where(F.col("patient_id").isNotNull() & L.known_stage())
        .groupBy("patient_id", L.simplify_stage().alias("simplified_stage"))
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return (
        per_sample.join(stages, "patient_id")
        .groupBy("gene_name", "simplified_stage")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.try_divide(F.sum(F.col("s") * F.col("k")), F.sum(F.col("n") * F.col("k")).cast("double")).alias(
                "mean_expression"
            ),
        )
    )


def panel_correlation(c: Cohort, genes=schemas.SIGNATURE_GENES) -> DataFrame:
    """Pearson correlation across samples for every pair of signature genes.

    Each sample row of the marker matrix is unfolded into one (pair, x, y) row
    per gene pair, then a single grouped aggregation computes all pairs; each
    pair uses only samples where both values are present and not NaN.  The
    aggregation is partial per task, so only one small state per pair crosses
    the shuffle.
    """
    m = marker_matrix(c, genes)
    pairs = sorted(tuple(sorted(p)) for p in itertools.combinations(genes, 2))
    unfolded = m.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("gene_a"),
                        F.lit(b).alias("gene_b"),
                        F.col(expression_name(a)).alias("x"),
                        F.col(expression_name(b)).alias("y"),
                    )
                    for a, b in pairs
                ]
            )
        )
    )
    x, y = F.col("x"), F.col("y")
    both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    xs, ys = F.when(both, x), F.when(both, y)
    stats = unfolded.groupBy("gene_a", "gene_b").agg(
        F.count_if(both).alias("pair_count"),
        F.covar_samp(xs, ys).alias("cov"),
        F.stddev_samp(xs).alias("sx"),
        F.stddev_samp(ys).alias("sy"),
    )
    corr = F.when(
        (F.col("pair_count") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.col("cov") / (F.col("sx") * F.col("sy")),
    )
    return stats.select("gene_a", "gene_b", F.col("pair_count").cast("long"), corr.alias("correlation"))


def sample_gene_vectors(c: Cohort) -> DataFrame:
    """One row per sample with a map from each of its symbols to the largest value.

    A profile holds at most one entry per symbol of the lookup, so its size is
    bounded by the gene set, not by the number of measurements.
    """
    per_gene = (
        annotated(c).where(F.col("patient_id").isNotNull() & F.col("expression").isNotNull())
        .groupBy("patient_id", "gene_name")
        .agg(F.max("expression").alias("v"))
    )
    return (
        per_gene.groupBy("patient_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("gene_name", "v"))).alias("profile"))
        .select("patient_id", F.size("profile").cast(T.IntegerType()).alias("gene_count"), "profile")
    )


def gene_logrank_scan(c: Cohort) -> DataFrame:
    """Per gene: log-rank test of survival in its bottom versus top expression tertile.

    The censoring-aware form of :func:`gene_survival_scan`.  Tertiles come
    from :func:`all_gene_tertiles`; each (gene, sample) row is joined to the
    sample's distinct usable survival records, and all genes are tested in
    one grouped pass (see :func:`cohortlens.operators.survival.logrank_two_groups`).
    """
    tiles = all_gene_tertiles(c).where(F.col("tertile").isin(1, 3)).select(
        "gene_name", "patient_id", F.when(F.col("tertile") == 1, "low").otherwise("high").alias("tertile_group")
    )
    outcomes = survival.usable(distinct_outcomes(c.survival))
    rows = tiles.join(outcomes, "patient_id")
    return survival.logrank_two_groups(rows, ["gene_name"], "tertile_group", "low", "high")


def finite_values(c: Cohort) -> DataFrame:
    """Largest finite value per (gene_name, patient_id)."""
    return gene_sample_values(replace(c, gene_expression=c.gene_expression.where(F.abs("expression") < float("inf"))))


def followed_up_values(c: Cohort) -> tuple[DataFrame, DataFrame]:
    """The largest finite value per gene and sample, and the distinct outcomes with a finite time and a known status."""
    return finite_values(c), survival.usable(distinct_outcomes(c.survival)).where(F.col("survival_time") < float("inf"))


def gene_cox_scan(c: Cohort) -> DataFrame:
    """Per gene: Cox model of survival on the sample's largest finite expression of it."""
    values, outcomes = followed_up_values(c)
    return survival.cox_by_group(values.join(outcomes, "patient_id"), "gene_name", "expression")


def gene_survival_cutpoints(c: Cohort) -> DataFrame:
    """Per gene: the expression level that best separates long from short survival, instead of fixed tertiles."""
    values, outcomes = followed_up_values(c)
    return best_cutpoints(values.join(outcomes, "patient_id"), "gene_name", "expression")


def tumour_normal_gene_scan(c: Cohort) -> DataFrame:
    """Per gene: rank-sum test of tumour against normal samples, with p-values adjusted over all genes.

    ``tumour_higher`` is the share of tumour-normal pairs in which the tumour value is larger, ties
    counting half.  Samples are ranked within each gene by a distributed numbering of all values, gene after gene, and
    equal values share their mean rank.  Only the adjustment over genes runs in one task; it sees one row per gene.
    """
    suffix = F.when(F.length("patient_id") == schemas.SAMPLE_ID_LENGTH, F.right("patient_id", F.lit(4)))
    values = finite_values(c).withColumn(
        "tumour", F.when(suffix.isin(schemas.TUMOUR_SUFFIXES), 1).when(suffix == schemas.NORMAL_SUFFIX, 0)
    ).where(F.col("tumour").isNotNull())
    # Samples with equal values share a rank, so neither the order nor the rows need their ids.
    ties = numbered_rows(
        values.select("gene_name", "expression", "tumour"), [F.col("gene_name"), F.col("expression")], rank="first", keep=["gene_name"],
        equal=[F.count(F.lit(1)).cast("double").alias("k"), F.sum("tumour").alias("tumours")],
    ).withColumn("place", F.col("first") + (F.col("k") - 1) / 2)
    genes = ties.groupBy("gene_name").agg(
        F.sum("tumours").alias("tumour_samples"), (F.sum("k") - F.sum("tumours")).cast("long").alias("normal_samples"),
        (F.sum(F.col("place") * F.col("tumours")) - (F.min("first") - 1) * F.sum("tumours")).alias("rank_sum"),
        F.sum(F.pow("k", F.lit(3)) - F.col("k")).alias("tied"),
    )
    n, m = F.col("tumour_samples").cast("double"), F.col("normal_samples").cast("double")
    variance = n * m / 12 * (n + m + 1 - F.try_divide(F.col("tied"), (n + m) * (n + m - 1)))
    higher = F.try_divide(F.col("rank_sum") - n * (n + 1) / 2, n * m)
    tests = genes.withColumn("tumour_higher", higher).withColumn(
        "z_score", F.when(variance > 1e-9, (F.col("tumour_higher") - 0.5) * n * m / F.sqrt(variance))
    ).withColumn("p_value", F.when(F.col("z_score").isNotNull(), survival.normal_two_sided_p(F.col("z_score"))))
    tested = Window.partitionBy(F.col("p_value").isNull())
    scaled = F.col("p_value") * F.count("p_value").over(tested) / F.count("p_value").over(tested.orderBy("p_value"))
    adjusted = F.least(F.min("scaled").over(tested.orderBy(F.desc("p_value"))), F.lit(1.0))
    return tests.withColumn("scaled", scaled).select(
        "gene_name", "tumour_samples", "normal_samples", "tumour_higher", "z_score", "p_value",
        F.when(F.col("p_value").isNotNull(), adjusted).alias("q_value"),
    )


def gene_coexpression_partners(c: Cohort) -> DataFrame:
    """Each gene's ten closest partners by co-expression, over all pairs of symbols that are measured by different ids."""
    ids = c.gene_map.where(F.col("gene_id").isNotNull() & F.col("gene_name").isNotNull()).distinct()
    shared = ids.join(ids.select("gene_id", F.col("gene_name").alias("other")), "gene_id").where(F.col("gene_name") < F.col("other"))
    return closest_partners(finite_values(c), shared, measured=annotated(c).select("gene_name"))


def immune_set_enrichment(c: Cohort) -> DataFrame:
    """How far each immune gene set ranks above the other genes of a sample.

    A running sum over the sample's genes, from the highest value down, rises with the set's genes (by the fourth root of their
    rank) and falls with all others; ``enrichment`` is its mean.  Each gene adds its step times the number of genes at or below it, so one
    pass in the order of values is enough.  It is NULL if the sample has no gene of the set or no other gene.
    """
    rising = Window.partitionBy("patient_id").orderBy("expression")
    ranked = finite_values(c).select("patient_id", "gene_name", F.rank().over(rising).alias("first"), F.count(F.lit(1)).over(rising).alias("last"))
    weight = F.pow((F.col("first") + F.col("last")) / 2, F.lit(0.25))
    sets = {"activation": schemas.ACTIVATION_SET, "suppression": schemas.SUPPRESSION_SET, "exhaustion": schemas.EXHAUSTION_SET}

    def within(genes: list[str], value: Column) -> Column:
        return F.sum(F.when(F.col("gene_name").isin(genes), value).otherwise(0))

    sums = [
        F.struct(F.lit(name).alias("gene_set"), within(genes, F.lit(1)).alias("n"), within(genes, weight).alias("weight"),
                 within(genes, weight * F.col("last")).alias("up"), within(genes, F.col("last")).alias("last")).alias(name)
        for name, genes in sets.items()
    ]
    samples = ranked.groupBy("patient_id").agg(F.count(F.lit(1)).alias("genes"), F.sum("last").alias("every"), *sums)
    unfolded = samples.select("patient_id", "genes", "every", F.inline(F.array(*sets)))
    hit, miss = F.try_divide("up", "weight"), F.try_divide(F.col("every") - F.col("last"), (F.col("genes") - F.col("n")).cast("double"))
    return unfolded.select("patient_id", "gene_set", F.col("n").alias("gene_count"), ((hit - miss) / F.col("genes")).alias("enrichment"))


def expression_components(c: Cohort, count: int = 10) -> DataFrame:
    """The main components of the expression matrix: each sample's score, and the share of all variation that a component explains.

    Values are taken from the gene's mean, and missing ones count as average.  The reference sample is left out.  A component's
    largest score is positive.
    """
    values = finite_values(c).where(F.col("patient_id") != schemas.REFERENCE_SAMPLE)
    rows, names = profiles.gene_profiles(values, "patient_id")
    rows = materialize(rows)
    means = profiles.gene_means(rows, len(names))
    weights, squares = profiles.main_components(rows, means, count)
    total = profiles.summed(rows, lambda batch: profiles.Entries.of(batch).squares(means))
    scores = profiles.profile_scores(rows, weights, means).select("patient_id", F.posexplode("scores").alias("place", "score"))
    signs = dict(map(tuple, scores.groupBy("place").agg(F.max_by(F.signum("score"), F.abs("score"))).collect()))
    facts = [(i, i + 1, signs[i], float(square / total[0])) for i, square in enumerate(squares)]
    components = c.spark.createDataFrame(facts, "place int, component int, sign double, explained_share double")
    return scores.join(components, "place").select("patient_id", "component", (F.col("score") * F.col("sign")).alias("score"), "explained_share")
