"""Data-quality checks of the cohort tables.

The tables carry no keys or NOT NULL constraints, so these jobs measure what
the analyses will meet: NULL and NaN values, repeated rows and keys,
measurements whose gene or sample does not join, and load batches that arrive
late.  Every check is one aggregation (or an anti join with the lookup) that
runs map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.functions import scores as S
from cohortlens.operators.joins import annotate_genes
from cohortlens.sources.cohort import Cohort


def _stack(df: DataFrame, table: str, rules: list[str]) -> DataFrame:
    """Turn one aggregate row with a column per rule into (table_name, rule, bad_rows) rows."""
    rows = F.array(
        *[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                     F.coalesce(F.col(r), F.lit(0)).cast("long").alias("bad_rows"))
            for r in rules
        ]
    )
    return df.select(F.inline(rows))


def _repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` occurs more than once (one-row aggregate)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated"))


def mapped_gene_ids(gene_map: DataFrame) -> DataFrame:
    """Distinct gene ids of the lookup."""
    return gene_map.select("gene_id").where(F.col("gene_id").isNotNull()).distinct()


def distinct_measurements(c: Cohort) -> DataFrame:
    """Each distinct measurement row once, with its number of copies ``n`` (NULL equals NULL)."""
    return c.gene_expression.groupBy(*c.gene_expression.columns).agg(F.count(F.lit(1)).alias("n"))


def validation_counts(c: Cohort) -> DataFrame:
    """Rows breaking each integrity rule, one row per (table_name, rule).

    The measurements are read once, folded to distinct rows with their copies.  Each
    table's checks are one-row aggregates; the rows are stacked and unioned.
    """
    expr = F.col("expression")
    ids = mapped_gene_ids(c.gene_map)
    ge_rules = {
        "null_patient_id": F.col("patient_id").isNull(),
        "null_gene": F.col("gene").isNull(),
        "null_expression": expr.isNull(),
        "nan_expression": F.isnan(expr),
        "unmapped_gene": F.col("gene").isNotNull() & F.col("gene_id").isNull(),
    }
    ge_counts = distinct_measurements(c).join(ids, F.col("gene") == F.col("gene_id"), "left").agg(
        *[F.sum(F.when(broken, F.col("n"))).alias(rule) for rule, broken in ge_rules.items()],
        F.sum(F.col("n") - 1).alias("repeated_row"),
    )
    parts = [_stack(ge_counts, "gene_expression", [*ge_rules, "repeated_row"])]

    ph = c.phenotype
    ph_counts = ph.agg(
        F.count_if(F.col("patient_id").isNull()).alias("null_patient_id"),
        F.count_if(F.col("cancer_stage").isNull() | (F.col("cancer_stage") == "")).alias("missing_stage"),
        F.count_if(F.col("age").isNull() | (F.col("age") <= 1)).alias("age_not_above_1"),
    )
    parts += [
        _stack(ph_counts, "phenotype", ["null_patient_id"]),
        _stack(_repeated_key_rows(ph, "patient_id").withColumnRenamed("repeated", "repeated_patient_id"),
               "phenotype", ["repeated_patient_id"]),
        _stack(ph_counts, "phenotype", ["missing_stage", "age_not_above_1"]),
    ]

    sv = c.survival
    sv_counts = sv.agg(
        F.count_if(F.col("patient_id").isNull()).alias("null_patient_id"),
        F.count_if(F.col("survival_time").isNull()).alias("null_time"),
        F.count_if(F.col("survival_status").isNull()).alias("null_status"),
    )
    parts += [
        _stack(sv_counts, "survival", ["null_patient_id"]),
        _stack(_repeated_key_rows(sv, "patient_id").withColumnRenamed("repeated", "repeated_patient_id"),
               "survival", ["repeated_patient_id"]),
        _stack(sv_counts, "survival", ["null_time", "null_status"]),
    ]

    gm = c.gene_map
    parts += [
        _stack(_repeated_key_rows(gm, "gene_id").withColumnRenamed("repeated", "repeated_gene_id"),
               "gene_map", ["repeated_gene_id"]),
        _stack(gm.agg(F.count_if(F.col("gene_name").isNull()).alias("null_gene_name")), "gene_map",
               ["null_gene_name"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_reason() -> F.Column:
    """Why a measurement cannot be analysed, or NULL; the first matching reason wins."""
    return (
        F.when(F.col("patient_id").isNull(), F.lit("null_patient_id"))
        .when(F.col("gene").isNull(), F.lit("null_gene"))
        .when(F.col("expression").isNull(), F.lit("null_expression"))
        .when(F.isnan("expression"), F.lit("nan_expression"))
    )


def validate_cohort(c: Cohort, output_dir: str | None = None) -> DataFrame:
    """Integrity counts per table and rule; unusable measurements set aside.

    With ``output_dir``, the measurements are written to two tables: rows with a NULL
    id, NULL gene, or NULL or NaN value, with a ``reason``, to
    ``<output_dir>/measurements/part=quarantine``, and the others, unchanged, to
    ``<output_dir>/measurements/part=clean``.
    """
    if output_dir is not None:
        checked = c.gene_expression.withColumn("reason", quarantine_reason())
        parts = {"clean": checked.where("reason IS NULL").drop("reason"), "quarantine": checked.where("reason IS NOT NULL")}
        for part, rows in parts.items():
            rows.write.mode("overwrite").parquet(f"{output_dir}/measurements/part={part}")
    return validation_counts(c)


def batch_load_summary(c: Cohort, late_after_days: int = 7) -> DataFrame:
    """Per delivery batch: volume, samples, load window, late rows and exact repeats.

    The table is folded once to distinct rows with their copies.  Both the totals per batch
    and the rows per load time come from that one shuffle, so late rows need no
    window over a whole batch.
    """
    rows = distinct_measurements(c)
    per_time = rows.groupBy("batch_id", "loaded_at").agg(F.sum("n").alias("rows_then"))
    per_batch = rows.groupBy("batch_id").agg(
        F.sum("n").alias("row_count"),
        F.count_distinct("patient_id").alias("sample_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
    )
    is_late = F.col("loaded_at") > F.col("first_loaded_at") + F.expr(f"INTERVAL {late_after_days} DAYS")
    late = (
        per_time.join(per_batch.select("batch_id", "first_loaded_at"), "batch_id")
        .groupBy("batch_id")
        .agg(F.sum(F.when(is_late, F.col("rows_then")).otherwise(0)).alias("late_rows"))
    )
    return (
        per_batch.join(late, "batch_id")
        .select("batch_id", "row_count", "sample_count", "first_loaded_at", "last_loaded_at", "late_rows", "repeated_rows")
        .orderBy("batch_id")
    )


def person_sample_counts(c: Cohort) -> DataFrame:
    """Distinct samples and measurement rows per person (12-character id prefix)."""
    return (
        c.gene_expression.where(F.col("patient_id").isNotNull())
        .groupBy(S.person_id().alias("person_id"))
        .agg(F.count_distinct("patient_id").alias("sample_count"), F.count(F.lit(1)).alias("measurement_rows"))
        .orderBy("person_id")
    )


def repeated_measurements(c: Cohort) -> DataFrame:
    """Sample and gene pairs measured more than once, with the spread of their values."""
    expr = F.col("expression")
    valid = F.when(~F.isnan(expr), expr)
    return (
        c.gene_expression.where(F.col("patient_id").isNotNull() & F.col("gene").isNotNull())
        .groupBy("patient_id", "gene")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(expr).alias("distinct_values"),
            F.min(valid).alias("min_expression"),
            F.max(valid).alias("max_expression"),
        )
        .where(F.col("row_count") > 1)
    )


def unmapped_expression_genes(c: Cohort) -> DataFrame:
    """Gene ids of the fact table that match no lookup row, with their volume."""
    return (
        c.gene_expression.select("gene", "patient_id").where(F.col("gene").isNotNull())
        .join(mapped_gene_ids(c.gene_map), F.col("gene") == F.col("gene_id"), "left_anti")
        .groupBy("gene")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("patient_id").alias("sample_count"))
        .orderBy(F.col("row_count").desc(), "gene")
    )


def gene_lookup_conflicts(c: Cohort) -> DataFrame:
    """Ids with several symbols and symbols with several ids in the lookup.

    NULLs are left out on the side being counted; repeated identical rows alone
    are no conflict.
    """
    gm = c.gene_map
    by_id = (
        gm.where(F.col("gene_name").isNotNull()).groupBy("gene_id")
        .agg(F.count_distinct("gene_name").alias("name_count"))
        .where(F.col("name_count") > 1)
        .select(F.lit("id").alias("kind"), F.col("gene_id").alias("value"), "name_count")
    )
    by_symbol = (
        gm.where(F.col("gene_id").isNotNull()).groupBy("gene_name")
        .agg(F.count_distinct("gene_id").alias("name_count"))
        .where(F.col("name_count") > 1)
        .select(F.lit("symbol").alias("kind"), F.col("gene_name").alias("value"), "name_count")
    )
    return by_id.unionByName(by_symbol)


def cohort_coverage(c: Cohort) -> DataFrame:
    """Per sample: which tables hold it, its measurement rows and signature genes.

    Each table is first reduced to one row per sample, then the four reductions
    are unioned and folded by sample, which is one more aggregation instead of
    three full outer joins.
    """
    expr_rows = (
        c.gene_expression.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("expression_rows"))
        .select("patient_id", F.lit(True).alias("e"), F.lit(False).alias("p"), F.lit(False).alias("s"),
                "expression_rows", F.lit(None).cast("int").alias("sig"))
    )
    sig = (
        annotate_genes(c.gene_expression, c.gene_map, schemas.SIGNATURE_GENES)
        .where(F.col("patient_id").isNotNull() & F.col("expression").isNotNull())
        .groupBy("patient_id")
        .agg(F.count_distinct("gene_name").cast("int").alias("sig"))
        .select("patient_id", F.lit(False).alias("e"), F.lit(False).alias("p"), F.lit(False).alias("s"),
                F.lit(None).cast("long").alias("expression_rows"), "sig")
    )

    def ids(df: DataFrame, flag: str) -> DataFrame:
        return df.where(F.col("patient_id").isNotNull()).select("patient_id").distinct().select(
            "patient_id",
            *[F.lit(f == flag).alias(f) for f in ("e", "p", "s")],
            F.lit(None).cast("long").alias("expression_rows"),
            F.lit(None).cast("int").alias("sig"),
        )

    union = expr_rows.unionByName(sig).unionByName(ids(c.phenotype, "p")).unionByName(ids(c.survival, "s"))
    return (
        union.groupBy("patient_id")
        .agg(
            F.max("e").alias("has_expression"),
            F.max("p").alias("has_phenotype"),
            F.max("s").alias("has_survival"),
            F.coalesce(F.sum("expression_rows"), F.lit(0)).cast(T.LongType()).alias("expression_rows"),
            F.coalesce(F.max("sig"), F.lit(0)).cast(T.IntegerType()).alias("signature_genes"),
        )
        .orderBy("patient_id")
    )


def batch_corrected_expression(c: Cohort) -> DataFrame:
    """Every measurement with ``corrected_expression``, free of the shift of its delivery batch.

    A batch's shift is the median, over genes, of how far the reference sample's mean in that batch lies
    from its mean over all batches.  Genes that the reference sample shows in one batch only tell
    nothing.  Unexpressed values stay as they are.  In a batch without a shift every corrected value is NULL.
    """
    value = F.col("expression")
    shown = (F.col("patient_id") == schemas.REFERENCE_SAMPLE) & (F.abs(value) < float("inf")) & (value != schemas.UNEXPRESSED)
    means = c.gene_expression.where(shown & F.col("gene").isNotNull()).groupBy("gene", "batch_id").agg(F.avg(value).alias("m"))
    bases = means.groupBy("gene").agg(F.avg("m").alias("base"), F.count(F.lit(1)).alias("batches")).where("batches > 1")
    shifts = means.join(bases, "gene").groupBy(F.col("batch_id").alias("of")).agg(F.median(F.col("m") - F.col("base")).alias("shift"))
    corrected = F.when(F.col("shift").isNotNull(), F.when(value == schemas.UNEXPRESSED, value).otherwise(value - F.col("shift")))
    joined = c.gene_expression.join(shifts, F.col("batch_id") == F.col("of"), "left")
    return joined.select("gene", "patient_id", "expression", "batch_id", "loaded_at", corrected.alias("corrected_expression"))
