"""Structured Streaming jobs over expression and follow-up deliveries.

Each job reads delivery files as they land in a folder, keeps its progress and
state under ``<out_dir>/_checkpoint``, and returns the result table as it
stands once everything available has been processed.  Running a job again on
the same folders picks up only files that arrived since, so a stopped job can
simply be restarted: nothing is lost or counted twice.

No watermark is set: late rows are never dropped, at the price of keeping
per-key state (per sample, or per day and sample) for the life of the query.
Only the ingest and the quarantine keep no state.
On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so that state spills to local disk instead of the JVM heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import labels as L
from cohortlens.operators.joins import annotate_genes, distinct_outcomes
from cohortlens.operators.matrix import expression_name, marker_columns, signature_columns
from cohortlens.plans import analyses as A
from cohortlens.plans.quality import mapped_gene_ids, quarantine_reason
from cohortlens.sources.merge import candidate_order, survival_upsert
from cohortlens.streaming.sinks import (
    EPOCH,
    current_rows,
    delivery_stream,
    path_exists,
    run_until_drained,
    write_changes,
    write_new_rows,
)

EXPRESSION_COLUMNS = [f.name for f in schemas.GENE_EXPRESSION_FILE.fields]


def _checkpoint(out_dir: str) -> str:
    return os.path.join(out_dir, "_checkpoint")


def _read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or no rows if it was never written; a damaged table raises."""
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], like.schema)


def expression_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Store each distinct expression row once, across the whole stream.

    Rows are compared on all five columns, NULL equal to NULL and NaN equal to
    NaN; re-measured rows that differ anywhere are all kept.  The stored table
    itself tells which rows are known, so the stream keeps no state of its own.
    """
    stream = delivery_stream(spark, landing_dir, "gene_expression", max_files_per_trigger)
    table = os.path.join(out_dir, "distinct_expression")
    sink = write_new_rows(table, keys=EXPRESSION_COLUMNS, time_col="loaded_at")
    run_until_drained(stream.writeStream.foreachBatch(sink), _checkpoint(out_dir))
    return _read_or_empty(spark, table, stream).select(*EXPRESSION_COLUMNS)


def expression_quarantine(spark: SparkSession, landing_dir: str, gene_map: DataFrame, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Split streamed rows into a clean table and a quarantine table with a reason.

    The reasons, first match wins: null_patient_id, null_gene, null_expression,
    nan_expression, unmapped_gene (no lookup row with that id).  Returns the
    quarantine table.
    """
    stream = delivery_stream(spark, landing_dir, "gene_expression", max_files_per_trigger)
    ids = mapped_gene_ids(gene_map).withColumn("_mapped", F.lit(True))
    flagged = stream.join(ids, stream["gene"] == ids["gene_id"], "left").withColumn(
        "reason",
        F.coalesce(quarantine_reason(), F.when(F.col("_mapped").isNull(), F.lit("unmapped_gene"))),
    ).select(*EXPRESSION_COLUMNS, "reason")
    clean_path = os.path.join(out_dir, "clean")
    bad_path = os.path.join(out_dir, "quarantine")

    def route(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            os.path.join(clean_path, f"{EPOCH}={epoch_id}"))
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            os.path.join(bad_path, f"{EPOCH}={epoch_id}"))
        batch.unpersist()

    run_until_drained(flagged.writeStream.foreachBatch(route), _checkpoint(out_dir))
    return _read_or_empty(spark, bad_path, flagged).select(*EXPRESSION_COLUMNS, "reason")


def daily_load_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and distinct samples per UTC day of ``loaded_at``, late rows in their own day.

    The stream keeps one count per (day, sample); the day totals are a small
    aggregate over those counts.
    """
    stream = delivery_stream(spark, landing_dir, "gene_expression", max_files_per_trigger)
    per_pair = stream.groupBy(F.window("loaded_at", "1 day").alias("w"), "patient_id").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "patient_id", "rows")
    log = os.path.join(out_dir, "day_sample_counts")
    keys, values = ["window_start", "window_end", "patient_id"], ["rows"]
    sink = write_changes(log, keys=keys, values=values)
    run_until_drained(per_pair.writeStream.outputMode("update").foreachBatch(sink), _checkpoint(out_dir))
    pairs = current_rows(spark, log, keys, values,
                         empty=spark.createDataFrame([], per_pair.schema))
    return pairs.groupBy("window_start", "window_end").agg(
        F.sum("rows").cast("long").alias("row_count"), F.count("patient_id").alias("sample_count")
    )


def marker_matrix(spark: SparkSession, landing_dir: str, gene_map: DataFrame, out_dir: str,
                  genes=schemas.SIGNATURE_GENES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the wide per-sample matrix of the signature genes current as rows arrive.

    Each column is a running maximum, so a late re-measurement replaces
    nothing unless it is larger.  Changed samples are upserted via the change log.
    """
    stream = delivery_stream(spark, landing_dir, "gene_expression", max_files_per_trigger)
    per_sample = (
        annotate_genes(stream, gene_map, genes).where(F.col("patient_id").isNotNull())
        .groupBy("patient_id").agg(*marker_columns(genes))
    )
    log = os.path.join(out_dir, "marker_matrix_changes")
    values = [expression_name(g) for g in genes]
    sink = write_changes(log, keys=["patient_id"], values=values)
    run_until_drained(per_sample.writeStream.outputMode("update").foreachBatch(sink), _checkpoint(out_dir))
    return current_rows(spark, log, ["patient_id"], values,
                        empty=spark.createDataFrame([], per_sample.schema))


def signature_matrix(spark: SparkSession, landing_dir: str, gene_map: DataFrame, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-sample signature means and mapped row counts current as rows arrive."""
    stream = delivery_stream(spark, landing_dir, "gene_expression", max_files_per_trigger)
    per_sample = (
        annotate_genes(stream, gene_map, None).where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*signature_columns(schemas.SIGNATURE_SETS), F.count(F.lit(1)).alias("measured_rows"))
    )
    log = os.path.join(out_dir, "signature_matrix_changes")
    values = [*schemas.SIGNATURE_SETS, "measured_rows"]
    sink = write_changes(log, keys=["patient_id"], values=values)
    run_until_drained(per_sample.writeStream.outputMode("update").foreachBatch(sink), _checkpoint(out_dir))
    return current_rows(spark, log, ["patient_id"], values,
                        empty=spark.createDataFrame([], per_sample.schema))


def immune_state_outcomes(spark: SparkSession, landing_dir: str, gene_map: DataFrame, survival: DataFrame,
                          out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-state sample counts, mean survival and mortality as rows arrive.

    The stream keeps running signature means per sample.  After each
    micro-batch the state table is recomputed from the current per-sample
    means joined to survival, so a sample counts only under its latest state.
    """
    stream = delivery_stream(spark, landing_dir, "gene_expression", max_files_per_trigger)
    per_sample = (
        annotate_genes(stream, gene_map, None).where(F.col("patient_id").isNotNull())
        .groupBy("patient_id").agg(*signature_columns(schemas.SIGNATURE_SETS))
    )
    log = os.path.join(out_dir, "signature_changes")
    outcomes_path = os.path.join(out_dir, "immune_state_outcomes")
    values = list(schemas.SIGNATURE_SETS)
    outcomes_of = _state_outcomes_from(survival)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        write_changes(log, keys=["patient_id"], values=values)(batch, epoch_id)
        outcomes_of(current_rows(spark, log, ["patient_id"], values)).write.mode("overwrite").parquet(outcomes_path)

    run_until_drained(per_sample.writeStream.outputMode("update").foreachBatch(apply), _checkpoint(out_dir))
    if path_exists(spark, outcomes_path):
        return spark.read.parquet(outcomes_path)
    return outcomes_of(spark.createDataFrame([], per_sample.schema))


def _state_outcomes_from(survival: DataFrame):
    def outcomes(per_sample: DataFrame) -> DataFrame:
        rows = distinct_outcomes(survival).join(per_sample, "patient_id")
        states = rows.select(
            *schemas.OUTCOME,
            L.balance_state(*[F.col(c) for c in schemas.SIGNATURE_SETS]).alias("immune_state"),
        )
        return A.state_outcomes(states)

    return outcomes


def survival_revisions(spark: SparkSession, landing_dir: str, survival: DataFrame, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply streamed follow-up revisions to survival, honouring record time.

    The stream keeps, per sample, the best revision seen so far (latest
    ``recorded_at``, then the tie preferences of the merge), so a revision
    that arrives after a newer one cannot overwrite it.  After each
    micro-batch the merged survival table is rewritten from the starting
    table and those best revisions.
    """
    stream = delivery_stream(spark, landing_dir, "survival_updates", max_files_per_trigger)
    valid = stream.where(F.col("patient_id").isNotNull() & F.col("recorded_at").isNotNull())
    key = candidate_order(F.lit(True), F.col("recorded_at"), F.col("survival_status"), F.col("survival_time"))
    best = valid.groupBy("patient_id").agg(
        F.max_by(F.struct("survival_time", "survival_status", "recorded_at"), key).alias("b")
    ).select("patient_id", "b.survival_time", "b.survival_status", "b.recorded_at")
    log = os.path.join(out_dir, "best_revisions")
    merged_path = os.path.join(out_dir, "survival")
    revision_values = ["survival_time", "survival_status", "recorded_at"]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        write_changes(log, keys=["patient_id"], values=revision_values)(batch, epoch_id)
        revisions = current_rows(spark, log, ["patient_id"], revision_values)
        survival_upsert(survival, revisions).write.mode("overwrite").parquet(merged_path)

    run_until_drained(best.writeStream.outputMode("update").foreachBatch(apply), _checkpoint(out_dir))
    if path_exists(spark, merged_path):
        return spark.read.parquet(merged_path)
    return survival_upsert(survival, None)
