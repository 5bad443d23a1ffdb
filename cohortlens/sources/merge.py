"""Merging follow-up revisions into survival, and restartable batch appends."""

from __future__ import annotations

import uuid
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators.ranking import materialize
from cohortlens.sources.cohort import path_exists, remove_folder


def status_rank(status: Column) -> Column:
    """Preference among tied candidates: a death first, then alive, then others, then NULL."""
    return F.when(status == 1, 4).when(status == 0, 3).when(status.isNotNull(), 2).otherwise(1)


def candidate_order(from_update: Column, recorded_at: Column, status: Column, time: Column) -> Column:
    """A NULL-free ordering key; the largest key is the row a sample keeps.

    Revisions beat the original row, a later ``recorded_at`` beats an earlier
    one, then the status preference, then a known time beats NULL and a larger
    time beats a smaller one.
    """
    return F.struct(
        from_update.cast("int"),
        F.coalesce(F.unix_micros(recorded_at), F.lit(-(2**62))),
        status_rank(status),
        time.isNotNull().cast("int"),
        F.coalesce(time, F.lit(float("-inf"))),
    )


def survival_upsert(survival: DataFrame, updates: DataFrame | None) -> DataFrame:
    """One row per sample with its latest recorded outcome.

    Revisions with a NULL ``recorded_at`` are ignored.  A sample with
    revisions takes time and status from its latest one, as given (NULLs
    included); otherwise it keeps its survival row.  The pick is a ``max_by``
    aggregate, which runs map-side first, so no sample's rows are gathered in
    one place.  Merging the result again with the same revisions returns it
    unchanged.
    """
    base = survival.where(F.col("patient_id").isNotNull()).select(
        *schemas.OUTCOME, F.lit(None).cast("timestamp").alias("recorded_at"), F.lit(False).alias("from_update")
    )
    candidates = base
    if updates is not None:
        revs = updates.where(F.col("patient_id").isNotNull() & F.col("recorded_at").isNotNull()).select(
            *schemas.OUTCOME, "recorded_at", F.lit(True).alias("from_update")
        )
        candidates = base.unionByName(revs)
    key = candidate_order(F.col("from_update"), F.col("recorded_at"), F.col("survival_status"), F.col("survival_time"))
    picked = candidates.groupBy("patient_id").agg(
        F.max_by(F.struct("survival_time", "survival_status"), key).alias("kept")
    )
    return picked.select("patient_id", F.col("kept.survival_time").alias("survival_time"),
                         F.col("kept.survival_status").alias("survival_status"))


def month_number(moment: Column) -> Column:
    """Months since January of year 0 (UTC) at ``moment``, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def outcome_versions(survival: DataFrame, updates: DataFrame) -> DataFrame:
    """Every outcome that a sample had at a month's end, with the months ``first_month`` to ``last_month`` in which it held.

    The months run from the earliest to the latest revision.  At each month's end the outcomes are those of
    :func:`survival_upsert` with the revisions recorded until then.  Each sample is folded to one row per month with
    revisions before its months are put in order, so no sample holds more rows than there are months.
    """
    revisions = updates.where(F.col("recorded_at").isNotNull()).withColumn("month", month_number(F.col("recorded_at")))
    span = revisions.agg(F.min("month").alias("begin"), F.max("month").alias("end")).where("begin IS NOT NULL")
    known = survival.withColumns({"recorded_at": F.lit(None).cast("timestamp"), "month": F.lit(None).cast("int")})
    order = candidate_order(F.lit(True), F.col("recorded_at"), F.col("survival_status"), F.col("survival_time"))
    kept = F.max_by(F.struct("survival_time", "survival_status"), order).alias("kept")
    columns = [*schemas.OUTCOME, "recorded_at", "month"]
    monthly = known.select(columns).unionByName(revisions.select(columns)).where(F.col("patient_id").isNotNull())
    monthly = monthly.groupBy("patient_id", "month").agg(kept)
    following = F.lead("month").over(Window.partitionBy("patient_id").orderBy(F.col("month").asc_nulls_first()))
    versions = monthly.withColumn("next", following).crossJoin(F.broadcast(span)).select(
        "patient_id", "kept.*", F.coalesce("month", "begin").alias("first_month"), F.coalesce(F.col("next") - 1, "end").alias("last_month")
    )
    return versions.where("first_month <= last_month")


def _batch_filter(ids: list) -> Column:
    """Rows whose ``batch_id`` is one of ``ids`` (a NULL id matches NULL)."""
    known = [i for i in ids if i is not None]
    cond = F.col("batch_id").isin(known) if known else F.lit(False)
    return cond | F.col("batch_id").isNull() if None in ids else cond


def _pending_batches(source: DataFrame, log_path: str) -> DataFrame:
    """Batches of ``source`` that the completion log lacks, earliest load first."""
    batches = source.groupBy("batch_id").agg(F.min("loaded_at").alias("first_loaded_at"))
    if path_exists(source.sparkSession, log_path):
        done = source.sparkSession.read.parquet(log_path).select(F.col("batch_id").alias("done"))
        batches = batches.join(done, F.col("batch_id").eqNullSafe(F.col("done")), "left_anti")
    return batches.orderBy(F.col("first_loaded_at").asc_nulls_last(), F.col("batch_id").asc_nulls_last())


def batch_append(source: DataFrame, store_dir: str, stop_after: int | None = None,
                 batches_per_job: int = 64) -> DataFrame:
    """Append delivery batches to ``store_dir`` so that each is stored exactly once.

    The rows of all pending batches are first staged, partitioned by batch, in one pass over
    the source.  They are then published in order of their earliest ``loaded_at``, up
    to ``batches_per_job`` batches at a time: each step reads only its own staged partitions,
    replaces them in the store and records the batches in a completion log.  So total work grows
    with the rows, not with rows times steps.  A run that stops inside a step leaves at
    most partial partitions of that step, which the next run replaces whole; logged
    batches are skipped.  ``stop_after`` ends the run after that many batches (to stop a
    load part way on purpose).

    The driver reads the list of batches step by step.  The run removes its own staging folder at the end.
    Returns the stored table with the source's columns.
    """
    spark = source.sparkSession
    data_path, log_path = f"{store_dir}/data", f"{store_dir}/completed_batches"
    pending = _pending_batches(source, log_path)
    pending = materialize(pending if stop_after is None else pending.limit(stop_after)).select("batch_id")
    if not pending.isEmpty():
        staging = f"{store_dir}/staging-{uuid.uuid4().hex}"
        wanted = source["batch_id"].eqNullSafe(pending["batch_id"])
        spread = ["batch_id", *[c for c in source.columns if c != "batch_id"]]
        source.join(pending, wanted, "left_semi").repartitionByRange(*spread).write.partitionBy("batch_id").parquet(staging)
        staged = spark.read.schema(source.schema).parquet(staging)
        batches = pending.toLocalIterator()
        while ids := [row["batch_id"] for row in islice(batches, batches_per_job)]:
            (
                staged.where(_batch_filter(ids)).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(data_path)
            )
            spark.createDataFrame([(b,) for b in ids], "batch_id bigint").write.mode("append").parquet(log_path)
        remove_folder(spark, staging)
    if not path_exists(spark, data_path):
        return source.limit(0)
    return spark.read.schema(source.schema).parquet(data_path).select(source.columns)
