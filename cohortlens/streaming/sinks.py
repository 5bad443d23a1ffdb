"""Streaming sources and restart-safe sinks.

Sources read delivery files as they land in a folder, with the declared file
schema.  Sinks keep their progress in a checkpoint folder, so a stopped query
restarts where it left off.

Keyed streaming aggregates run in update mode: each micro-batch emits the new
value of every key it changed.  :func:`write_changes` stores those rows in a
change log, one folder per micro-batch id; a micro-batch replayed after a
failure overwrites its own folder, so nothing is stored twice.
:func:`current_rows` reads the log back as a table with the latest row per
key.  Every ``SNAPSHOT_EVERY`` micro-batches the current rows are also written
as a snapshot beside the log; a read starts from the newest complete snapshot
and only adds the micro-batches after it, so the cost of a read follows the
number of keys, not the age of the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortlens.session import settings
from cohortlens.sources.cohort import path_exists
from cohortlens.sources.files import FILE_SCHEMAS

EPOCH = "micro_batch"
SNAPSHOT_EVERY = 20
DAY = 86_400


def delivery_stream(spark: SparkSession, landing_dir: str, table: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet delivery files of ``table`` landing in ``landing_dir``."""
    reader = spark.readStream.schema(FILE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop.

    Progress and state live in ``checkpoint``: running the same query again
    processes only files that arrived since.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_changes(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                  keys: Sequence[str] | None = None, values: Sequence[str] | None = None,
                  snapshot_every: int = SNAPSHOT_EVERY):
    """``foreachBatch`` function appending a micro-batch's rows to the change log at ``path``.

    With ``keys`` and ``values`` given, every ``snapshot_every``-th micro-batch
    also writes the current rows as a snapshot (see :func:`current_rows`).
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = transform(batch, epoch_id) if transform else batch
        rows.write.mode("overwrite").parquet(os.path.join(path, f"{EPOCH}={epoch_id}"))
        if keys is not None and values is not None and (epoch_id + 1) % snapshot_every == 0:
            current = current_rows(batch.sparkSession, path, keys, values)
            current.write.mode("overwrite").parquet(_snapshot_path(path, epoch_id))

    return write


def _within_days(time: Column, days: Sequence[int | None]) -> Column:
    """Whether ``time`` lies on one of ``days``, counted from 1970 in UTC; None stands for no time.

    Days in a row become one range, which Parquet compares with the bounds of each file.
    """
    known = sorted(day for day in days if day is not None)
    found = time.isNull() if None in days else F.lit(False)
    firsts = [day for i, day in enumerate(known) if not i or known[i - 1] != day - 1]
    lasts = [day for i, day in enumerate(known) if i + 1 == len(known) or known[i + 1] != day + 1]
    for first, last in zip(firsts, lasts):
        start, end = (F.timestamp_seconds(F.lit(day * DAY)) for day in (first, last + 1))
        found = found | ((time >= start) & (time < end))
    return found


def write_new_rows(path: str, keys: Sequence[str], time_col: str):
    """``foreachBatch`` function storing the rows of a micro-batch that the table at ``path`` doesn't hold yet, each once.

    Rows are the same if all ``keys`` are, NULL equal to NULL and NaN equal to
    NaN; ``time_col`` is one of them.  So a row can only repeat one of its own
    day, and of the stored rows only those of the micro-batch's days are read.
    A replayed micro-batch is compared with those before it and overwrites its own folder.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, fresh = batch.sparkSession, batch.select(*keys, F.lit(False).alias("_stored"))
        if epoch_id > 0 and path_exists(spark, path):
            days = [row[0] for row in batch.select(F.floor(F.unix_seconds(time_col) / DAY)).distinct().collect()]
            known = spark.read.schema(batch.select(*keys, F.lit(0).alias(EPOCH)).schema).parquet(path)
            known = known.where((F.col(EPOCH) < epoch_id) & _within_days(F.col(time_col), days))
            fresh = fresh.unionByName(known.select(*keys, F.lit(True).alias("_stored")))
        rows = fresh.groupBy(*keys).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).select(*keys)
        with settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
            rows.write.mode("overwrite").parquet(os.path.join(path, f"{EPOCH}={epoch_id}"))

    return write


def _snapshot_root(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _snapshot_path(path: str, epoch_id: int) -> str:
    return os.path.join(_snapshot_root(path), f"upto={epoch_id}")


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last micro-batch covered by the newest complete snapshot of the log at ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(_snapshot_root(path))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return max(done) if done else None


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                 empty: DataFrame | None = None) -> DataFrame:
    """The latest row of each key in the change log at ``path``.

    The newest complete snapshot stands in for the micro-batches it covers;
    the later micro-batches are read with a partition filter on the batch id.
    The pick is a ``max_by`` on the micro-batch id, aggregated map-side first.
    ``empty`` (a DataFrame with the right columns) is returned while the log
    has no micro-batch yet.
    """
    if not path_exists(spark, path):
        if empty is None:
            raise FileNotFoundError(path)
        return empty.select(*keys, *values).limit(0)
    columns = [*keys, *values, EPOCH]
    log = spark.read.parquet(path)
    upto = latest_snapshot(spark, path)
    if upto is not None:
        snapshot = spark.read.parquet(_snapshot_path(path, upto)).withColumn(EPOCH, F.lit(upto))
        log = snapshot.select(*columns).unionByName(log.where(F.col(EPOCH) > upto).select(*columns))
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(EPOCH)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
