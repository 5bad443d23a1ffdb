"""Session helpers: building a session and locating the checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "cohortlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the analyses expect.

    AQE is switched on so that joins between sample-level tables are re-planned
    from runtime sizes and skewed shuffle partitions are split.  The web UI is
    kept off; nothing here opens a port of its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session if needed.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder would be lost with its
    executor.  Only a local-mode session without that setting gets a fresh
    temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set: point it at a shared folder (HDFS, S3, ...) "
        "so that materialised intermediate results survive the loss of an executor"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the actions inside only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: Rows that may hold a value of every gene reach Python in small batches.
FEW_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}


OUTPUT_CONF = "spark.cohortlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given.

    ``spark.cohortlens.output.dir`` names it; otherwise a folder beside the
    checkpoints (shared storage on a cluster) is used.  Each call returns a new
    sub-folder, so one run never overwrites another's files.
    """
    import uuid

    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        base = ensure_checkpoint_dir(spark).rstrip("/") + "/cohortlens-output"
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
