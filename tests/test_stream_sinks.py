"""The change log of a keyed stream reads back as the latest row per key, with or without snapshots."""

import datetime
import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import jobs
from cohortlens.sources.cohort import Cohort
from cohortlens.sources.files import FILE_SCHEMAS, read_delivery
from cohortlens.sources.merge import survival_upsert
from cohortlens.streaming import jobs as stream_jobs
from cohortlens.streaming.sinks import current_rows, latest_snapshot, write_changes


def test_change_log_with_snapshots_keeps_latest_row_per_key(spark):
    rng = random.Random(4)
    path = os.path.join(tempfile.mkdtemp(prefix="cohortlens-log-"), "changes")
    sink = write_changes(path, keys=["k"], values=["v", "w"], snapshot_every=7)
    expected = {}
    for epoch in range(30):
        rows = [(f"k{rng.randint(0, 12)}", float(epoch), rng.choice([None, "x", "y"])) for _ in range(rng.randint(0, 4))]
        changed = {}
        for k, v, w in rows:
            changed[k] = (v, w)
        batch = spark.createDataFrame([(k, v, w) for k, (v, w) in changed.items()], "k string, v double, w string")
        sink(batch, epoch)
        expected.update(changed)
    assert latest_snapshot(spark, path) == 27
    # a snapshot folder without its success marker, as a crash mid-write leaves it, is ignored
    os.makedirs(os.path.join(path + "_snapshots", "upto=29"))
    assert latest_snapshot(spark, path) == 27
    got = {r["k"]: (r["v"], r["w"]) for r in current_rows(spark, path, ["k"], ["v", "w"]).collect()}
    assert got == expected


def test_marker_stream_over_many_micro_batches_equals_batch_matrix(spark, odd):
    root = tempfile.mkdtemp(prefix="cohortlens-stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    rows = read_delivery(spark, os.path.join(odd, "gene_expression.parquet"), "gene_expression", fmt="parquet")
    files = 25
    piece = F.pmod(F.xxhash64("gene", "patient_id", "expression", "batch_id", "loaded_at"), F.lit(files))
    rows.withColumn("_file", piece).repartition(files, "_file").write.partitionBy("_file").parquet(
        os.path.join(root, "staged"))
    for i in range(files):
        spark.read.parquet(os.path.join(root, "staged", f"_file={i}")).coalesce(1).write.mode("append").parquet(landing)
    gene_map = Cohort.from_parquet(spark, odd).gene_map
    got = stream_jobs.marker_matrix(spark, landing, gene_map, out, max_files_per_trigger=1)
    assert latest_snapshot(spark, os.path.join(out, "marker_matrix_changes")) is not None

    def norm(df):
        return {r[0]: tuple(None if v is None else ("nan" if math.isnan(v) else v) for v in r[1:]) for r in df.collect()}

    assert norm(got) == norm(jobs.marker_matrix(spark, odd))


def test_revision_stream_out_of_order_equals_batch_merge(spark):
    # made-up follow-up revisions: several per sample, delivered newest-first for some samples
    rng = random.Random(9)
    base_rows = [(f"s{i}", float(100 + i), i % 2) for i in range(12)] + [(None, 1.0, 1), ("s0", 55.0, 0)]
    survival = spark.createDataFrame(base_rows, "patient_id string, survival_time double, survival_status int")
    revisions = []
    for n in range(60):
        recorded = datetime.datetime(2024, 1, 1) + datetime.timedelta(days=rng.randint(0, 40))
        revisions.append((f"s{rng.randint(0, 14)}", rng.choice([None, float(rng.randint(1, 900))]),
                          rng.choice([0, 1, None]), rng.choice([recorded] * 5 + [None])))
    revisions.sort(key=lambda r: (r[3] is None, r[3]), reverse=True)
    root = tempfile.mkdtemp(prefix="cohortlens-revisions-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    schema = "patient_id string, survival_time double, survival_status int, recorded_at timestamp"
    for start in range(0, len(revisions), 2):
        spark.createDataFrame(revisions[start:start + 2], schema).coalesce(1).write.mode("append").parquet(landing)
    got = stream_jobs.survival_revisions(spark, landing, survival, out, max_files_per_trigger=1)
    assert latest_snapshot(spark, os.path.join(out, "best_revisions")) is not None
    expected = survival_upsert(survival, spark.createDataFrame(revisions, schema))

    def rows(df):
        return sorted(tuple(r) for r in df.select("patient_id", "survival_time", "survival_status").collect())

    assert rows(got) == rows(expected)


def test_ingest_stores_each_row_once_without_stream_state(spark):
    def at(day, second=0):
        return datetime.datetime(2026, 1, day, 0, 0, second)

    nan = float("nan")
    # Made-up deliveries: rows repeat within a delivery, in the next one and after days, and the last delivery comes after a restart.
    deliveries = [
        [("g1", "p1", 1.0, 1, at(1)), ("g1", "p1", 1.0, 1, at(1)), (None, "p1", nan, 1, at(2, 59)), ("g2", None, None, 1, None)],
        [("g1", "p1", 1.0, 1, at(5)), (None, "p1", nan, 1, at(2, 59)), ("g1", "p1", 1.5, 1, at(1))],
        [("g1", "p1", 1.0, 1, at(1)), ("g2", None, None, 1, None), ("g1", "p1", 1.0, 2, at(5)), ("g1", "p1", 1.0, 1, at(5))],
    ]
    root = tempfile.mkdtemp(prefix="cohortlens-ingest-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    for rows in deliveries:
        frame = spark.createDataFrame(rows, FILE_SCHEMAS["gene_expression"])
        frame.coalesce(1).write.mode("append").parquet(landing)
        got = stream_jobs.expression_ingest(spark, landing, out, max_files_per_trigger=1)
    expected = {str(row) for rows in deliveries for row in rows}
    assert sorted(str(tuple(row)) for row in got.collect()) == sorted(expected)
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))
    again = stream_jobs.expression_ingest(spark, landing, out)
    assert again.count() == len(expected)
