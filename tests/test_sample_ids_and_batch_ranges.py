"""Repaired sample ids, and stored batch summaries against the measurements they stand for."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

from pyspark.sql import functions as F

from cohortlens.plans.batch_ranges import quarter_summaries, store_batch_summaries
from cohortlens.plans.sample_ids import repair_sample_ids, sample_id_repairs
from cohortlens.sources.cohort import Cohort, read_table

from compare import duckdb_frame
from test_cohort_questions import DATASETS

KNOWN = ["P-AB-0000001-01A", "P-AB-0000002-01A", "P-XY-1234567-11B", "not-an-id"]
# Made-up typing errors, with what becomes of them.
TYPED = {
    " p-ab-0000001-01a": ("P-AB-0000001-01A", "case_or_space"),
    "p-zz-9999999-01a": ("P-ZZ-9999999-01A", "case_or_space"),
    "P-XY-123456-11B": ("P-XY-1234567-11B", "one_character"),
    "P-XY-12344567-11B": ("P-XY-1234567-11B", "one_character"),
    "P-XY-12345é7-11B": ("P-XY-1234567-11B", "one_character"),
    "P_xy-1234567-11b ": ("P-XY-1234567-11B", "one_character"),
    "P-AB-000000-01A": (None, "ambiguous"),
    "P-AB-000000?-01A": (None, "ambiguous"),
    "P-XY-12345-11B": (None, "unknown"),
    "P-XY-1234567-11B\n": ("P-XY-1234567-11B", "one_character"),
    "not-an-i": (None, "unknown"),
    "": (None, "unknown"),
    "P-AB-0000001-01A;" * 5000: (None, "unknown"),
}


def test_each_kind_of_typing_error(spark):
    ids = spark.createDataFrame([(i,) for i in [*TYPED, *TYPED, None, "P-AB-0000009-01A"]], "patient_id string")
    known = spark.createDataFrame([(i,) for i in [*KNOWN, *KNOWN, None]], "patient_id string")
    got = {row["old_id"]: row for row in sample_id_repairs({"log": ids}, known).collect()}
    assert {old: (row["new_id"], row["reason"]) for old, row in got.items()} == TYPED
    assert {row["row_count"] for row in got.values()} == {2}


@DATASETS
def test_tables_are_written_with_repaired_ids_only(spark, dataset, request, tmp_path):
    data_dir = request.getfixturevalue(dataset)
    c, contacts = Cohort.from_parquet(spark, data_dir), read_table(spark, data_dir, "contacts")
    new = {(r["table_name"], r["old_id"]): r["new_id"] for r in repair_sample_ids(c, contacts, str(tmp_path)).collect()}
    for name, rows in {"gene_expression": c.gene_expression, "contacts": contacts}.items():
        written = spark.read.parquet(f"{tmp_path}/{name}")
        assert written.schema == rows.schema
        expected = [(new.get((name, row[0])) or row[0], *row[1:]) for row in rows.collect()]
        assert sorted(map(str, map(tuple, written.collect()))) == sorted(map(str, expected))


VALUES = """SELECT date_trunc('quarter', first) AS quarter, gene_name, patient_id, expression
    FROM gene_expression JOIN gene_map ON gene = gene_id
    JOIN (SELECT batch_id, MIN(loaded_at) AS first FROM gene_expression GROUP BY 1) USING (batch_id)
    WHERE gene_name IS NOT NULL AND isfinite(expression)"""


def check_summaries(rows, measured):
    groups = defaultdict(list)
    for quarter, gene, sample, x in measured:
        groups[getattr(quarter, "date", lambda q=quarter: q)(), gene].append((x, sample))
    assert len(rows) == len(groups)
    for row in rows:
        own = groups[row["quarter"], row["gene_name"]]
        values, samples, n = sorted(x for x, _ in own), len({s for _, s in own} - {None}), len(own)
        assert row["value_count"] == n
        assert abs(row["sample_count"] - samples) <= (2 if samples < 40 else 0.05 * samples)
        first, last = bisect_left(values, row["median_expression"]) + 1, bisect_right(values, row["median_expression"])
        off = max(1, 0.02 * n)
        assert first <= last and first - off <= ceil(n / 2) <= last + off


@DATASETS
def test_quarters_from_stored_summaries(spark, dataset, request, tmp_path):
    data_dir, path = request.getfixturevalue(dataset), str(tmp_path / "summaries")
    store_batch_summaries(read_table(spark, data_dir, "gene_expression"), read_table(spark, data_dir, "gene_map"), path)
    check_summaries(quarter_summaries(spark, path).collect(), duckdb_frame(VALUES, data_dir).rows)


def test_a_batch_delivered_again_replaces_its_summaries(spark, tmp_path):
    path = str(tmp_path / "summaries")
    genes = spark.createDataFrame([("g1", "A"), ("g2", "B")], "gene_id string, gene_name string")

    def deliver(batch, first, last, gene="g1"):
        rows = spark.range(first, last).select(
            F.concat(F.lit("s"), F.col("id") % 3000).alias("patient_id"), F.lit(gene).alias("gene"), F.col("id").cast("double").alias("expression"),
            F.lit(batch).cast("long").alias("batch_id"), F.timestamp_seconds(F.lit(1735732800 + batch)).alias("loaded_at"),
        )
        store_batch_summaries(rows, genes, path)

    def found():
        return {row["gene_name"]: row for row in quarter_summaries(spark, path).collect()}

    def check_both():
        row = found()["A"]
        # The median comes from a randomised sketch, so it may differ within its bound.
        assert row["value_count"] == 50000 and abs(row["sample_count"] - 3000) < 150 and abs(row["median_expression"] - 25000) < 1000

    deliver(1, 0, 20000)
    deliver(2, 20000, 50000)
    check_both()
    deliver(2, 20000, 50000)
    check_both()
    deliver(2, 0, 10, gene="g2")
    assert {gene: row["value_count"] for gene, row in found().items()} == {"A": 20000, "B": 10}
    deliver(1, 0, 5, gene="unlisted")
    assert {gene: row["value_count"] for gene, row in found().items()} == {"B": 10}
