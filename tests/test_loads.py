"""Loading deliveries: all tables from CSV, and values that do not parse."""

import os

import pytest

from cohortlens import schemas
from cohortlens.plans.quality import validate_cohort
from cohortlens.sources.cohort import Cohort
from cohortlens.sources.files import CSV_WRITE_OPTIONS, FILE_SCHEMAS, load_cohort_csv, load_table

# Made up for the test: quotes, an empty string, a NULL and kept spaces.
CSV = {
    "gene_expression": (
        'gene,patient_id,expression,batch_id,loaded_at\nGX1,S-1,1.5,3,2025-01-06T10:00:00.000000Z\n,"S ""2""",,4,\n',
        {("S-1", "GX1", 1.5, 3), ('S "2"', None, None, 4)},
    ),
    "phenotype": (
        'patient_id,age,gender,cancer_stage\nS-1,61.5000,female,""\nS-2,,MALE, Stage IA \n',
        {("S-1", 61.5, "female", ""), ("S-2", None, "MALE", " Stage IA ")},
    ),
    "survival": ("patient_id,survival_time,survival_status\nS-1,10,1\nS-2,,0\n", {("S-1", 10.0, 1), ("S-2", None, 0)}),
    "gene_map": ("gene_id,gene_name\nGX1,CD8A\nGX2,\n", {("GX1", "CD8A"), ("GX2", None)}),
}


def written_files(folder):
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


@pytest.mark.parametrize("table", CSV)
def test_csv_delivery_loads_and_a_second_load_appends(spark, tmp_path, table):
    text, expected = CSV[table]
    (tmp_path / "delivery.csv").write_text(text)
    source, store = str(tmp_path / "delivery.csv"), str(tmp_path / "store")
    got = load_table(spark, source, table, store)
    assert got.schema.simpleString() == schemas.TABLES[table].simpleString()
    assert {tuple(float(v) if c == "age" and v is not None else v for c, v in r.asDict().items() if c != "loaded_at")
            for r in got.collect()} == expected
    assert load_table(spark, source, table, store).count() == 2 * len(expected)


def test_csv_values_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('patient_id,age,gender,cancer_stage\nS-1,61,female,"Stage IA\nsee review"\nS-2,50,male,Stage IV\n')
    got = load_table(spark, str(tmp_path / "notes.csv"), "phenotype", str(tmp_path / "store"), multiline=True)
    assert {r["cancer_stage"] for r in got.collect()} == {"Stage IA\nsee review", "Stage IV"}


def test_bad_csv_value_fails_the_load_and_stores_nothing(spark, tmp_path):
    # The time of the second row was corrupted for the test.
    (tmp_path / "bad.csv").write_text("patient_id,survival_time,survival_status\nS-1,10,1\nS-2,ten,0\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_table(spark, str(tmp_path / "bad.csv"), "survival", str(tmp_path / "store"))
    assert not written_files(tmp_path / "store")


def test_bad_parquet_value_fails_the_load_and_stores_nothing(spark, tmp_path):
    columns = ", ".join(f"{f.name} string" for f in FILE_SCHEMAS["survival"])
    spark.createDataFrame([("S-1", "10", "1"), ("S-2", "ten", "0")], columns).write.parquet(str(tmp_path / "bad"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_table(spark, str(tmp_path / "bad"), "survival", str(tmp_path / "store"), fmt="parquet")
    assert not written_files(tmp_path / "store")


def test_a_whole_cohort_loads_from_csv_unchanged(spark, tmp_path):
    # Made up for the test: ids with line breaks, commas, quotes, outer spaces and a backslash.
    ids = ["a\nb", "c\rd", ' "e", ', "f\\", "", None, "a\nb"]
    frames = {
        "gene_expression": (list(zip(ids, ids[::-1], [0.1 + 0.2, float("nan"), 1e-300, None, -9.9658, 5.0, 0.1 + 0.2])), "gene string, patient_id string, expression double"),
        "phenotype": ([(i, None, "x", "") for i in ids], "patient_id string, age decimal(9,4), gender string, cancer_stage string"),
        "survival": ([(i, 1.5, 1) for i in ids], "patient_id string, survival_time double, survival_status int"),
        "gene_map": ([(i, None) for i in ids], "gene_id string, gene_name string"),
    }
    for table, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.options(**CSV_WRITE_OPTIONS).csv(f"{tmp_path}/in/{table}")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in load_cohort_csv(spark, f"{tmp_path}/in", f"{tmp_path}/store").collect()}
    assert len(report) == 12
    assert report["gene_expression", "gene"] == (7, 1, 5)
    assert report["gene_expression", "expression"] == (7, 1, 5)
    assert report["phenotype", "age"] == (7, 7, 0) and report["phenotype", "cancer_stage"] == (7, 0, 1)
    stored = spark.read.parquet(f"{tmp_path}/store/gene_expression").select("gene", "patient_id", "expression")
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, frames["gene_expression"][0]))
    again = load_cohort_csv(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    assert {r["row_count"] for r in again.collect()} == {14}


def matrix(folder, batch, text):
    (folder / f"batch_id={batch}").mkdir(parents=True)
    (folder / f"batch_id={batch}" / "matrix.tsv").write_text(text)


def test_validation_sets_unusable_rows_aside_and_keeps_the_others(spark, odd, tmp_path):
    c = Cohort.from_parquet(spark, odd)
    validate_cohort(c, str(tmp_path))
    clean, aside = (spark.read.parquet(f"{tmp_path}/measurements/part={part}") for part in ("clean", "quarantine"))
    usable = "patient_id IS NOT NULL AND gene IS NOT NULL AND expression IS NOT NULL AND NOT isnan(expression)"
    assert clean.columns == c.gene_expression.columns and aside.columns == [*clean.columns, "reason"]
    assert not clean.exceptAll(c.gene_expression.where(usable)).count()
    assert clean.count() == c.gene_expression.where(usable).count()
    assert clean.count() + aside.where("reason IS NOT NULL").count() == c.gene_expression.count()
