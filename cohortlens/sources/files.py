"""Reading deliveries, storing typed tables and handing results on as CSV.

Deliveries are read with an explicit schema in the file's own column order,
never with schema inference, and a value that does not parse fails the whole
load (``FAILFAST``).  Stored tables are Parquet.  The fact table is stored in
ranges of gene and sample, so a panel query's ``gene IN (...)`` filter can skip
most files and row groups by their min/max statistics, and a task sees few genes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.sources.cohort import Cohort, conform

# CSV dialect.  A NULL is an empty unquoted field and an empty string is a
# quoted "" field; quotes inside values are doubled; leading and trailing
# spaces are kept.  On read, the NULL marker is set to a character that never
# occurs, so that only truly empty fields become NULL and "" stays "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}

# Column order of each delivery file (the expression file carries gene first).
FILE_SCHEMAS = {
    "gene_expression": schemas.GENE_EXPRESSION_FILE,
    "phenotype": schemas.PHENOTYPE,
    "survival": schemas.SURVIVAL,
    "gene_map": schemas.GENE_MAP,
    "survival_updates": schemas.SURVIVAL_UPDATES,
}
# Columns of the downloaded CSV files; measurements come without batch and load time.
DOWNLOAD_SCHEMAS = {
    "gene_expression": T.StructType(schemas.GENE_EXPRESSION_FILE.fields[:3]),
    "phenotype": schemas.PHENOTYPE,
    "survival": schemas.SURVIVAL,
    "gene_map": schemas.GENE_MAP,
}


def read_delivery(spark: SparkSession, path: str, table: str, fmt: str = "csv", multiline: bool = False) -> DataFrame:
    """Read one delivery of ``table`` with its declared file schema.

    ``fmt`` is ``csv`` (header line, fail on any unparseable value) or
    ``parquet``.  Single-line CSV stays splittable across tasks; set
    ``multiline`` only for files with line breaks inside quoted values.
    """
    schema = FILE_SCHEMAS[table]
    if fmt == "csv":
        return spark.read.options(**CSV_READ_OPTIONS, multiLine=str(multiline).lower()).schema(schema).csv(path)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema)
    raise ValueError(f"unsupported delivery format {fmt!r}")


def store_table(df: DataFrame, table: str, path: str, mode: str = "append") -> DataFrame:
    """Write ``df`` as the typed table ``table`` (table column order) and read it back.

    Writing touches every column, so a value that does not parse fails here
    even if no later query reads its column.
    """
    typed = conform(df, schemas.TABLES[table])
    if table == "gene_expression":
        typed = typed.repartitionByRange("gene", "patient_id").sortWithinPartitions("gene", "patient_id")
    typed.write.mode(mode).parquet(path)
    return typed.sparkSession.read.parquet(path)


def load_table(spark: SparkSession, source: str, table: str, store_path: str, fmt: str = "csv",
               mode: str = "append", multiline: bool = False) -> DataFrame:
    """Load a delivery of ``table`` into the store at ``store_path``; a repeated load appends.

    Set ``multiline`` for CSV files with line breaks inside quoted values; each is then read by one task.
    """
    return store_table(read_delivery(spark, source, table, fmt, multiline), table, store_path, mode)


def load_cohort_csv(spark: SparkSession, folder: str, store_dir: str) -> DataFrame:
    """Load ``<folder>/<table>`` for all four tables from CSV and report what each loaded column holds.

    The files have the columns of ``DOWNLOAD_SCHEMAS``.  Values may hold line breaks, so a file is
    read by one task: deliver large tables as many files.  A value that does not parse fails its table's load and
    stores nothing of it; a repeated load appends.  Measurements are stored with NULL as batch and load time.

    One row per table and delivered column: ``row_count`` of the stored table, ``null_count``, and
    ``distinct_count`` of the values that are not NULL.
    """
    reports = []
    for table, schema in DOWNLOAD_SCHEMAS.items():
        rows = spark.read.options(**CSV_READ_OPTIONS, multiLine="true", lineSep="\n").schema(schema).csv(f"{folder}/{table}")
        missing = [f for f in schemas.TABLES[table].fields if f.name not in schema.names]
        rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
        reports.append(_column_report(store_table(rows, table, f"{store_dir}/{table}"), table, schema.names))
    return reduce(DataFrame.unionByName, reports)


def _column_report(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    counts = [F.struct(F.count(c).alias("filled"), F.count_distinct(c).alias("distinct")).alias(c) for c in columns]
    named = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("of")) for c in columns]
    one = df.agg(F.count(F.lit(1)).alias("row_count"), *counts).select("row_count", F.inline(F.array(*named)))
    return one.select(
        F.lit(table).alias("table_name"),
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("of.filled")).alias("null_count"),
        F.col("of.distinct").alias("distinct_count"),
    )


def store_cohort(c: Cohort, store_dir: str, mode: str = "append") -> tuple[Cohort, DataFrame]:
    """Write the four typed tables under ``store_dir`` and register them as views.

    Returns the stored cohort and one row per table with the number of rows
    now stored (``table_name, row_count``).  Append mode adds to what is
    stored; overwrite mode replaces it.
    """
    spark = c.spark
    stored = {}
    for name in ("gene_expression", "phenotype", "survival", "gene_map"):
        df = store_table(getattr(c, name), name, f"{store_dir}/{name}", mode)
        df.createOrReplaceTempView(name)
        stored[name] = df
    counts = None
    for name, df in stored.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast(T.LongType())
        )
        counts = one if counts is None else counts.unionByName(one)
    return Cohort(**stored, survival_updates=c.survival_updates), counts


def result_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a result as a header CSV folder and read it back with the same schema."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return df.sparkSession.read.options(**CSV_READ_OPTIONS, multiLine="true").schema(df.schema).csv(path)
