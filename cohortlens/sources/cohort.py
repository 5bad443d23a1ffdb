"""The :class:`Cohort` bundle: the cohort tables as typed DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas


def conform(df: DataFrame, schema) -> DataFrame:
    """Select a schema's columns, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` with the columns and types of that table."""
    return conform(spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")), schemas.TABLES[name])


@dataclass(frozen=True)
class Cohort:
    """The four cohort tables (plus optional follow-up revisions).

    Analyses take a ``Cohort`` so that one consistent read of the tables can
    feed many of them.  Nothing is cached here: each analysis selects only the
    columns it needs, which Spark prunes down to the Parquet scan.
    """

    gene_expression: DataFrame
    phenotype: DataFrame
    survival: DataFrame
    gene_map: DataFrame
    survival_updates: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.gene_expression.sparkSession

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Cohort":
        """Read ``<data_dir>/<table>.parquet`` for each cohort table."""
        updates_path = os.path.join(data_dir, "survival_updates.parquet")
        updates = read_table(spark, data_dir, "survival_updates") if path_exists(spark, updates_path) else None
        return cls(
            gene_expression=read_table(spark, data_dir, "gene_expression"),
            phenotype=read_table(spark, data_dir, "phenotype"),
            survival=read_table(spark, data_dir, "survival"),
            gene_map=read_table(spark, data_dir, "gene_map"),
            survival_updates=updates,
        )

    def with_survival(self, survival: DataFrame) -> "Cohort":
        """The same cohort with another survival table (e.g. after merging revisions)."""
        return replace(self, survival=conform(survival, schemas.SURVIVAL))


def _locate(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, location = _locate(spark, path)
    return fs.exists(location)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    fs, location = _locate(spark, path)
    fs.delete(location, True)
