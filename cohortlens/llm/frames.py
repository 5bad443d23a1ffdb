"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder; any file system that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage through the shared checkpoint folder, which survives lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_key(text: Column) -> Column:
    """A 64-bit key of a text.

    Together with the document id it tells apart rows that repeat an id with
    another text, without carrying the text itself through a shuffle.
    """
    return F.xxhash64(text)
