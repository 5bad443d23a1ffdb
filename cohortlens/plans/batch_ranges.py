"""Small stored summaries of every gene per delivery batch, which answer for any range of batches.

A summary holds a count and two mergeable sketches: the distinct samples and the distribution of the values.  Its size hardly grows with the
batch, so a range of batches is summarised without reading its measurements again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import annotate_genes

#: Size of the sketch of distinct samples: 2^14 registers, a standard error below 1 %.
SAMPLE_SKETCH = 14
#: Size of the sketch of values: ranks are off by about 0.4 % at most, and exact for genes with few values.
VALUE_SKETCH = 800


def store_batch_summaries(measurements: DataFrame, gene_map: DataFrame, path: str) -> None:
    """Store one summary per batch and gene symbol; batches that are already there are replaced whole.

    Each batch also gets a row without a symbol that holds its earliest load time, so a batch without usable values replaces its summaries too.
    """
    finite = measurements.where(F.abs("expression") < float("inf"))
    values = annotate_genes(finite, gene_map, columns=["batch_id", "patient_id", "expression"]).where("gene_name IS NOT NULL")
    summaries = values.groupBy("batch_id", "gene_name").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.hll_sketch_agg("patient_id", SAMPLE_SKETCH).alias("samples"),
        F.kll_sketch_agg_double("expression", VALUE_SKETCH).alias("values"),
    )
    batches = measurements.groupBy("batch_id").agg(F.min("loaded_at").alias("first_loaded_at"))
    rows = summaries.unionByName(batches, allowMissingColumns=True).repartitionByRange("batch_id", "gene_name")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def stored_batches(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id`` and ``first_loaded_at`` of every batch with stored summaries."""
    return spark.read.parquet(path).where("gene_name IS NULL").select("batch_id", "first_loaded_at")


def range_summaries(path: str, ranges: DataFrame) -> DataFrame:
    """Count, distinct samples and median of every gene in each range of batches, from the stored summaries alone.

    ``ranges`` has a ``batch_id`` for every batch of a range, and columns that name the range.  Ranges may overlap.
    """
    names = [c for c in ranges.columns if c != "batch_id"]
    stored = ranges.sparkSession.read.parquet(path).where("gene_name IS NOT NULL").drop("first_loaded_at")
    return stored.join(ranges, "batch_id").groupBy(*names, "gene_name").agg(
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("samples")).alias("sample_count"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("values"), F.lit(0.5)).alias("median_expression"),
    )


def quarter_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries per calendar quarter (UTC); a batch belongs to the quarter of its earliest load."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_loaded_at") / 86_400_000_000).cast("int"))
    return range_summaries(path, stored_batches(spark, path).select("batch_id", F.trunc(day, "quarter").alias("quarter")))
