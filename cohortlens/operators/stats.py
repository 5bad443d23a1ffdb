"""Aggregate statistics used by the analyses.

All are built-in aggregate functions with partial (map-side) aggregation.  The
exact median and percentiles (``percentile``) keep a map of distinct values to
counts per group, so their memory grows with the number of distinct values
(whole survival days, ages), not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_rate(status="survival_status") -> Column:
    """Rows with status 1 over all rows; NULL statuses stay in the denominator."""
    s = _col(status)
    return F.try_divide(F.count_if(s == 1).cast("double"), F.count(F.lit(1)).cast("double"))


def indicator_mean(status="survival_status") -> Column:
    """Mean of the status over rows where it is known."""
    return F.avg(_col(status).cast("double"))


def exact_median(x) -> Column:
    """Exact median, averaging the two middle values; NULLs ignored."""
    return F.percentile(_col(x), F.lit(0.5))


def five_numbers(x, prefix: str = "", suffix: str = "_survival") -> list[Column]:
    """Minimum, exact linearly interpolated quartiles and maximum of ``x``."""
    c = _col(x)
    return [
        F.min(c).alias(f"{prefix}min{suffix}"),
        F.percentile(c, F.lit(0.25)).alias(f"{prefix}q1{suffix}"),
        F.percentile(c, F.lit(0.5)).alias(f"{prefix}median{suffix}"),
        F.percentile(c, F.lit(0.75)).alias(f"{prefix}q3{suffix}"),
        F.max(c).alias(f"{prefix}max{suffix}"),
    ]


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, float | None, float | None]]:
    """Count, mean and sample standard deviation of each column over its non-NULL values.

    One pass over ``df``; the result is one small row per call, brought to the
    driver so that standardisation becomes a plain projection.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n_{c}"], row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def moments_table(df: DataFrame, markers: dict[str, str]) -> DataFrame:
    """One row per marker: ``marker, value_count, mean_value, sd_value``.

    ``markers`` maps a marker name to its column.  The aggregate runs as one
    pass over ``df``; the per-marker rows come from a stack of that single
    result row, so nothing is brought to the driver.
    """
    aggs = []
    for name, c in markers.items():
        aggs += [
            F.count(c).alias(f"n_{name}"),
            F.avg(c).alias(f"m_{name}"),
            F.stddev_samp(c).alias(f"s_{name}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("marker"),
                F.col(f"n_{name}").alias("value_count"),
                F.col(f"m_{name}").alias("mean_value"),
                F.col(f"s_{name}").alias("sd_value"),
            )
            for name in markers
        ]
    )
    return wide.select(F.inline(rows)).select(
        F.col("marker").cast(T.StringType()),
        F.col("value_count").cast(T.LongType()),
        F.col("mean_value").cast(T.DoubleType()),
        F.col("sd_value").cast(T.DoubleType()),
    )
