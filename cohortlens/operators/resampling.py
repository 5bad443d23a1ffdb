"""How far an estimate varies with the people in the cohort: a Poisson bootstrap.

In each replicate every person gets a weight from the Poisson distribution with mean 1, and all their rows count that many
times.  The weight follows from a hash of the person and the replicate.  So neither the order of the rows nor how they are spread over
tasks changes a result, and a person's rows need not meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Enough for the ends of a 95 % interval to lie within about half a percentage point of their place.
REPLICATES = 2000


#: A weight is the number of these that a draw exceeds.
BOUNDS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
#: People whose weights are drawn at a time.
PEOPLE = 256


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def poisson_weights(people: np.ndarray, replicates: int) -> np.ndarray:
    """A draw from the Poisson distribution with mean 1 for each person and replicate (people x replicates + 1).

    Replicate 0 is the cohort as it is.  Draws come from xxHash64 of the person's key and the replicate's number.
    """
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def mixed(h: np.ndarray) -> np.ndarray:
        h = (h ^ h >> np.uint64(33)) * p2
        h = (h ^ h >> np.uint64(29)) * p3
        return h ^ h >> np.uint64(32)

    with np.errstate(over="ignore"):
        seed = mixed(_turned(np.uint64(42) + p5 + np.uint64(8) ^ _turned(people.astype(np.int64).view(np.uint64) * p2, 31) * p1, 27) * p1 + p4)
        place = np.arange(replicates + 1, dtype=np.uint64) * p1
        draws = mixed(_turned((seed + p5 + np.uint64(4))[:, None] ^ place, 23) * p2 + p3).view(np.int64) / 2.0**64 + 0.5
    weights = np.zeros(draws.shape, np.int64)
    for bound in BOUNDS:
        above = draws > bound
        if not above.any():
            break
        weights += above
    weights[:, 0] = 1
    return weights


def bootstrap_intervals(rows: DataFrame, by: Sequence[str], person: str, value: str, median: bool, replicates: int = REPLICATES) -> DataFrame:
    """``by, estimate, low, high``: the median or mean of ``value`` per group, with its 95 % interval.

    Rows without a value count for nothing but keep their group in the result.  Replicates in which a group has no value are
    ignored.  Rows are folded per person and value first.  Each task then adds up the weights of all replicates per value, so
    no row per person and replicate is ever made.
    """
    folded = rows.groupBy(*by, F.xxhash64(person).alias("person"), F.col(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    if median:  # Many values with few people each; rates have few values, which many tasks add up.
        folded = folded.repartition(*by, "value")
    cell = [*by, "value"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PEOPLE):
                part = batch.slice(start, PEOPLE)
                weights = poisson_weights(part.column("person").to_numpy(), replicates) * part.column("n").to_numpy()[:, None]
                keys = part.column("cell").to_numpy()
                firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                sums = np.add.reduceat(weights, firsts, axis=0)
                ends = pa.array(np.arange(len(firsts) + 1) * (replicates + 1), pa.int32())
                yield part.select(cell).take(pa.array(firsts)).append_column("weights", pa.ListArray.from_arrays(ends, pa.array(sums.ravel())))

    schema = T.StructType([*folded.select(cell).schema.fields, T.StructField("weights", T.ArrayType(T.LongType()))])
    sums = folded.withColumn("cell", F.xxhash64(*cell)).sortWithinPartitions("cell").mapInArrow(add_up, schema)
    drawn = sums.select(*cell, F.posexplode("weights").alias("replicate", "weight")).where("weight > 0")
    cells = drawn.groupBy(*by, "replicate", "value").agg(F.sum("weight").alias("weight"))
    if median:
        figure = F.percentile("value", F.lit(0.5), F.col("weight"))
    else:
        figure = F.try_divide(F.sum(F.col("value") * F.col("weight")), F.sum(F.when(F.col("value").isNotNull(), F.col("weight"))).cast("double"))
    found = cells.groupBy(*by, "replicate").agg(figure.alias("figure"))
    resampled = F.when(F.col("replicate") > 0, F.col("figure"))
    ends = found.groupBy(*by).agg(
        F.max(F.when(F.col("replicate") == 0, F.col("figure"))).alias("estimate"),
        *[F.percentile(resampled, F.lit(share)).alias(name) for name, share in (("low", 0.025), ("high", 0.975))],
    )
    return ends.select(*by, "estimate", *[F.when(F.col("estimate").isNotNull(), F.col(end)).alias(end) for end in ("low", "high")])
