"""The value that best separates long from short survival, with a p-value that allows for having tried every value.

Each subject gets a log-rank score: 1 for a death, less the hazard it has lived through.  The test statistic of a cut is the sum of the
scores on one side, so running sums give those of all cuts at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERMUTATIONS = 2000
#: Larger groups are compared at so many places.  Sums of that many scores are as good as normally distributed.
CELLS = 2048


@cache
def _large_group_orders() -> np.ndarray:
    """The size of the statistic at each of ``CELLS`` places (rows) in random orders of a large group, which serve all such groups."""
    walk = np.random.default_rng(0).normal(size=(CELLS, PERMUTATIONS))
    np.cumsum(walk, axis=0, out=walk)
    share = np.arange(1, CELLS)[:, None] / CELLS
    return np.abs((walk[:-1] - share * walk[-1]) / np.sqrt(CELLS * share * (1 - share)))


def reached_by_chance(scores: np.ndarray | None, size: int, cells: np.ndarray, observed: float, rng: np.random.Generator) -> float:
    """The share of random orders of the subjects in which some cut reaches the ``observed`` statistic.

    ``cells`` are the places of the cuts: how many subjects lie below or, in groups above ``CELLS``, which share of ``CELLS``.
    """
    if scores is None:
        return float((np.round(_large_group_orders()[cells - 1].max(axis=0), 9) >= observed).mean())
    reached, share = 0, cells / size
    batch = max(1, 2**20 // size)
    for start in range(0, PERMUTATIONS, batch):
        rows = min(batch, PERMUTATIONS - start)
        walk = np.cumsum(rng.permuted(np.tile(scores, (rows, 1)), axis=1), axis=1)
        sums = walk[:, cells - 1] * np.sqrt((size - 1) / size / (scores @ scores))
        most = np.abs(sums / np.sqrt(share * (1 - share))).max(axis=1)
        reached += int((np.round(most, 9) >= observed).sum())
    return reached / PERMUTATIONS


@F.pandas_udf(T.DoubleType())
def _p_value(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    """From the group's name, size, cuts, statistic, and its deaths and other ends per hazard."""
    for names, sizes, cuts, statistics, ends in parts:
        found = []
        for name, size, cells, z, rows in zip(names, sizes, cuts, statistics, ends):
            if pd.isna(z):
                found.append(None)
                continue
            scores = None
            if size <= CELLS:
                hazard, died, left = np.array([[r["hazard"], r["died"], r["left"]] for r in rows], float).T
                scores = np.concatenate([np.repeat(1 - hazard, died.astype(int)), np.repeat(-hazard, left.astype(int))])
            rng = np.random.default_rng(zlib.crc32(str(name).encode()))
            found.append(reached_by_chance(scores, size, np.unique(np.asarray(cells)), abs(z), rng))
        yield pd.Series(found, dtype="float64")


def best_cutpoints(df: DataFrame, by: str, value: str, time: str = "survival_time", status: str = "survival_status") -> DataFrame:
    """For every ``by``: ``subject_count``, ``cut_point``, ``low_count``, ``z_score`` and ``p_value``.

    A cut is a value with at least a tenth of the subjects at or below it and a tenth above.  ``cut_point`` has the largest |z|, the smallest value
    if several do; ``low_count`` subjects lie at or below it, and ``z_score`` is positive if more of those above die.  ``p_value`` is the chance that the best
    cut does as well when values are dealt to the subjects at random.  The four are NULL without a cut or if all scores are 0.
    """
    rows = df.select(F.col(by).alias("g"), F.col(value).alias("x"), F.col(time).alias("t"), (F.col(status) == 1).cast("int").alias("dead"))
    later_first = Window.partitionBy("g").orderBy(F.desc("t"))
    earlier_first = Window.partitionBy("g").orderBy("t")
    times = rows.groupBy("g", "t").agg(F.sum("dead").alias("died"), F.count(F.lit(1)).alias("n")).withColumn("at_risk", F.sum("n").over(later_first))
    times = times.select("g", "t", "died", (F.col("n") - F.col("died")).alias("left"), F.sum(F.col("died") / F.col("at_risk")).over(earlier_first).alias("hazard"))
    score = F.col("dead") - F.col("hazard")
    values = rows.join(times.select("g", "t", "hazard"), ["g", "t"]).groupBy("g", "x").agg(F.count(F.lit(1)).alias("k"), F.sum(score).alias("s"))
    groups = times.groupBy("g").agg(
        F.sum(F.col("died") + F.col("left")).alias("n"),
        F.sum(F.col("died") * (1 - F.col("hazard")) ** 2 + F.col("left") * F.col("hazard") ** 2).alias("q"),
        F.collect_list(F.struct("hazard", "died", "left")).alias("ends"),
    )
    rising = Window.partitionBy("g").orderBy("x")
    cuts = values.select("g", "x", F.sum("k").over(rising).alias("m"), F.sum("s").over(rising).alias("low"))
    cuts = cuts.join(groups.select("g", "n", "q"), "g").where("q > 0 AND m < n AND 10 * m >= n AND 10 * (n - m) >= n")
    m, n = F.col("m"), F.col("n")
    z = F.round(-F.col("low") / F.sqrt(F.col("q") * m * (n - m) / (n * (n - 1))), 9).alias("z")
    cell = F.when(n <= CELLS, m).otherwise(F.greatest(F.floor(m * CELLS / n), F.lit(1))).cast("int")
    best = cuts.select("g", "x", "m", z, cell.alias("cell")).groupBy("g").agg(
        F.max_by(F.struct("x", "m", "z"), F.struct(F.abs("z"), -F.col("x"))).alias("best"), F.collect_set("cell").alias("cells")
    )
    found = groups.join(best, "g", "left")
    return found.select(
        F.col("g").alias(by), F.col("n").alias("subject_count"), F.col("best.x").alias("cut_point"), F.col("best.m").alias("low_count"),
        F.col("best.z").alias("z_score"), _p_value("g", "n", "cells", "best.z", "ends").alias("p_value"),
    )
