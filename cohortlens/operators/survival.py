"""Survival statistics: Kaplan-Meier curves, log-rank test and Cox regression.

All three follow the same pattern: rows are first folded to one row per
(group, distinct time) with row and death counts (or weighted sums for Cox),
which is a partial-then-final aggregation over the samples.  Risk sets are
then running sums over that folded table, whose size is bounded by the number
of distinct survival times (whole days), not by the number of samples.  Only
fixed-size results (a few sums per group, a 3 x 3 matrix) reach the driver.

Status 1 is a death; status 0 is censored at its time.  Rows with a NULL or
negative time, or a status other than 0 or 1, are not usable and are dropped
by :func:`usable`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.ranking import materialize
from cohortlens.session import settings, shuffle_partitions


def usable(df: DataFrame, time: str = "survival_time", status: str = "survival_status") -> DataFrame:
    """Rows with a time at least 0 and a status of 0 or 1."""
    return df.where(F.col(time).isNotNull() & (F.col(time) >= 0) & F.col(status).isin(0, 1))


def time_counts(df: DataFrame, group: str, time: str = "survival_time", status: str = "survival_status") -> DataFrame:
    """One row per (group, time): rows ``n`` and deaths ``d`` at that time."""
    return df.groupBy(group, time).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(status) == 1).alias("d")
    )


def kaplan_meier(df: DataFrame, group: str, time: str = "survival_time", status: str = "survival_status") -> DataFrame:
    """Kaplan-Meier estimate per group at each time with a death.

    Columns: group, ``time``, ``at_risk`` (rows with time >= t, those censored
    at t included), ``deaths`` and ``survival_probability``, the running
    product of (1 - deaths / at_risk).
    """
    counts = time_counts(df, group, time, status)
    later_first = Window.partitionBy(group).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("n").over(later_first)).where(F.col("d") > 0)
    earlier_first = Window.partitionBy(group).orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(
        group,
        F.col(time).cast("double").alias("time"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("d").cast("long").alias("deaths"),
        F.product(1 - F.col("d") / F.col("at_risk")).over(earlier_first).alias("survival_probability"),
    )


def km_median(df: DataFrame, group: str, time: str = "survival_time", status: str = "survival_status") -> DataFrame:
    """Per group: rows, deaths and the first event time where the KM curve is at most 0.5."""
    curve = kaplan_meier(df, group, time, status)
    # The running product of doubles may end a hair above a true one half.
    medians = curve.where(F.col("survival_probability") <= 0.5 * (1 + 1e-12)).groupBy(group).agg(
        F.min("time").alias("km_median_days")
    )
    counts = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("sample_count"), F.count_if(F.col(status) == 1).alias("deaths")
    )
    return counts.join(medians, group, "left").select(group, "sample_count", "deaths", "km_median_days")


def chi2_sf(x: float, df: int) -> float:
    """Upper-tail probability of the chi-square distribution with integer ``df``."""
    if x <= 0:
        return 1.0
    y = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for j in range(1, df // 2):
            term *= y / j
            total += term
        return math.exp(-y) * total
    total = math.erfc(math.sqrt(y))
    term = math.sqrt(y) * math.exp(-y) / math.gamma(1.5)
    for j in range(df // 2):
        total += term
        term *= y / (j + 1.5)
    return total


LOGRANK_SCHEMA = "groups int, chi_square double, df int, p_value double"


#: Death times whose covariance terms are summed in one matrix product.
TIMES_PER_BLOCK = 256


def _covariance_terms(rows: pd.DataFrame) -> pd.DataFrame:
    """The covariance of the groups' deaths, summed over the death times of one block."""
    times, at = np.unique(rows["time"], return_inverse=True)
    places, of = np.unique(rows["place"], return_inverse=True)
    share, weight = np.zeros((len(times), len(places))), np.zeros(len(times))
    share[at, of] = rows["share"]
    weight[at] = rows["weight"]
    sums = np.diag(weight @ share) - (share * weight[:, None]).T @ share
    a, b = np.meshgrid(places, places, indexing="ij")
    return pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "value": sums.ravel()})


def _logrank_row(k: int):
    """Solve for the test's single row; the excess deaths stand in column ``k`` of the covariance."""

    def solve(parts):
        sums = np.zeros((k, k + 1))
        for rows in parts:
            sums[rows["a"], rows["b"]] = rows["value"]
        if k < 2:
            yield pd.DataFrame({"groups": [k], "chi_square": [None], "df": [0], "p_value": [None]})
            return
        excess = sums[:-1, k]
        chi = float(excess @ np.linalg.pinv(sums[:-1, : k - 1]) @ excess)
        yield pd.DataFrame({"groups": [k], "chi_square": [chi], "df": [k - 1], "p_value": [chi2_sf(chi, k - 1)]})

    return solve


def logrank(df: DataFrame, group: str, time: str = "survival_time", status: str = "survival_status") -> DataFrame:
    """k-group log-rank test: one row ``groups, chi_square, df, p_value``.

    Groups are the distinct non-NULL labels present, however many and whatever
    their text.  Spark folds the rows to one count per group and distinct time.
    Risk sets are running sums within each group, and the covariance is summed
    in blocks of death times, side by side across tasks.  One task solves the
    k x k system that is left.
    """
    counts = time_counts(df, group, time, status).where(F.col(group).isNotNull())
    counts = materialize(counts.select(F.col(group).alias("label"), F.col(time).alias("time"), "n", "d"))
    groups = counts.select("label").distinct()
    groups = materialize(groups.select("label", (F.row_number().over(Window.orderBy("label")) - 1).alias("place")))
    k = groups.count()
    if not k:
        return df.sparkSession.createDataFrame([(0, None, 0, None)], LOGRANK_SCHEMA)

    latest = Window.orderBy(F.desc("time"))
    totals = counts.groupBy("time").agg(F.sum("n").alias("n"), F.sum("d").alias("all_d"))
    totals = totals.select("time", "all_d", F.sum("n").over(latest).alias("all_risk"), F.row_number().over(latest).alias("at"))
    deaths = materialize(totals.where("all_d > 0").withColumn("block", F.expr(f"at div {TIMES_PER_BLOCK}")))

    # Every group gets a row at every death time, as its risk set counts there without rows of its own too.
    own = counts.join(groups, "label").select("place", "time", "n", "d")
    every = groups.crossJoin(deaths).select("place", "time", F.lit(0).alias("n"), F.lit(0).alias("d"))
    points = own.unionByName(every).groupBy("place", "time").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    risk = F.sum("n").over(Window.partitionBy("place").orderBy(F.desc("time")))
    share = F.col("risk") / F.col("all_risk")
    weight = F.col("all_d") * F.try_divide(F.col("all_risk") - F.col("all_d"), F.col("all_risk") - 1)
    terms = materialize(
        points.withColumn("risk", risk).where("risk > 0").join(deaths, "time").select(
            "place", "time", "block", share.alias("share"), (F.col("d") - F.col("all_d") * share).alias("excess"),
            F.coalesce(weight, F.lit(0.0)).alias("weight"),
        )
    )
    covariance = terms.groupBy("block").applyInPandas(_covariance_terms, "a int, b int, value double")
    excess = terms.select(F.col("place").alias("a"), F.lit(k).alias("b"), F.col("excess").alias("value"))
    nothing = groups.select(F.col("place").alias("a"), F.lit(k).alias("b"), F.lit(0.0).alias("value"))
    sums = covariance.unionByName(excess).unionByName(nothing).groupBy("a", "b").agg(F.sum("value").alias("value"))
    return sums.repartition(1).mapInPandas(_logrank_row(k), LOGRANK_SCHEMA)


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """Two-sided normal tail probability of ``z`` (the chi-square tail with one degree of freedom)."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else float("nan")).astype("float64")


def logrank_two_groups(df: DataFrame, by: Sequence[str], group: str, first: str, second: str,
                       time: str = "survival_time", status: str = "survival_status") -> DataFrame:
    """Two-group log-rank test of ``first`` against ``second`` for every value of ``by``.

    One row per ``by`` value: row and death counts of each group, observed
    minus expected deaths of ``first``, the z statistic, its square (the
    chi-square with one degree of freedom) and the two-sided p-value.  Rows
    are folded to one per (``by``, distinct time) first; the risk sets are
    running sums over that table, partitioned by ``by``, so many tests run side
    by side across tasks and none of them gathers more than its distinct
    times in one place.  Rows outside the two groups are ignored.
    """
    rows = df.where(F.col(group).isin(first, second))
    one = F.col(group) == first
    dead = F.col(status) == 1
    counts = rows.groupBy(*by, time).agg(
        F.count_if(one).alias("n1"), F.count(F.lit(1)).alias("n"),
        F.count_if(one & dead).alias("d1"), F.count_if(dead).alias("d"),
    )
    later_first = Window.partitionBy(*by).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    risk = counts.select(
        *by, "n1", "n", "d1", "d",
        F.sum("n1").over(later_first).cast("double").alias("r1"),
        F.sum("n").over(later_first).cast("double").alias("r"),
    )
    share = F.col("r1") / F.col("r")
    d = F.col("d").cast("double")
    variance_term = F.when((F.col("d") > 0) & (F.col("r") > 1),
                           d * share * (1 - share) * (F.col("r") - d) / (F.col("r") - 1)).otherwise(0.0)
    tests = risk.groupBy(*by).agg(
        F.sum("n1").cast("long").alias(f"{first}_n"),
        (F.sum("n") - F.sum("n1")).cast("long").alias(f"{second}_n"),
        F.sum("d1").cast("long").alias(f"{first}_deaths"),
        (F.sum("d") - F.sum("d1")).cast("long").alias(f"{second}_deaths"),
        (F.sum("d1") - F.sum(F.when(F.col("d") > 0, d * share).otherwise(0.0))).alias("observed_minus_expected"),
        F.sum(variance_term).alias("_v"),
    )
    z = F.when(F.col("_v") > 0, F.col("observed_minus_expected") / F.sqrt("_v"))
    return (
        tests.withColumn("z_statistic", z)
        .withColumn("chi_square", F.col("z_statistic") * F.col("z_statistic"))
        .withColumn("p_value", F.when(F.col("z_statistic").isNotNull(), normal_two_sided_p(F.col("z_statistic"))))
        .drop("_v")
    )


def cox_breslow(
    spark: SparkSession,
    df: DataFrame,
    covariates: Sequence[str],
    time: str = "survival_time",
    status: str = "survival_status",
    max_iter: int = 50,
    tol: float = 1e-10,
) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Fit a Cox proportional hazards model by Newton-Raphson (Breslow ties).

    Returns (coefficients, standard errors, rows, events).  Both estimates are NaN if there is no single
    maximum, as without deaths or with covariates that depend on each other.  Covariates are
    centred on their means first; that leaves the coefficients and their
    errors unchanged but keeps exp(beta . x) in range.  Each iteration is one
    Spark aggregation over the rows folded by distinct time.
    """
    p = len(covariates)
    data = materialize(df.select(time, status, *covariates))
    first = data.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(status) == 1).alias("events"),
                     *[F.avg(c).alias(f"m{i}") for i, c in enumerate(covariates)]).first()
    n_rows, n_events = int(first["n"]), int(first["events"])
    means = [first[f"m{i}"] or 0.0 for i in range(p)]
    x = [F.col(c) - F.lit(m) for c, m in zip(covariates, means)]
    beta = np.zeros(p)

    def pieces(b: np.ndarray):
        eta = sum((x[i] * float(b[i]) for i in range(p)), F.lit(0.0))
        w = F.exp(eta)
        dead = F.col(status) == 1
        per_time = data.groupBy(time).agg(
            F.sum(w).alias("s0"),
            *[F.sum(w * x[i]).alias(f"s1_{i}") for i in range(p)],
            *[F.sum(w * x[i] * x[j]).alias(f"s2_{i}_{j}") for i in range(p) for j in range(i, p)],
            F.count_if(dead).alias("d"),
            *[F.sum(F.when(dead, x[i]).otherwise(0.0)).alias(f"sx_{i}") for i in range(p)],
            F.sum(F.when(dead, eta).otherwise(0.0)).alias("seta"),
        )
        later_first = Window.orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
        names = ["s0"] + [f"s1_{i}" for i in range(p)] + [f"s2_{i}_{j}" for i in range(p) for j in range(i, p)]
        risk = per_time.select("d", "seta", *[f"sx_{i}" for i in range(p)],
                               *[F.sum(c).over(later_first).alias("r" + c) for c in names]).where(F.col("d") > 0)
        dd = F.col("d").cast("double")
        aggs = [F.sum(F.col("seta") - dd * F.log("rs0")).alias("ll")]
        aggs += [F.sum(F.col(f"sx_{i}") - dd * F.col(f"rs1_{i}") / F.col("rs0")).alias(f"g{i}") for i in range(p)]
        for i in range(p):
            for j in range(i, p):
                aggs.append(F.sum(dd * (F.col(f"rs2_{i}_{j}") / F.col("rs0")
                                        - F.col(f"rs1_{i}") * F.col(f"rs1_{j}") / (F.col("rs0") * F.col("rs0"))))
                            .alias(f"h{i}_{j}"))
        r = risk.agg(*aggs).first()
        grad = np.array([r[f"g{i}"] or 0.0 for i in range(p)])
        info = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                info[i, j] = info[j, i] = r[f"h{i}_{j}"] or 0.0
        return (r["ll"] or 0.0), grad, info

    ll, grad, info = pieces(beta)
    scale = np.sqrt(np.maximum(np.diag(info), 0))
    if not scale.all() or np.linalg.eigvalsh(info / np.outer(scale, scale))[0] < 1e-10:
        return np.full(p, np.nan), np.full(p, np.nan), n_rows, n_events
    for _ in range(max_iter):
        step = np.linalg.solve(info, grad)
        new_beta = beta + step
        new_ll, new_grad, new_info = pieces(new_beta)
        halvings = 0
        while new_ll < ll - 1e-12 and halvings < 30:
            step /= 2
            new_beta = beta + step
            new_ll, new_grad, new_info = pieces(new_beta)
            halvings += 1
        beta, ll, grad, info = new_beta, new_ll, new_grad, new_info
        if np.max(np.abs(step)) < tol:
            break
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    return beta, se, n_rows, n_events


def stored_by_group(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` stored with each group in one task, so that grouping them by ``by`` and more needs no shuffle."""
    # An adaptive plan would forget by what the stored rows are dealt.
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(rows.repartition(shuffle_partitions(rows.sparkSession), by).sortWithinPartitions(by))


def cox_by_group(df: DataFrame, by: str, covariate: str, time: str = "survival_time", status: str = "survival_status",
                 tol: float = 1e-7) -> DataFrame:
    """Cox model of one covariate for every value of ``by``, all fitted in the same passes (Breslow ties).

    One row per group: ``by``, ``subject_count``, ``death_count``, ``coefficient`` and ``standard_error``.
    The estimates are NULL if the likelihood has no single finite maximum, that is unless some death has a
    covariate below the largest at risk and some death one above the smallest.

    Each pass is one Newton step for all unfinished groups, kept inside the bracket that earlier gradients
    leave, and passes go on until every group is done.  Rows are dealt to tasks by group once, so no pass shuffles them.
    They are folded to one per group and distinct time, and risk sets are running values over that table.  Nothing but the question whether groups are left reaches the driver.
    """
    rows = df.select(F.col(by).alias("g"), F.col(covariate).alias("x"), F.col(time).alias("t"), (F.col(status) == 1).alias("dead"))
    rows = stored_by_group(rows, "g")
    later_first = Window.partitionBy("g").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    groups = materialize(
        rows.groupBy("g").agg(F.count(F.lit(1)).alias("subject_count"), F.count_if("dead").alias("death_count"),
                              F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"))
    )
    died_at = F.when(F.col("dead"), F.col("x"))
    ranges = rows.groupBy("g", "t").agg(F.min("x").alias("low"), F.max("x").alias("high"),
                                        F.min(died_at).alias("low_dead"), F.max(died_at).alias("high_dead"))
    ranges = ranges.select("g", (F.col("low_dead") < F.max("high").over(later_first)).alias("below"),
                           (F.col("high_dead") > F.min("low").over(later_first)).alias("above"))
    solvable = ranges.groupBy("g").agg(F.bool_or("below").alias("below"), F.bool_or("above").alias("above")).where("below and above")
    z = ((F.col("x") - F.col("mean")) / F.col("sd")).alias("z")

    nothing = F.lit(None).cast("double")
    state = materialize(groups.join(solvable, "g").select("g", "mean", "sd", F.lit(0.0).alias("beta"), nothing.alias("low"), nothing.alias("high")))
    beta, finished = F.col("beta"), []
    while not state.isEmpty():
        w = F.exp(beta * F.col("z"))
        per_time = rows.join(state.select("g", "mean", "sd", "beta"), "g").select("g", "t", "dead", "beta", z).groupBy("g", "t").agg(
            F.sum(w).alias("s0"), F.sum(w * F.col("z")).alias("s1"), F.sum(w * F.col("z") * F.col("z")).alias("s2"),
            F.count_if("dead").alias("d"), F.sum(F.when(F.col("dead"), F.col("z")).otherwise(0.0)).alias("dz"),
        )
        risk = per_time.select("g", "d", "dz", *[F.sum(c).over(later_first).alias(c) for c in ("s0", "s1", "s2")])
        mean = F.col("s1") / F.col("s0")
        sums = risk.where("d > 0").groupBy("g").agg(
            F.sum(F.col("dz") - F.col("d") * mean).alias("gradient"),
            F.sum(F.col("d") * (F.col("s2") / F.col("s0") - mean * mean)).alias("info"),
        )
        reach = 1 + F.abs(beta)
        newton = beta + F.greatest(F.least(F.coalesce(F.try_divide("gradient", "info"), F.signum("gradient") * reach), reach), -reach)
        bracketed = state.join(sums, "g").withColumns({
            "low": F.when(F.col("gradient") > 0, beta).otherwise(F.col("low")),
            "high": F.when(F.col("gradient") < 0, beta).otherwise(F.col("high")),
            "next": newton,
        })
        outside = (F.col("next") <= F.col("low")) | (F.col("next") >= F.col("high"))
        middle = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("next"))
        best = F.when(outside & (F.col("gradient") != 0), middle).otherwise(F.col("next"))
        moved = materialize(bracketed.select("g", "mean", "sd", best.alias("beta"), "low", "high", "info", (F.abs(best - beta) < tol * reach).alias("done")))
        finished.append(moved.where("done").select("g", "beta", "info"))
        state = moved.where("not done").drop("info", "done")
    fits = reduce(DataFrame.unionByName, finished, state.withColumn("info", nothing).select("g", "beta", "info"))
    return groups.join(fits, "g", "left").select(
        F.col("g").alias(by), "subject_count", "death_count", (beta / F.col("sd")).alias("coefficient"),
        (1 / F.sqrt("info") / F.col("sd")).alias("standard_error"),
    )


def concordance(df: DataFrame, predictors: Sequence[str], time: str = "survival_time", status: str = "survival_status") -> DataFrame:
    """How well each predictor orders the rows by survival: ``predictor, subject_count, comparable_pairs, concordance``.

    A pair is comparable if one of the two died and the other has a later time, or the same time and
    is censored.  ``concordance`` is the share of these pairs in which the one who died has the higher
    value, equal values counting half; NULL without pairs.

    No pair is ever formed.  Distinct values get ascending integer keys.  Two different keys part at exactly one
    highest bit, so the pairs of each bit are counted among the rows that share all bits above it, folded to
    one row per distinct time.
    """
    long = df.select(F.col(time).alias("t"), (F.col(status) == 1).alias("dead"), F.inline(F.array(
        *[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("x")) for p in predictors])))
    folded = materialize(long.groupBy("predictor", "x", "t").agg(F.count_if("dead").alias("d"), F.count_if(~F.col("dead")).alias("c")))
    values = folded.select("predictor", "x").distinct().repartitionByRange("predictor", "x").sortWithinPartitions("predictor", "x")
    keys = materialize(values.withColumn("key", F.monotonically_increasing_id()))
    used = keys.agg(F.bit_or("key")).first()[0] or 0
    bits = F.array(*[F.lit(i) for i in range(-1, 63) if i < 0 or used >> i & 1])
    level = F.col("level")
    # Level -1 holds the ties: rows with all bits in common.
    spread = folded.join(keys, ["predictor", "x"]).withColumn("level", F.explode(bits)).select(
        "predictor", "t", "d", "c", "level",
        F.when(level < 0, F.col("key")).otherwise(F.expr("shiftright(shiftright(key, greatest(level, 0)), 1)")).alias("prefix"),
        F.when(level < 0, 0).otherwise(F.expr("shiftright(key, greatest(level, 0)) & 1")).alias("upper"),
    )
    up = F.col("upper") == 1
    at = spread.groupBy("predictor", "level", "prefix", "t").agg(*[
        F.coalesce(F.sum(F.when(side, F.col(n))), F.lit(0)).alias(n + name) for n in "dc" for side, name in ((up, "1"), (~up, "0"))
    ])
    later = Window.partitionBy("predictor", "level", "prefix").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, -1)

    def outlived(side: str) -> Column:
        return F.coalesce(F.sum(F.col("d" + side) + F.col("c" + side)).over(later), F.lit(0)) + F.col("c" + side)

    tie = level < 0
    pairs = at.select("predictor", "level", (F.col("d1") * outlived("0")).alias("higher"), (F.col("d0") * outlived("1")).alias("lower"),
                      F.when(tie, F.col("d0") * outlived("0")).otherwise(0).alias("equal"))
    totals = pairs.groupBy("predictor").agg(*[F.sum(n).alias(n) for n in ("higher", "lower", "equal")])
    counts = folded.groupBy("predictor").agg(F.sum(F.col("d") + F.col("c")).alias("subject_count"))
    names = df.sparkSession.createDataFrame([(p,) for p in predictors], "predictor string")
    every = F.coalesce(F.col("higher") + F.col("lower") + F.col("equal"), F.lit(0))
    return names.join(counts, "predictor", "left").join(totals, "predictor", "left").select(
        "predictor", F.coalesce("subject_count", F.lit(0)).alias("subject_count"), every.alias("comparable_pairs"),
        F.try_divide(F.col("higher") + F.col("equal") / 2, every.cast("double")).alias("concordance"),
    )
