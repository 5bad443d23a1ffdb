"""Building blocks checked against brute-force versions on small built rows.

The rows below are made up for the tests.  They include ties, censoring at a
death time, NULL and negative times, unknown statuses and one value shared by a
third of the rows.
"""

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import ranking, survival
from cohortlens.operators.models import logistic_fit
from cohortlens.sources.merge import survival_upsert


def brute_ntile(values, k):
    """NTILE(k) of already ordered values: the first n mod k tiles hold one row more."""
    n = len(values)
    q, m = divmod(n, k)
    tiles = []
    for t in range(1, k + 1):
        tiles.extend([t] * (q + 1 if t <= m else q))
    return tiles


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_equal_rows_share_the_position_of_the_first(spark, groups):
    rows = [(f"g{i % 3}" if i % 3 else None, None if i % 11 == 0 else float(i % 7), i) for i in range(200)]
    rows += [("g1", -0.0, 200), ("g1", float("nan"), 201), ("g1", float("nan"), 202)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    order = [F.col(c) for c in ("g", "v") if c not in groups]
    sums = [F.count("*").alias("k"), F.sum("w").alias("w")]
    got = ranking.numbered_rows(df, order, groups, 4, "first", "rows", equal=sums, keep=["v"] if groups else ["g", "v"])
    assert got.columns == ["g", "v", "k", "w", "first", "rows"]

    def place(row):
        return (row[0] or "", -math.inf if row[1] is None else math.inf if math.isnan(row[1]) else row[1] + 0.0)

    want = {}
    for key in {place(r) for r in rows}:
        among = [r for r in rows if not groups or place(r)[0] == key[0]]
        same = [r[2] for r in rows if place(r) == key]
        want[key] = (len(same), sum(same), 1 + sum(place(r) < key for r in among), len(among))
    assert {place(r): tuple(r)[2:] for r in got.collect()} == want


@pytest.mark.parametrize("n,k", [(1, 3), (2, 3), (7, 3), (30, 4), (301, 10)])
def test_ntile_matches_brute_force(spark, n, k):
    rng = random.Random(n * 31 + k)
    rows = []
    for i in range(n):
        # a third of the rows share one value; some values are NULL
        v = 5.0 if i % 3 == 0 else (None if i % 11 == 0 else rng.uniform(-10, 10))
        rows.append((f"id{i:04d}", v))
    df = spark.createDataFrame(rows, "id string, v double")
    got = ranking.ntile(df, k, [F.col("v").asc_nulls_last(), F.col("id")], "tile", num_partitions=4)
    got = {r["id"]: r["tile"] for r in got.collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0.0, r[0]))
    expected = dict(zip([r[0] for r in ordered], brute_ntile(ordered, k)))
    assert got == expected


def test_ntile_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"id{i:04d}", ["a", "b", None][i % 3] if i < 200 else "a", float(rng.randint(0, 20)))
            for i in range(260)]
    df = spark.createDataFrame(rows, "id string, g string, v double")
    got = ranking.ntile(df, 4, [F.col("v").desc(), F.col("id")], "tile", partition_by=["g"], num_partitions=5)
    got = {r["id"]: r["tile"] for r in got.collect()}
    expected = {}
    for g in {"a", "b", None}:
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))
        expected.update(zip([r[0] for r in members], brute_ntile(members, 4)))
    assert got == expected


def test_ntile_columns_ranks_each_column_independently(spark):
    rows = [(f"s{i}", float(i), float(-i) if i % 4 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "patient_id string, x double, y double")
    got = ranking.ntile_columns(df, 3, {"tx": "x", "ty": "y"}, [F.col("patient_id")], ["patient_id"])
    got = {r["patient_id"]: (r["tx"], r["ty"]) for r in got.collect()}
    order_x = sorted(rows, key=lambda r: (r[1], r[0]))
    order_y = sorted(rows, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0.0, r[0]))
    tx = dict(zip([r[0] for r in order_x], brute_ntile(order_x, 3)))
    ty = dict(zip([r[0] for r in order_y], brute_ntile(order_y, 3)))
    assert got == {p: (tx[p], ty[p]) for p in tx}


def survival_rows(seed, n, groups):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        t = float(rng.randint(0, 40))
        s = 1 if rng.random() < 0.6 else 0
        rows.append((f"p{i}", groups[i % len(groups)], t, s))
    # odd rows: not usable for survival
    rows += [("bad1", groups[0], None, 1), ("bad2", groups[0], -3.0, 1), ("bad3", groups[-1], 5.0, 2),
             ("bad4", groups[-1], 6.0, None)]
    return rows


def survival_frame(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, g string, survival_time double, survival_status int")


def clean(rows):
    return [r for r in rows if r[2] is not None and r[2] >= 0 and r[3] in (0, 1)]


def test_kaplan_meier_matches_brute_force(spark):
    rows = survival_rows(1, 120, ["x", "y"])
    got = survival.kaplan_meier(survival.usable(survival_frame(spark, rows)), "g").collect()
    got = {(r["g"], r["time"]): (r["at_risk"], r["deaths"], r["survival_probability"]) for r in got}
    expected = {}
    for g in ("x", "y"):
        members = [r for r in clean(rows) if r[1] == g]
        s = 1.0
        for t in sorted({r[2] for r in members}):
            at_risk = sum(1 for r in members if r[2] >= t)
            deaths = sum(1 for r in members if r[2] == t and r[3] == 1)
            if deaths:
                s *= 1 - deaths / at_risk
                expected[(g, t)] = (at_risk, deaths, s)
    assert got.keys() == expected.keys()
    for key, (a, d, p) in expected.items():
        assert got[key][:2] == (a, d)
        assert math.isclose(got[key][2], p, rel_tol=1e-12)


def brute_logrank(rows, labels):
    times = sorted({r[2] for r in rows if r[3] == 1})
    k = len(labels)
    o_e = np.zeros(k)
    v = np.zeros((k, k))
    for t in times:
        r = np.array([sum(1 for x in rows if x[1] == g and x[2] >= t) for g in labels], dtype=float)
        d = np.array([sum(1 for x in rows if x[1] == g and x[2] == t and x[3] == 1) for g in labels], dtype=float)
        n, dt = r.sum(), d.sum()
        o_e += d - dt * r / n
        if n > 1:
            for a in range(k):
                for b in range(k):
                    v[a, b] += dt * (r[a] / n) * ((a == b) - r[b] / n) * (n - dt) / (n - 1)
    sub = list(range(k - 1))
    return float(o_e[sub] @ np.linalg.inv(v[np.ix_(sub, sub)]) @ o_e[sub])


@pytest.mark.parametrize("labels", [["x", "y"], ["a", "b", "c"]])
def test_logrank_matches_brute_force(spark, labels):
    rows = survival_rows(7, 150, labels)
    got = survival.logrank(survival.usable(survival_frame(spark, rows)), "g").first()
    expected = brute_logrank(clean(rows), labels)
    assert got["groups"] == len(labels) and got["df"] == len(labels) - 1
    assert math.isclose(got["chi_square"], expected, rel_tol=1e-9)
    assert math.isclose(got["p_value"], survival.chi2_sf(expected, len(labels) - 1), rel_tol=1e-12)


def test_logrank_with_one_group_has_no_statistic(spark):
    rows = survival_rows(2, 20, ["only"])
    got = survival.logrank(survival.usable(survival_frame(spark, rows)), "g").first()
    assert got["groups"] == 1 and got["chi_square"] is None and got["p_value"] is None


@pytest.mark.parametrize("x,df,p", [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05),
                                    (7.814727903251178, 3, 0.05), (0.0, 4, 1.0), (13.276704135987622, 4, 0.01)])
def test_chi2_upper_tail(x, df, p):
    assert math.isclose(survival.chi2_sf(x, df), p, rel_tol=1e-9)


def brute_cox(t, s, x, iters=60):
    """Newton-Raphson on the Breslow partial likelihood, written out in numpy."""
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        grad = np.zeros_like(beta)
        info = np.zeros((len(beta), len(beta)))
        w = np.exp(x @ beta)
        for tt in np.unique(t[s == 1]):
            risk = t >= tt
            dead = (t == tt) & (s == 1)
            s0 = w[risk].sum()
            s1 = (w[risk, None] * x[risk]).sum(axis=0)
            s2 = (w[risk, None, None] * x[risk, :, None] * x[risk, None, :]).sum(axis=0)
            dcount = dead.sum()
            grad += x[dead].sum(axis=0) - dcount * s1 / s0
            info += dcount * (s2 / s0 - np.outer(s1, s1) / s0**2)
        beta = beta + np.linalg.solve(info, grad)
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


def test_cox_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 200
    x = rng.normal(size=(n, 2))
    t = np.round(rng.exponential(20 * np.exp(-0.5 * x[:, 0] + 0.3 * x[:, 1]))).astype(float)
    s = (rng.random(n) < 0.7).astype(int)
    df = spark.createDataFrame(
        [(float(t[i]), int(s[i]), float(x[i, 0]), float(x[i, 1])) for i in range(n)],
        "survival_time double, survival_status int, a double, b double",
    )
    beta, se, rows, events = survival.cox_breslow(spark, df, ["a", "b"])
    exp_beta, exp_se = brute_cox(t, s, x - x.mean(axis=0))
    assert rows == n and events == int(s.sum())
    np.testing.assert_allclose(beta, exp_beta, rtol=1e-7)
    np.testing.assert_allclose(se, exp_se, rtol=1e-7)


def test_logistic_fit_matches_newton(spark):
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=(n, 2))
    p = 1 / (1 + np.exp(-(0.3 + 1.2 * x[:, 0] - 0.7 * x[:, 1])))
    y = (rng.random(n) < p).astype(float)
    df = spark.createDataFrame([(float(x[i, 0]), float(x[i, 1]), float(y[i])) for i in range(n)],
                               "a double, b double, y double")
    intercept, coef = logistic_fit(df, ["a", "b"], "y")
    design = np.column_stack([np.ones(n), x])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-(design @ beta)))
        beta = beta + np.linalg.solve(design.T @ (design * (mu * (1 - mu))[:, None]), design.T @ (y - mu))
    np.testing.assert_allclose([intercept, *coef], beta, rtol=1e-6, atol=1e-8)


def test_survival_upsert_keeps_latest_recorded_revision(spark):
    ts = datetime.datetime
    base = spark.createDataFrame(
        [("s1", 100.0, 0), ("s2", 50.0, 1), ("s3", 10.0, 0), (None, 1.0, 1), ("s1", 90.0, 0)],
        "patient_id string, survival_time double, survival_status int",
    )
    updates = spark.createDataFrame(
        [
            ("s1", 300.0, 1, ts(2020, 5, 1)),
            ("s1", 200.0, 0, ts(2020, 1, 1)),  # arrives later but is older
            ("s2", 70.0, 0, None),  # no record time: ignored
            ("s4", None, 1, ts(2021, 1, 1)),  # a sample seen only in revisions
            (None, 5.0, 1, ts(2021, 1, 1)),
        ],
        "patient_id string, survival_time double, survival_status int, recorded_at timestamp",
    )
    got = {r["patient_id"]: (r["survival_time"], r["survival_status"]) for r in survival_upsert(base, updates).collect()}
    assert got == {"s1": (300.0, 1), "s2": (50.0, 1), "s3": (10.0, 0), "s4": (None, 1)}
    again = survival_upsert(survival_upsert(base, updates), updates).collect()
    assert {r["patient_id"]: (r["survival_time"], r["survival_status"]) for r in again} == got


@pytest.mark.parametrize("k", [50, 120])
def test_logrank_takes_many_groups_with_any_label(spark, k):
    labels = [f"stage {i}. `note`" for i in range(k)]
    rows = [(f"s{i}", labels[i % k], float(i % 17), i % 3 % 2) for i in range(3 * k)]
    got = survival.logrank(survival.usable(survival_frame(spark, rows)), "g").first()
    assert (got["groups"], got["df"]) == (k, k - 1)
    assert 0 <= got["p_value"] <= 1
    if k == 50:
        assert math.isclose(got["chi_square"], brute_logrank(clean(rows), labels), rel_tol=1e-6)


def test_logrank_gathers_sums_only(spark, monkeypatch):
    rows = [(f"s{i}", "abc"[i * i % 7 % 3], float(i), i % 2) for i in range(1200)]
    frame = survival_frame(spark, rows)
    assert math.isclose(survival.logrank(frame, "g").first()["chi_square"], brute_logrank(rows, "abc"), rel_tol=1e-9)

    def count_rows(k):
        return lambda parts: [pd.DataFrame({"groups": [sum(map(len, parts))], "chi_square": [None], "df": [0], "p_value": [None]})]

    monkeypatch.setattr(survival, "_logrank_row", count_rows)
    assert survival.logrank(frame, "g").first()["groups"] == 3 * 3 + 3


def test_km_median_takes_the_first_time_at_one_half(spark):
    rows = [(f"s{day}", "g", float(day), 1) for day in range(1, 25)]
    got = survival.km_median(survival_frame(spark, rows), "g").first()
    assert got["km_median_days"] == 12.0


def test_rounding_keeps_nan(spark):
    from cohortlens.functions.scores import round_half_away

    values = spark.createDataFrame([(float("nan"),), (0.5005,), (-0.5005,), (None,)], "x double")
    got = [row[0] for row in values.select(round_half_away("x", 3)).collect()]
    assert math.isnan(got[0]) and got[1:] == [0.501, -0.501, None]
