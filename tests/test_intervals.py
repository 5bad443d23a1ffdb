"""Bootstrap intervals against resampling in numpy and on simulated cohorts."""

from collections import defaultdict

import numpy as np
import pytest

from cohortlens.operators.resampling import BOUNDS, bootstrap_intervals, poisson_weights
from cohortlens.plans import jobs

from compare import duckdb_frame
from test_cohort_questions import DATASETS
from test_estimates import STAGE


def weighted_median(values, weights):
    order = np.argsort(values)
    values, ends = values[order], np.cumsum(weights[order])
    half = ends[-1] / 2
    return (values[np.searchsorted(ends, half)] + values[np.searchsorted(ends, half, side="right")]) / 2


def place(draws, value):
    """The share of draws below the value, and that up to it."""
    return (draws < value - 1e-9).mean(), (draws <= value + 1e-9).mean()


@DATASETS
def test_reported_figures_and_their_intervals(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    rows = jobs.outcome_intervals(spark, data_dir).collect()
    got = {(r["report"], r["group_name"]): r for r in rows}
    assert len(got) == len(rows)
    wanted = {}
    for report, figure in [("median_survival_by_stage", "avg_survival_days"), ("median_survival_by_phenotype", "median_survival"),
                           ("mortality_by_phenotype", "mortality_rate"), ("immune_state_outcomes", "mortality_rate")]:
        wanted |= {(report, r[0]): r[figure] for r in getattr(jobs, report)(spark, data_dir).collect()}
    assert got.keys() == wanted.keys()
    for key, figure in wanted.items():
        assert got[key]["estimate"] == (figure if figure is None else pytest.approx(figure, rel=1e-12))
        assert (got[key]["low"] is None) == (got[key]["high"] is None) == (figure is None)
    people = defaultdict(lambda: defaultdict(list))
    for stage, person, days in duckdb_frame(f"""SELECT {STAGE}, substr(patient_id, 1, 12), survival_time FROM phenotype JOIN survival USING (patient_id)
            WHERE cancer_stage <> '' AND survival_time IS NOT NULL""", data_dir).rows:
        people[stage][person].append(days)
    rng = np.random.default_rng(2)
    for stage, held in people.items():
        values = np.concatenate(list(held.values()))
        owner = np.repeat(np.arange(len(held)), [len(v) for v in held.values()])
        draws = np.array([weighted_median(values, w[owner]) for w in rng.poisson(1, (3000, len(held))) if w.any()])
        low, high = (place(draws, got["median_survival_by_stage", stage][end]) for end in ("low", "high"))
        assert low[0] <= 0.04 and low[1] >= 0.01 and high[0] <= 0.99 and high[1] >= 0.96, stage


def test_intervals_cover_the_truth_of_simulated_cohorts(spark):
    rng = np.random.default_rng(5)
    rows = [(c, f"person {p}", float(x)) for c in range(150) for p, x in enumerate(rng.normal(10, 3, 60))]
    rows += [(c, p, x + rng.normal()) for c, p, x in rows if p.endswith("7")]
    df = spark.createDataFrame(rows, "cohort int, person string, days double")
    for median in (True, False):
        found = bootstrap_intervals(df, ["cohort"], "person", "days", median, replicates=300).collect()
        assert 0.88 <= np.mean([r["low"] <= 10 <= r["high"] for r in found]) <= 0.99
    again = bootstrap_intervals(df.repartition(5, "days"), ["cohort"], "person", "days", False, replicates=300)
    assert [(r[0], pytest.approx(r[2])) for r in sorted(found)] == [(r[0], r[2]) for r in sorted(again.collect())]


def test_weights_follow_from_the_person_and_the_replicate(spark):
    people = np.array([5, -7, 2**62, -(2**63)], np.int64)
    weights = poisson_weights(people, 4000)
    assert (weights[:, 0] == 1).all() and weights.mean() == pytest.approx(1, abs=0.05) and weights.var() == pytest.approx(1, abs=0.08)
    keys = spark.createDataFrame([(int(p),) for p in people], "person long").selectExpr("person", "explode(sequence(1, 50)) AS replicate")
    for person, replicate, key in keys.selectExpr("*", "xxhash64(person, replicate)").collect():
        assert weights[people == person, replicate] == (key / 2.0**64 + 0.5 > BOUNDS).sum()
