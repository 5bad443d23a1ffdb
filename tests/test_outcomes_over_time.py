"""Outcomes as of each month against fresh runs on what was known then."""

import datetime

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import analyses, jobs
from cohortlens.sources.cohort import Cohort
from cohortlens.sources.merge import survival_upsert

from test_cohort_questions import DATASETS


def by_key(rows, width=1):
    return {tuple(r)[:width]: [pytest.approx(v, rel=1e-9, nan_ok=True) for v in tuple(r)[width:]] for r in rows}


@DATASETS
def test_each_month_equals_a_fresh_run(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    got = jobs.immune_outcomes_by_month(spark, data_dir)
    assert got.columns == ["month", "immune_state", "number_of_samples", "mean_survival_time", "mortality_rate"]
    rows, c = got.collect(), Cohort.from_parquet(spark, data_dir)
    first, last = c.survival_updates.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    months = [datetime.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    assert {r["month"] for r in rows} == set(months)
    for month, following in [(months[0], months[1]), (months[len(months) // 2], months[len(months) // 2 + 1]), (months[-1], None)]:
        known = c.survival_updates if following is None else c.survival_updates.where(F.col("recorded_at") < F.lit(str(following)).cast("timestamp"))
        fresh = analyses.immune_state_outcomes(c.with_survival(survival_upsert(c.survival, known))).collect()
        assert {r[1:2]: list(r[2:]) for r in map(tuple, rows) if r[0] == month} == by_key(fresh)


def test_no_revisions_give_no_months(spark, odd):
    c = Cohort.from_parquet(spark, odd)
    none = Cohort(c.gene_expression, c.phenotype, c.survival, c.gene_map, c.survival_updates.where("recorded_at is null"))
    assert not analyses.immune_outcomes_by_month(none).collect()
