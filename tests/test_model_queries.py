"""Cox model queries equal a numpy Newton-Raphson fit over the same rows."""

from collections import defaultdict

import numpy as np
import pytest

from cohortlens.operators.survival import cox_breslow
from cohortlens.plans import jobs, outcomes
from cohortlens.sources.cohort import Cohort

from compare import duckdb_frame
from test_immune_queries import cohort
from test_operators import brute_cox

SIGNATURES = ["immune_activation_strength", "immune_checkpoint_suppression_strength", "immune_exhaustion_pressure"]


def profiles(data_dir):
    """(outcome, signature means, state) of the rows with a usable time and status."""
    return [(r, b[:3], b[3]) for r, b in cohort(data_dir).balance.items() if r[1] is not None and r[1] >= 0 and r[2] in (0, 1)]


def complete(values):
    return all(v is not None and v == v for v in values)


def fit(rows, n_covariates):
    data = np.array(rows, dtype=float)
    t, s, x = data[:, 0], data[:, 1].astype(int), data[:, 2:2 + n_covariates]
    return brute_cox(t, s, x - x.mean(axis=0))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_cox_signature_model_matches_numpy(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    rows = [(*r[1:], *means) for r, means, _ in profiles(data_dir) if complete(means)]
    beta, se = fit(rows, 3)
    got = {r["term"]: r for r in jobs.cox_signature_model(spark, data_dir).collect()}
    for i, term in enumerate(SIGNATURES):
        assert got[term]["n_rows"] == len(rows)
        np.testing.assert_allclose(got[term]["coefficient"], beta[i], rtol=1e-6, atol=1e-9)
        np.testing.assert_allclose(got[term]["standard_error"], se[i], rtol=1e-6)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_cox_stage_adjusted_signatures_matches_numpy(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    terms = [*SIGNATURES, "age", "stage_rank"]
    ranks = {"Stage I": 1, "Stage IA": 1, "Stage IB": 1, "Stage II": 2, "Stage IIA": 2, "Stage IIB": 2,
             "Stage III": 3, "Stage IIIA": 3, "Stage IIIB": 3, "Stage IV": 4}
    clinical = defaultdict(list)
    for sample, age, stage in duckdb_frame("SELECT patient_id, age, cancer_stage FROM phenotype", data_dir).rows:
        clinical[sample].append((age and float(age), ranks.get(stage)))
    rows = [(*r[1:], *means, *more) for r, means, _ in profiles(data_dir) for more in clinical[r[0]] if complete([*means, *more])]
    beta, se = fit(rows, len(terms))
    got = {r["term"]: r for r in jobs.cox_stage_adjusted_signatures(spark, data_dir).collect()}
    for i, term in enumerate(terms):
        assert got[term]["n_rows"] == len(rows)
        np.testing.assert_allclose(got[term]["coefficient"], beta[i], rtol=1e-6, atol=1e-9)
        np.testing.assert_allclose(got[term]["standard_error"], se[i], rtol=1e-6)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_cox_immune_state_hazards_matches_numpy(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    rows = [(*r[1:], state) for r, _, state in profiles(data_dir)]
    dying = {r[2] for r in rows if r[1] == 1}
    assert "balanced_immune_state" in dying
    rows = [r for r in rows if r[2] in dying]
    states = sorted(dying - {"balanced_immune_state"})
    design = [(t, s, *[1.0 if state == x else 0.0 for x in states]) for t, s, state in rows]
    beta, se = fit(design, len(states))
    got = {r["term"]: r for r in jobs.cox_immune_state_hazards(spark, data_dir).collect()}
    assert sorted(got) == states
    for i, term in enumerate(states):
        np.testing.assert_allclose(got[term]["coefficient"], beta[i], rtol=1e-6, atol=1e-9)
        np.testing.assert_allclose(got[term]["hazard_ratio"], np.exp(beta[i]), rtol=1e-6)
        np.testing.assert_allclose(got[term]["standard_error"], se[i], rtol=1e-6)


def test_models_of_an_empty_cohort(spark, odd):
    c = Cohort.from_parquet(spark, odd)
    empty = Cohort(*(df.limit(0) for df in (c.gene_expression, c.phenotype, c.survival, c.gene_map)))
    for model in (outcomes.cox_signature_model, outcomes.cox_stage_adjusted_signatures, outcomes.mortality_classifier):
        rows = model(empty).collect()
        assert rows and all(r["coefficient"] is None and r["n_rows"] == 0 for r in rows)
    assert not outcomes.kmeans_signature_clusters(empty).collect()


def test_cox_model_of_dependent_covariates_has_no_estimates(spark):
    df = spark.createDataFrame([(float(i % 7), i % 2, float(i % 5), 2.0 * (i % 5)) for i in range(40)], "survival_time double, survival_status int, a double, b double")
    beta, error, rows, events = cox_breslow(spark, df, ["a", "b"])
    assert np.isnan([beta, error]).all() and (rows, events) == (40, 20)
