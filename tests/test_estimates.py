"""Estimates, models and multi-table runs against direct computation."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.operators import survival
from cohortlens.operators.survival import cox_by_group
from cohortlens.plans import jobs, reference_sql, reference_sql_names
from cohortlens.plans.runs import ANALYSIS_NAMES, read_once, standard_analyses
from cohortlens.sources.cohort import Cohort

from compare import Result, assert_same_rows, duckdb_frame
from test_immune_queries import QUERIES, cohort
from test_operators import brute_cox

SIGNATURES = ["immune_activation_strength", "immune_checkpoint_suppression_strength", "immune_exhaustion_pressure"]
STAGE = """CASE WHEN cancer_stage IN ('Stage I', 'Stage IA', 'Stage IB') THEN 'Stage I'
    WHEN cancer_stage IN ('Stage II', 'Stage IIA', 'Stage IIB') THEN 'Stage II'
    WHEN cancer_stage IN ('Stage IIIA', 'Stage IIIB') THEN 'Stage III' ELSE cancer_stage END"""
MAPPED = "gene_expression e JOIN gene_map m ON e.gene = m.gene_id"
DATASETS = pytest.mark.parametrize("dataset", ["sf001", "odd"])


def lists(rows):
    """Values per key, in ascending order, without NULL and NaN."""
    found = defaultdict(list)
    for key, value in rows:
        found[key] += [] if value is None or math.isnan(value) else [value]
    return {key: sorted(values) for key, values in found.items()}


def assert_rank(values, got, share):
    """``got`` is one of ``values``, within 1 % of the ranks (one at least) of the wanted rank."""
    if not values:
        assert got is None
        return
    target, slack = math.ceil(len(values) * share), max(1, 0.01 * len(values))
    first, last = bisect_left(values, got) + 1, bisect_right(values, got)
    assert first <= last and first - slack <= target <= last + slack


def assert_close_count(exact, got):
    assert abs(got - exact) <= (2 if exact < 40 else 0.05 * exact)


@DATASETS
def test_approximate_medians_and_people_per_stage(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    known = "cancer_stage IS NOT NULL AND cancer_stage <> ''"
    joined = duckdb_frame(f"SELECT {STAGE}, survival_time FROM phenotype JOIN survival USING (patient_id) WHERE {known}", data_dir)
    values = lists(joined.rows)
    got = jobs.approx_median_survival_by_stage(spark, data_dir).collect()
    assert {r["simplified_stage"] for r in got} == set(values)
    for r in got:
        assert r["patient_count"] == sum(row[0] == r["simplified_stage"] for row in joined.rows)
        assert_rank(values[r["simplified_stage"]], r["approx_median_days"], 1 / 2)
    people = dict(duckdb_frame(f"""SELECT {STAGE}, COUNT(DISTINCT substr(patient_id, 1, 12)) FROM phenotype
        WHERE {known} AND patient_id IS NOT NULL GROUP BY 1""", data_dir).rows)
    got = dict(map(tuple, jobs.approx_people_per_stage(spark, data_dir).collect()))
    assert set(got) == set(people)
    for stage, exact in people.items():
        assert_close_count(exact, got[stage])


@DATASETS
def test_approximate_gene_summaries(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    values = lists(duckdb_frame(f"SELECT gene_name, expression FROM {MAPPED} WHERE gene_name IS NOT NULL", data_dir).rows)
    got = {r["gene_name"]: r for r in jobs.approx_gene_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for gene, r in got.items():
        assert r["value_count"] == len(values[gene])
        for name, share in (("q25", 1 / 4), ("q50", 1 / 2), ("q75", 3 / 4)):
            assert_rank(values[gene], r[name], share)
    exact = {g: (n, k) for g, n, k in duckdb_frame(f"""SELECT gene_name, COUNT(*), COUNT(DISTINCT patient_id) FROM {MAPPED}
        WHERE gene_name IS NOT NULL AND patient_id IS NOT NULL GROUP BY 1""", data_dir).rows}
    got = {r["gene_name"]: r for r in jobs.approx_samples_per_gene(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for gene, (rows, samples) in exact.items():
        assert got[gene]["row_count"] == rows
        assert_close_count(samples, got[gene]["approx_samples"])


@DATASETS
def test_approximate_marker_cuts(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    got = {r["marker"]: r for r in jobs.approx_marker_tertile_cuts(spark, data_dir).collect()}
    assert set(got) == {"CD8A", "IFNG", "PDCD1", "CD274", "LAG3"}
    for marker, r in got.items():
        rows = duckdb_frame(f"""SELECT '{marker}', MAX(expression) FROM {MAPPED} JOIN
            (SELECT DISTINCT patient_id, survival_time, survival_status FROM survival) s ON e.patient_id = s.patient_id
            WHERE gene_name = '{marker}' GROUP BY s.patient_id, survival_time, survival_status""", data_dir).rows
        assert r["value_count"] == sum(value is not None for _, value in rows)
        values = lists(rows).get(marker, [])
        assert_rank(values, r["cut_1"], 1 / 3)
        assert_rank(values, r["cut_2"], 2 / 3)


@DATASETS
def test_sample_profiles_hold_the_largest_value_per_symbol(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    expected = defaultdict(dict)
    for sample, gene, value in duckdb_frame(f"""SELECT patient_id, gene_name, MAX(expression) FROM {MAPPED}
            WHERE patient_id IS NOT NULL AND gene_name IS NOT NULL AND expression IS NOT NULL GROUP BY 1, 2""", data_dir).rows:
        expected[sample][gene] = str(value)
    got = jobs.sample_gene_vectors(spark, data_dir).collect()
    assert {r["patient_id"]: {g: str(v) for g, v in r["profile"].items()} for r in got} == expected
    assert all(r["gene_count"] == len(r["profile"]) for r in got)


def complete(columns):
    return " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in columns)


def test_mortality_classifier_matches_numpy(spark, sf001):
    rows = [(r[2], *b[:3]) for r, b in cohort(sf001).balance.items() if r[2] in (0, 1) and not any(v is None or v != v for v in b[:3])]
    data = np.array(rows, float)
    y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    got = {r["term"]: r for r in jobs.mortality_classifier(spark, sf001).collect()}
    assert {r["n_rows"] for r in got.values()} == {len(rows)}
    np.testing.assert_allclose([got[t]["coefficient"] for t in ["intercept", *SIGNATURES]], beta, rtol=1e-6, atol=1e-8)


def test_clusters_cover_every_complete_sample_and_gather_near_ones(spark, sf001):
    samples = duckdb_frame(f"SELECT patient_id FROM ({reference_sql('signature_matrix')}) WHERE {complete(SIGNATURES)}", sf001).rows
    rows = jobs.kmeans_signature_clusters(spark, sf001).collect()
    assert sorted(r["patient_id"] for r in rows) == sorted(s for s, in samples)
    points, cluster = np.array([[r[s] for s in SIGNATURES] for r in rows]), np.array([r["cluster"] for r in rows])
    labels = np.unique(cluster)
    centres = np.array([points[cluster == k].mean(axis=0) for k in labels])
    nearest = labels[np.argmin(((points[:, None] - centres) ** 2).sum(axis=2), axis=1)]
    assert len(labels) == 4 and (nearest == cluster).mean() > 0.95


@DATASETS
def test_one_read_of_the_cohort_changes_no_analysis(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    analyses = standard_analyses(read_once(Cohort.from_parquet(spark, data_dir)))
    assert list(analyses) == ANALYSIS_NAMES
    for name in set(ANALYSIS_NAMES) & set(reference_sql_names()):
        assert_same_rows(analyses[name](), duckdb_frame(reference_sql(name), data_dir))
    for name in set(ANALYSIS_NAMES) & set(QUERIES):
        got = analyses[name]()
        assert_same_rows(got, Result(got.columns, QUERIES[name](cohort(data_dir))))


def test_run_reports_the_rows_of_every_analysis(spark, odd):
    got = dict(map(tuple, jobs.run_cohort_analyses(spark, odd).collect()))
    assert got == {name: getattr(jobs, name)(spark, odd).count() for name in ANALYSIS_NAMES}


def test_cox_by_group_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = {}
    for gene, effect in (("a", 0.8), ("b", -0.3), ("c", 0.0)):
        x = rng.normal(5, 2, 60)
        t = np.round(rng.exponential(20 * np.exp(-effect * (x - 5) / 2)))
        rows[gene] = (t, (rng.random(60) < 0.7).astype(int), x)
    none = {
        "no deaths": (np.arange(9.0), np.zeros(9, int), np.arange(9.0)),
        "constant": (np.arange(9.0), np.ones(9, int), np.ones(9)),
        "separated": (np.arange(9.0), np.ones(9, int), -np.arange(9.0)),
        "single": (np.array([3.0]), np.array([1]), np.array([2.0])),
    }
    table = [(g, float(x), float(t), int(s)) for g, v in (rows | none).items() for t, s, x in zip(*v)]
    df = spark.createDataFrame(table, "gene string, x double, survival_time double, survival_status int")
    got = {r["gene"]: r for r in cox_by_group(df, "gene", "x").collect()}
    assert set(got) == set(rows | none)
    for gene, (t, s, x) in rows.items():
        beta, se = brute_cox(t, s, (x - x.mean())[:, None])
        assert (got[gene]["subject_count"], got[gene]["death_count"]) == (len(t), s.sum())
        np.testing.assert_allclose([got[gene]["coefficient"], got[gene]["standard_error"]], [beta[0], se[0]], rtol=1e-6, atol=1e-9)
    for gene in none:
        assert got[gene]["coefficient"] is None and got[gene]["standard_error"] is None


def test_rows_stored_by_group_are_not_shuffled_again(spark):
    rows = survival.stored_by_group(spark.range(100).selectExpr("id % 7 AS g", "id % 3 AS t"), "g")
    counts = rows.groupBy("g", "t").count()
    assert counts.count() == 21
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
