"""Gene tests, concordance and the per-person cohort against plain Python over the same rows."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.operators.survival import concordance
from cohortlens.plans import jobs, reference_sql
from cohortlens.session import settings

from compare import duckdb_frame
from plain_cohort import PlainCohort
from test_operators import brute_cox

DATASETS = pytest.mark.parametrize("dataset", ["sf001", "odd"])
STAGES = {"Stage I": ["", "A", "B"], "Stage II": ["", "A", "B"], "Stage III": ["", "A", "B"], "Stage IV": [""]}
STAGE_OF = {stage + part: stage for stage, parts in STAGES.items() for part in parts}
LARGEST = """SELECT gene_name, patient_id, MAX(expression) AS x FROM gene_expression JOIN gene_map ON gene = gene_id
    WHERE gene_name IS NOT NULL AND patient_id IS NOT NULL AND isfinite(expression) GROUP BY 1, 2"""


def brute_concordance(times, died, x):
    """Comparable pairs and concordance by looking at every pair."""
    later = (times[None] > times[:, None]) | ((times[None] == times[:, None]) & (died[None] == 0))
    pairs = (died[:, None] == 1) & later
    won = (x[:, None] > x[None]) + 0.5 * (x[:, None] == x[None])
    return int(pairs.sum()), float(won[pairs].mean()) if pairs.any() else None


@DATASETS
def test_tumour_normal_scan_matches_all_pairs(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    values = defaultdict(lambda: ([], []))
    for gene, sample, x in duckdb_frame(LARGEST, data_dir).rows:
        if len(sample) == 16 and sample[-4:] in ("-01A", "-01B", "-11A"):
            values[gene][sample.endswith("-11A")].append(x)
    expected = {}
    for gene, (tumour, normal) in values.items():
        n, m, higher, z, p = len(tumour), len(normal), None, None, None
        if n and m:
            a, b = np.array(tumour)[:, None], np.array(normal)[None]
            higher = float(((a > b) + 0.5 * (a == b)).mean())
            k = np.unique(tumour + normal, return_counts=True)[1].astype(float)
            s2 = n * m / 12 * (n + m + 1 - (k**3 - k).sum() / ((n + m) * (n + m - 1)))
            if s2 > 1e-9:
                z = (higher - 0.5) * n * m / math.sqrt(s2)
                p = math.erfc(abs(z) / math.sqrt(2))
        expected[gene] = [n, m, higher, z, p, None]
    lowest = 1.0
    tested = sorted((v for v in expected.values() if v[4] is not None), key=lambda v: v[4])
    for place in range(len(tested), 0, -1):
        lowest = min(lowest, tested[place - 1][4] * len(tested) / place)
        tested[place - 1][5] = lowest
    got = {r[0]: list(r)[1:] for r in jobs.tumour_normal_gene_scan(spark, data_dir).collect()}
    assert set(got) == set(expected) and tested
    for gene, want in expected.items():
        assert [v is None for v in got[gene]] == [v is None for v in want], gene
        np.testing.assert_allclose([v or 0 for v in got[gene]], [v or 0 for v in want], rtol=1e-9, atol=1e-12)


def test_tumour_normal_scan_shuffles_no_ranked_values(spark, sf001):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = jobs.tumour_normal_gene_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "expression" not in plan


def test_gene_cox_scan_matches_brute_force(spark, sf001):
    subjects = f"""SELECT gene_name, survival_time, survival_status, x FROM ({LARGEST}) JOIN
        (SELECT DISTINCT patient_id, survival_time, survival_status FROM survival
         WHERE isfinite(survival_time) AND survival_time >= 0 AND survival_status IN (0, 1)) USING (patient_id)"""
    by_gene = defaultdict(list)
    for gene, *row in duckdb_frame(subjects, sf001).rows:
        by_gene[gene].append(row)
    got = {r["gene_name"]: r for r in jobs.gene_cox_scan(spark, sf001).collect()}
    assert set(got) == set(by_gene)
    largest = sorted(by_gene, key=lambda gene: -len(by_gene[gene]))[:20]
    for gene, rows in by_gene.items():
        t, s, x = np.array(rows, float).T
        assert (got[gene]["subject_count"], got[gene]["death_count"]) == (len(t), s.sum())
        solvable = all(any(good(x[i], x[t >= t[i]]) for i in np.flatnonzero(s == 1))
                       for good in (lambda v, risk: v < risk.max(), lambda v, risk: v > risk.min()))
        assert (got[gene]["coefficient"] is not None) == solvable, gene
        if gene in largest:
            beta, error = brute_cox(t, s, (x - x.mean())[:, None])
            np.testing.assert_allclose([got[gene]["coefficient"], got[gene]["standard_error"]], [beta[0], error[0]], rtol=1e-6, atol=1e-9)


def test_concordance_counts_every_pair(spark):
    rng = np.random.default_rng(8)
    t, s, x = rng.integers(0, 15, 150).astype(float), rng.integers(0, 2, 150), rng.integers(-6, 6, 150) / 2
    df = spark.createDataFrame([(float(a), int(b), float(c), 1.0) for a, b, c in zip(t, s, x)],
                               "survival_time double, survival_status int, x double, same double")
    got = {r["predictor"]: r for r in concordance(df, ["x", "same"]).collect()}
    pairs, share = brute_concordance(t, s, x)
    assert tuple(got["x"])[1:3] == (150, pairs) and math.isclose(got["x"]["concordance"], share)
    assert tuple(got["same"])[1:] == (150, pairs, 0.5)
    assert [tuple(r) for r in concordance(df.limit(0), ["x"]).collect()] == [("x", 0, 0, None)]


@DATASETS
def test_stage_and_immune_concordance(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    signatures = ["immune_activation_strength", "immune_checkpoint_suppression_strength", "immune_exhaustion_pressure"]
    means = {r[0]: r[1:4] for r in duckdb_frame(f"SELECT patient_id, {', '.join(signatures)} FROM ({reference_sql('signature_matrix')})", data_dir).rows}
    c = PlainCohort(data_dir)
    stages = {(sample, list(STAGES).index(STAGE_OF[stage]) + 1 if stage in STAGE_OF else None) for sample, stage in c.stages}
    rows = [
        (*r[1:], stage, score, *means[r[0]])
        for r, (score, _) in c.ici_scores.items() for sample, stage in stages
        if sample == r[0] and r[1] is not None and math.isfinite(r[1]) and r[1] >= 0 and r[2] in (0, 1)
    ]
    data = np.array([r for r in rows if not any(v is None or math.isnan(v) for v in r)], float).reshape(-1, 7)
    got = {r["predictor"]: r for r in jobs.stage_immune_concordance(spark, data_dir).collect()}
    assert list(sorted(got)) == sorted(["cancer_stage", "ici_score", *signatures])
    for i, name in enumerate(["cancer_stage", "ici_score", *signatures], start=2):
        pairs, share = brute_concordance(data[:, 0], data[:, 1], data[:, i])
        assert tuple(got[name])[1:3] == (len(data), pairs)
        assert got[name]["concordance"] == (share if share is None else pytest.approx(share, abs=1e-9))


@DATASETS
def test_one_tumour_sample_per_person(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)

    def clean(sample):
        return None if sample is None else sample.strip(" ").upper()

    samples = {}
    for sample, in duckdb_frame("SELECT DISTINCT patient_id FROM gene_expression WHERE patient_id IS NOT NULL", data_dir).rows:
        sample = clean(sample)
        if len(sample) == 16 and sample[-4:] in ("-01A", "-01B"):
            samples[sample[:12]] = min(sample, samples.get(sample[:12], sample))
    seen = defaultdict(lambda: (set(), set(), set()))
    for sample, age, gender, stage in duckdb_frame("SELECT patient_id, age, gender, cancer_stage FROM phenotype", data_dir).rows:
        sample = clean(sample)
        if sample and len(sample) == 16:
            tidy_stage = {k.upper(): v for k, v in STAGE_OF.items()}.get((stage or "").strip(" ").upper())
            tidy = (int(age) if age is not None and age > 1 else None, (gender or "").strip(" ").lower() or None, tidy_stage)
            for values, value in zip(seen[sample[:12]], tidy):
                values |= {value} - {None}
    fix = "SELECT * REPLACE (upper(trim(patient_id, ' ')) AS patient_id) FROM"
    upsert = reference_sql("survival_upsert").replace("survival_updates", "clean_updates").replace("FROM survival", "FROM clean_survival")
    outcomes = {r[0]: tuple(r[1:]) for r in duckdb_frame(
        f"SELECT * FROM (WITH clean_updates AS ({fix} survival_updates), clean_survival AS ({fix} survival) SELECT * FROM ({upsert}))",
        data_dir).rows}
    got = jobs.tumour_patient_cohort(spark, data_dir).collect()
    assert len(got) == len(samples)
    for r in got:
        known = seen[r["person_id"]]
        agreed = tuple(next(iter(v)) if len(v) == 1 else None for v in known)
        expected = (samples[r["person_id"]], *agreed, any(len(v) > 1 for v in known), *outcomes.get(r["sample_id"], (None, None)))
        assert str(tuple(r)[1:]) == str(expected)
