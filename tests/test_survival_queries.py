"""Log-rank queries equal a brute-force test over the same rows."""

import math

import pytest

from cohortlens.operators.survival import chi2_sf
from cohortlens.plans import jobs, reference_sql

from compare import duckdb_frame
from plain_cohort import usable
from test_immune_queries import cohort, tertile_survival
from test_operators import brute_logrank

GROUPS = {
    "logrank_immune_states": lambda c: [(r, state) for r, (*_, state) in c.balance.items()],
    "logrank_ici_groups": lambda c: [(r, group) for r, (_, group) in c.ici_scores.items()],
    "logrank_marker_tertiles": lambda c: [(r[:3], r[5:]) for r in tertile_survival(c)],
    "logrank_stages": lambda c: {
        (o, stage) for o in c.outcomes for s, stage in c.simple_stages() if s == o[0] and stage in ("Stage I", "Stage II", "Stage III", "Stage IV")
    },
}


@pytest.mark.parametrize("name", GROUPS)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_logrank_query_matches_brute_force(spark, name, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    rows = [(None, *row) for row in usable(GROUPS[name](cohort(data_dir)))]
    labels = sorted({r[1] for r in rows})
    got = getattr(jobs, name)(spark, data_dir).first()
    assert got["groups"] == len(labels)
    if len(labels) < 2:
        assert got["chi_square"] is None
        return
    expected = brute_logrank(rows, labels)
    assert math.isclose(got["chi_square"], expected, rel_tol=1e-8)
    assert math.isclose(got["p_value"], chi2_sf(expected, len(labels) - 1), rel_tol=1e-8, abs_tol=1e-300)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_gene_logrank_scan_matches_brute_force(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    sql = f"""
        WITH tiles AS ({reference_sql("all_gene_tertiles")}),
        outcomes AS (
            SELECT DISTINCT patient_id, survival_time, survival_status FROM survival
            WHERE patient_id IS NOT NULL AND survival_time IS NOT NULL AND survival_time >= 0
              AND survival_status IN (0, 1)
        )
        SELECT t.gene_name, CASE WHEN t.tertile = 1 THEN 'low' ELSE 'high' END, o.survival_time, o.survival_status
        FROM tiles t JOIN outcomes o ON t.patient_id = o.patient_id
        WHERE t.tertile IN (1, 3)
    """
    by_gene = {}
    for gene, label, t, s in duckdb_frame(sql, data_dir).rows:
        by_gene.setdefault(gene, []).append((None, label, t, s))
    got = {r["gene_name"]: r for r in jobs.gene_logrank_scan(spark, data_dir).collect()}
    assert set(got) == set(by_gene)
    checked = 0
    for gene, rows in by_gene.items():
        r = got[gene]
        assert r["low_n"] == sum(1 for x in rows if x[1] == "low")
        assert r["high_deaths"] == sum(1 for x in rows if x[1] == "high" and x[3] == 1)
        if r["z_statistic"] is None:
            continue
        expected = brute_logrank(rows, ["low", "high"])
        assert math.isclose(r["chi_square"], expected, rel_tol=1e-8, abs_tol=1e-12)
        assert math.isclose(r["p_value"], chi2_sf(expected, 1), rel_tol=1e-8, abs_tol=1e-300)
        checked += 1
    assert checked > 0
