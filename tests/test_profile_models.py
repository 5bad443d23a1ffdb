"""Models over whole gene profiles against dense numpy fits over the same rows."""

from collections import defaultdict

import numpy as np
import pytest
from cohortlens.plans import jobs

from compare import duckdb_frame
from test_cohort_questions import DATASETS, LARGEST

OUTCOMES = """SELECT DISTINCT patient_id, survival_time, survival_status FROM survival
    WHERE patient_id IS NOT NULL AND isfinite(survival_time) AND survival_time >= 0 AND survival_status IN (0, 1)"""


def dense(profiles, genes):
    """Profiles as a matrix, NaN where a gene is missing."""
    place = {gene: i for i, gene in enumerate(genes)}
    out = np.full((len(profiles), len(genes)), np.nan)
    for row, profile in zip(out, profiles):
        for gene, x in profile.items():
            row[place[gene]] = x
    return out


def centred(x, train):
    """Values minus the mean of the training rows, 0 where missing; only genes that the training rows have."""
    known = ~np.isnan(x[train]).all(axis=0)
    means = np.nanmean(x[train][:, known], axis=0)
    return np.nan_to_num(x[:, known] - means), known


def cox_parts(eta, t, dead):
    """Slope and curvature of the negative partial log-likelihood in the subjects' scores."""
    at_risk = t[None] >= t[:, None]
    share = at_risk * np.exp(eta) / (at_risk @ np.exp(eta))[:, None]
    slope = (dead[:, None] * share).sum(axis=0) - dead
    return slope, np.diag((dead[:, None] * share).sum(axis=0)) - share.T @ (dead[:, None] * share)


def ridge_scores(v, train, parts):
    """Scores of all rows by a ridge model, found by Newton steps on one weight per training row."""
    penalty, kernel = v.shape[1], v[train] @ v[train].T
    a = np.zeros(train.sum())
    for _ in range(60):
        slope, curve = parts(kernel @ a)
        a -= np.linalg.solve(penalty * np.eye(len(a)) + curve @ kernel, slope + penalty * a)
    return v @ (v[train].T @ a)


@DATASETS
def test_heldout_gene_risk_matches_numpy(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    profiles = defaultdict(dict)
    for gene, sample, x in duckdb_frame(LARGEST, data_dir).rows:
        profiles[sample][gene] = x
    subjects = [row for row in duckdb_frame(OUTCOMES, data_dir).rows if row[0] in profiles]
    people = {person: i % 5 for i, person in enumerate(sorted({row[0][:12] for row in subjects}))}
    fold = np.array([people[row[0][:12]] for row in subjects])
    x = dense([profiles[row[0]] for row in subjects], sorted({g for row in subjects for g in profiles[row[0]]}))
    t, dead = np.array([row[1] for row in subjects]), np.array([float(row[2]) for row in subjects])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.heldout_gene_risk(spark, data_dir).collect()}
    assert len(got) == len(subjects)
    for k in range(5):
        train = fold != k
        v, _ = centred(x, train)
        scores = ridge_scores(v, train, lambda eta, train=train: cox_parts(eta, t[train], dead[train]))
        for i in np.flatnonzero(~train):
            assert got[subjects[i]][0] == k
            assert got[subjects[i]][1] == pytest.approx(scores[i], rel=1e-5, abs=1e-7)


def check_components(rows, profiles, count=10):
    """Scores against numpy's decomposition of the dense matrix, component by component."""
    samples = sorted(profiles)
    x = dense([profiles[s] for s in samples], sorted({g for p in profiles.values() for g in p}))
    y, _ = centred(x, np.ones(len(samples), bool))
    exact = np.linalg.svd(y, compute_uv=False) ** 2
    exact = exact[exact > 1e-9 * exact[0]][:count]
    scores = {(r["component"], r["patient_id"]): r for r in rows}
    assert len(scores) == len(rows) == len(exact) * len(samples)
    units = []
    for k, square in enumerate(exact, 1):
        score = np.array([scores[k, s]["score"] for s in samples])
        units.append(score / np.linalg.norm(score))
        assert score[np.argmax(np.abs(score))] > 0
        assert scores[k, samples[0]]["explained_share"] == pytest.approx(square / (y**2).sum(), rel=0.01)
        assert [score @ score, ((y.T @ units[-1]) ** 2).sum()] == pytest.approx([square, square], rel=0.01)
    assert np.abs(np.array(units) @ np.array(units).T - np.eye(len(units))).max() < 1e-3


@DATASETS
def test_components_match_numpy(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    profiles = defaultdict(dict)
    for gene, sample, x in duckdb_frame(LARGEST, data_dir).rows:
        if sample != "P-QC-0000000-01A":
            profiles[sample][gene] = x
    check_components(jobs.expression_components(spark, data_dir).collect(), profiles)
