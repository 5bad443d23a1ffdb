"""Response groups, predictions and survival under treatment against plain Python over the same rows."""

from collections import defaultdict

import numpy as np
import pytest

from cohortlens.plans import jobs

from compare import duckdb_frame
from plain_cohort import PlainCohort
from test_cohort_questions import DATASETS, LARGEST
from test_phenotype_queries import response, tiled_samples
from test_profile_models import centred, dense


def tidy(text):
    return None if text is None else text.strip(" ").lower()


def checkpoint_lines(data_dir):
    """Start and response of every line of treatment with a checkpoint inhibitor, by person."""
    lines = defaultdict(list)
    for person, drugs, start, outcome in duckdb_frame("SELECT person_id, drug_classes, started_on, best_response FROM treatments", data_dir).rows:
        if person is not None and "checkpoint_inhibitor" in map(tidy, drugs or ()):
            lines[person].append((start, tidy(outcome)))
    return lines


def person_labels(lines):
    """1 for people who responded, 0 for others whose response was evaluated."""
    found = {person: {outcome for _, outcome in own} for person, own in lines.items()}
    good, bad = {"complete", "partial"}, {"stable", "progressive"}
    return {person: int(bool(seen & good)) for person, seen in found.items() if seen & (good | bad)}


@DATASETS
def test_response_validation(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    lines = checkpoint_lines(data_dir)
    labels = person_labels(lines)
    groups = defaultdict(set)
    predicted = [("score", group, row[0]) for row, (_, group) in PlainCohort(data_dir).ici_scores.items()]
    predicted += [("rule", response(tile), row[0]) for row, tile in tiled_samples(data_dir).items()]
    for scheme, group, sample in predicted:
        if len(sample) == 16 and sample[-4:] in ("-01A", "-01B"):
            groups[scheme, group].add(sample[:12])
    expected = set()
    for key, people in groups.items():
        judged = [labels[p] for p in people if p in labels]
        rate = sum(judged) / len(judged) if judged else None
        expected.add((*key, len(people), len(people & lines.keys()), len(judged), sum(judged), rate))
    got = [tuple(row) for row in jobs.ici_response_validation(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


@DATASETS
def test_survival_benefit(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    lines = checkpoint_lines(data_dir)
    diagnosed = {row["patient_id"]: row["diagnosed_on"] for row in jobs.survival_from_contacts(spark, data_dir).collect()}
    spent = defaultdict(list)
    for (sample, time, status), (_, group) in PlainCohort(data_dir).ici_scores.items():
        if len(sample) != 16 or sample[-4:] != "-01A" or sample not in diagnosed or status not in (0, 1) or not 0 < (time or 0) < float("inf"):
            continue
        starts = [start for start, _ in lines.get(sample[:12], ()) if start is not None]
        wait = max(0, (min(starts) - diagnosed[sample]).days) if starts else time
        spent[group, False].append((min(wait, time), status == 1 and wait >= time))
        spent[group, True].append((max(time - wait, 0), status == 1 and wait < time))
    got = {tuple(row)[:2]: tuple(row)[2:] for row in jobs.ici_survival_benefit(spark, data_dir).collect()}
    assert got.keys() == spent.keys()
    for key, parts in spent.items():
        years, deaths = sum(days for days, _ in parts) / 365.25, sum(died for _, died in parts)
        assert got[key] == pytest.approx((sum(days > 0 for days, _ in parts), years, deaths, deaths / years if years else None))


def fitted_logistic(v, y):
    """Coefficients, then the intercept, of a ridge logistic model, by Newton steps on one weight per row."""
    kernel, n, penalty = v @ v.T, len(y), v.shape[1]
    a, start = np.zeros(n), 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-kernel @ a - start))
        w = p * (1 - p)
        matrix = np.block([[penalty * np.eye(n) + w[:, None] * kernel, w[:, None]], [(w @ kernel)[None], np.array([[w.sum()]])]])
        step = np.linalg.solve(matrix, np.concatenate([p - y + penalty * a, [(p - y).sum()]]))
        a, start = a - step[:-1], start - step[-1]
    return v.T @ a, start


@DATASETS
def test_response_model_matches_numpy(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    profiles = defaultdict(dict)
    for gene, sample, x in duckdb_frame(LARGEST, data_dir).rows:
        if len(sample) == 16 and sample.endswith("-01A"):
            profiles[sample[:12]][gene] = x
    people, labels = sorted(profiles), person_labels(checkpoint_lines(data_dir))
    genes = np.array(sorted({g for p in profiles.values() for g in p}))
    x = dense([profiles[p] for p in people], list(genes))
    y, fold = np.array([labels.get(p, np.nan) for p in people]), np.arange(len(people)) % 5
    got = {row["person_id"]: row for row in jobs.ici_response_model(spark, data_dir).collect()}
    assert sorted(got) == people
    for k in range(5):
        train = (fold != k) & ~np.isnan(y)
        v, known = centred(x, train)
        weights, start = fitted_logistic(v[train], y[train])
        for i in np.flatnonzero(fold == k):
            row, share = got[people[i]], np.abs(weights * v[i])
            assert row["fold"] == k
            assert row["response_probability"] == pytest.approx(1 / (1 + np.exp(-v[i] @ weights - start)), rel=1e-5)
            place = {gene: j for j, gene in enumerate(genes[known])}
            assert len(set(row["top_genes"])) == 5
            np.testing.assert_allclose([share[place[g]] for g in row["top_genes"]], np.sort(share)[::-1][:5], rtol=1e-3)
