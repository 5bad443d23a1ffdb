"""Marker, score and immune state queries against plain Python over the raw tables."""

import math
from collections import defaultdict
from functools import cache

import pytest

from cohortlens.plans import jobs, reference_sql

from compare import Result, assert_same_rows
from plain_cohort import LEVELS, PANEL, STAGES, PlainCohort, average, middle, of, rounded, spread, survival_curves, usable
from test_cohort_questions import DATASETS

PRESENCE = ("CD8A", "IFNG")


@cache
def cohort(data_dir):
    return PlainCohort(data_dir)


def grouped(pairs):
    found = defaultdict(list)
    for key, value in pairs:
        found[key].append(value)
    return found


def presence_by_stage(c):
    followed = {o[0] for o in c.outcomes}
    rows = [(s, stage) for s, stage in c.simple_stages() if s in followed and c.best.get(s, {}).keys() & set(PRESENCE)]
    cd8a, ifng = (c.tertiles(rows, g) for g in PRESENCE)
    return [(r[0], *(c.value(r, g) for g in PRESENCE), r[1], LEVELS[cd8a[r]], LEVELS[ifng[r]]) for r in rows]


def marker_means(c):
    groups = grouped((r[3], r) for r in presence_by_stage(c))
    return [(stage, len(rows), average([r[1] for r in rows]), average([r[2] for r in rows])) for stage, rows in groups.items()]


def tertile_survival(c):
    rows = c.rows(PRESENCE)
    cd8a, ifng = (c.tertiles(rows, g) for g in PRESENCE)
    return [(*r, *(c.value(r, g) for g in PRESENCE), LEVELS[cd8a[r]], LEVELS[ifng[r]]) for r in rows]


def tertile_spread(c):
    return [(*pair, len(times), *spread(times)) for pair, times in grouped((r[5:], r[1]) for r in tertile_survival(c)).items()]


def rate_grid(c):
    cells = grouped((r[5:], r[2]) for r in tertile_survival(c) if r[2] is not None)
    share = {pair: sum(s == 0 for s in known) / len(known) for pair, known in cells.items()}
    return [(a, *(share.get((a, b)) for b in LEVELS.values())) for a in {r[5] for r in tertile_survival(c)}]


def tertile_curves(c):
    return survival_curves(usable([(r[:3], f"{r[5]}/{r[6]}") for r in tertile_survival(c)]))


def tertiles_of_all(c):
    places = [c.tertiles(c.rows(), g) for g in PANEL[:2] + PANEL[2:]]
    return [(*r, *(place[r] for place in places)) for r in c.rows()]


def scores(c):
    return [(*r, *(z[g] for g in PANEL)) for r, z in c.standardized(c.moments(c.rows())).items()]


def quadrants(c):
    return [(*r, *map(rounded, q[:4]), *q[4:]) for r, q in c.quadrants.items()]


def quadrant_stages(c):
    groups = defaultdict(set)
    states = grouped((r[0], q[5]) for r, q in c.quadrants.items())
    for sample, stage in c.stages:
        for state in states.get(sample, ()):
            groups[STAGES.get(stage, stage if stage == "Stage IV" else "Unknown"), state].add(sample)
    return [(*key, len(samples)) for key, samples in groups.items()]


def balance_stages(c):
    groups = defaultdict(set)
    states = grouped((r[0], b[3]) for r, b in c.balance.items())
    for sample, stage in c.simple_stages():
        for state in states.get(sample, ()):
            groups[stage, state].add(sample)
    return [(*key, len(samples)) for key, samples in groups.items()]


def score_profile(c):
    groups = grouped((q[5], q) for q in c.quadrants.values())
    return [(state, len(rows), *(average([q[i] for q in rows]) for i in (0, 1, 3))) for state, rows in groups.items()]


def state_spread(c):
    return [(state, len(times), *spread(times)) for state, times in grouped((q[5], r[1]) for r, q in c.quadrants.items()).items()]


def group_outcomes(c):
    groups = grouped((group, r) for r, (_, group) in c.ici_scores.items())
    return [(g, len(rows), middle([r[1] for r in rows]), sum(r[2] == 1 for r in rows) / len(rows)) for g, rows in groups.items()]


def profile(c):
    def less(x, y):
        return of(lambda a, b: a - b, x, y)

    return [(*r, a, s, e, less(a, s), of(lambda x, y: x + y, a, s), less(e, a), state) for r, (a, s, e, state) in c.balance.items()]


def curves_by_state(c):
    return survival_curves(usable([(r, b[3]) for r, b in c.balance.items()]))


def medians_by_state(c):
    curves = grouped((row[0], row[1]) for row in curves_by_state(c) if row[4] <= 0.5 + 1e-12)
    groups = grouped((g, s) for g, _, s in usable([(r, b[3]) for r, b in c.balance.items()]))
    return [(g, len(rows), sum(rows), min(curves.get(g, [None]))) for g, rows in groups.items()]


QUERIES = {
    "immune_presence_by_stage": presence_by_stage,
    "marker_means_by_stage": marker_means,
    "marker_tertile_survival": tertile_survival,
    "survival_spread_by_tertiles": tertile_spread,
    "survival_rate_grid": rate_grid,
    "kaplan_meier_by_marker_tertiles": tertile_curves,
    "marker_tertiles": tertiles_of_all,
    "cohort_marker_moments": lambda c: [(g, *m) for g, m in c.moments(c.rows()).items()],
    "complete_case_moments": lambda c: [(g, *m) for g, m in c.moments(c.complete()).items()],
    "standardized_markers": scores,
    "immune_quadrants": quadrants,
    "quadrant_by_stage": quadrant_stages,
    "state_score_profile": score_profile,
    "survival_spread_by_state": state_spread,
    "ici_score_groups": lambda c: [(*r, *score) for r, score in c.ici_scores.items()],
    "ici_group_outcomes": group_outcomes,
    "kaplan_meier_by_ici_group": lambda c: survival_curves(usable([(r, group) for r, (_, group) in c.ici_scores.items()])),
    "immune_balance_profile": profile,
    "immune_state_outcomes": lambda c: c.state_outcomes(),
    "immune_state_by_stage": balance_stages,
    "kaplan_meier_by_immune_state": curves_by_state,
    "km_median_survival_by_state": medians_by_state,
}


@pytest.mark.parametrize("name", QUERIES)
@DATASETS
def test_query_matches_plain_python(spark, name, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    got = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(got, Result(got.columns, QUERIES[name](cohort(data_dir))))


@DATASETS
def test_outcomes_after_revisions(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    got = jobs.immune_state_outcomes_updated(spark, data_dir)
    revised = PlainCohort(data_dir, survival=f"({reference_sql('survival_upsert')})")
    assert_same_rows(got, Result(got.columns, revised.state_outcomes()))
    assert all(math.isfinite(r["mortality_rate"]) for r in got.collect())
