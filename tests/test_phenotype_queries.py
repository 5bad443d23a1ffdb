"""Checkpoint phenotype and response group queries against plain Python over the raw tables."""

import math
from collections import defaultdict
from statistics import mean, median

import pytest

from cohortlens.plans import jobs
from cohortlens.operators.survival import chi2_sf

from compare import duckdb_frame
from test_operators import brute_logrank

MARKERS = ("PDCD1", "CD274", "LAG3", "CD8A", "IFNG")


def rising(value):
    """Sort key: numbers, then NaN, then NULL."""
    return (value is None, value is not None and value != value, 0 if value is None or value != value else value)


def tiled_samples(data_dir):
    """(id, time, status) and the three-part tile of each marker, for samples with all five."""
    names = defaultdict(set)
    for gene, name in duckdb_frame("SELECT gene_id, gene_name FROM gene_map", data_dir).rows:
        if name in MARKERS:
            names[gene].add(name)
    best = defaultdict(dict)
    for gene, sample, value in duckdb_frame("SELECT gene, patient_id, expression FROM gene_expression", data_dir).rows:
        for name in names.get(gene, ()) if value is not None else ():
            held = best[sample].get(name)
            best[sample][name] = value if held is None else max(held, value, key=rising)
    outcomes = set(duckdb_frame("SELECT patient_id, survival_time, survival_status FROM survival", data_dir).rows)
    rows = [o for o in outcomes if o[0] is not None and len(best.get(o[0], ())) == len(MARKERS)]
    tiles = {row: {} for row in rows}
    for name in MARKERS:
        ordered = sorted(rows, key=lambda row: (rising(best[row[0]][name]), *map(rising_text, row)))
        size, extra = divmod(len(rows), 3)
        ends = [size + (extra > 0), 2 * size + min(extra, 2)]
        for place, row in enumerate(ordered):
            tiles[row][name] = 1 + sum(place >= end for end in ends)
    return tiles


def rising_text(value):
    return (value is None, "" if value is None else value) if isinstance(value, (str, type(None))) else (False, value)


def labels(tile):
    presence = "heterogeneous"
    if tile["CD8A"] == 3 and tile["IFNG"] in (1, 3):
        presence = "functional_immunity" if tile["IFNG"] == 3 else "inactive_immunity"
    pair = {tile["PDCD1"], tile["LAG3"]}
    phenotype = {frozenset({3}): "co-exhausted_high", frozenset({1}): "immune_cold"}.get(frozenset(pair), "intermediate")
    return presence, phenotype


def response(tile):
    cd8a, ifng = tile["CD8A"], tile["IFNG"]
    exhausted = tile["PDCD1"] == 3 and tile["LAG3"] == 3
    if cd8a == 3 and ifng == 3:
        if exhausted:
            return "high_likelihood_response"
        if tile["CD274"] != 3 and tile["PDCD1"] == 1 and tile["LAG3"] == 1:
            return "low_incremental_benefit"
    if cd8a == 3 and ifng == 1 and (exhausted or tile["CD274"] == 3):
        return "potential_response"
    return "low_likelihood_response" if cd8a == 1 and ifng == 1 else "uncertain"


def table(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def same(left, right):
    return left == right or (left is not None and right is not None and math.isclose(left, right, rel_tol=1e-9))


def middle(rows):
    times = [row[1] for row in rows if row[1] is not None]
    return median(times) if times else None


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_phenotype_queries(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    tiles = tiled_samples(data_dir)
    level = {1: "low", 2: "mid", 3: "high"}
    expected = {(*row, *(level[t[g]] for g in ("PDCD1", "CD274", "LAG3")), *labels(t)) for row, t in tiles.items()}
    got = [tuple(row) for row in jobs.checkpoint_phenotypes(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert sorted(map(str, jobs.export_result_csv(spark, data_dir).collect())) == sorted(
        map(str, jobs.checkpoint_phenotypes(spark, data_dir).collect())
    )
    groups, pairs = defaultdict(list), defaultdict(int)
    for row in expected:
        groups[row[-1]].append(row)
        pairs[row[-2:]] += 1
    medians = table(jobs.median_survival_by_phenotype(spark, data_dir))
    deaths = table(jobs.mortality_by_phenotype(spark, data_dir))
    assert medians.keys() == deaths.keys() == groups.keys()
    for name, rows in groups.items():
        known = [row[2] for row in rows if row[2] is not None]
        assert same(medians[name][0], middle(rows))
        assert same(deaths[name][0], mean(known) if known else None)
    assert {tuple(r)[:2]: r[2] for r in jobs.presence_phenotype_overlap(spark, data_dir).collect()} == dict(pairs)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_response_group_queries(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    expected = {(*row, response(tile)) for row, tile in tiled_samples(data_dir).items()}
    got = [tuple(row) for row in jobs.ici_rule_groups(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected
    groups = defaultdict(list)
    for row in expected:
        groups[row[3]].append(row)
    outcomes = table(jobs.rule_group_outcomes(spark, data_dir))
    assert outcomes.keys() == groups.keys()
    for name, rows in groups.items():
        n, days, share = outcomes[name]
        assert n == len(rows) and same(days, middle(rows))
        assert same(share, sum(row[2] == 1 for row in rows) / n)
    usable = [(r[0], r[3], r[1], r[2]) for r in expected if r[1] is not None and r[1] >= 0 and r[2] in (0, 1)]
    names = sorted({row[1] for row in usable})
    test = jobs.logrank_rule_groups(spark, data_dir).first()
    chi = brute_logrank(usable, names)
    assert test["groups"] == len(names) and same(test["chi_square"], chi)
    assert math.isclose(test["p_value"], chi2_sf(chi, len(names) - 1), rel_tol=1e-8)
    curve = {(r[0], r[1]): r for r in jobs.kaplan_meier_by_rule_group(spark, data_dir).collect()}
    assert curve.keys() == {(row[1], row[2]) for row in usable if row[3] == 1}
    for (name, time), row in curve.items():
        assert row["at_risk"] == sum(1 for u in usable if u[1] == name and u[2] >= time)
