"""Searches over all genes, pairs of genes and cut points against trying every one."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.operators.coexpression import BlockPair, closest_partners
from cohortlens.operators.cutpoints import best_cutpoints, reached_by_chance
from cohortlens.plans import jobs

from compare import duckdb_frame
from test_cohort_questions import DATASETS, LARGEST
from test_profile_models import OUTCOMES


def partners_of(profiles, apart, least=20, keep=10):
    """Every pair by numpy's own correlation; profiles are dicts of sample to value per gene."""
    found = defaultdict(list)
    names = sorted(gene for gene, held in profiles.items() if len(held) >= least)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            shared = sorted(profiles[a].keys() & profiles[b].keys())
            x, y = (np.array([profiles[g][s] for s in shared]) for g in (a, b))
            if len(shared) < least or (a, b) in apart or len(set(x)) == 1 or len(set(y)) == 1:
                continue
            r = round(float(np.corrcoef(x, y)[0, 1]), 6)
            for gene, other in ((a, b), (b, a)):
                found[gene].append((-abs(r) * len(shared) ** 0.5, other, len(shared), r))
    return {(gene, rank): row[1:] for gene, rows in found.items() for rank, row in enumerate(sorted(rows)[:keep], 1)}


def check_partners(got, want):
    assert len(got) == len(want)
    for r in got:
        other, shared, correlation = want[r["gene_name"], r["partner_rank"]]
        assert (r["partner"], r["shared_samples"]) == (other, shared)
        assert r["correlation"] == pytest.approx(correlation, abs=2e-6)
        assert r["strength"] == pytest.approx(abs(r["correlation"]) * shared**0.5)


def test_partners_match_all_pairs_in_any_blocks(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(700, 4))
    profiles = {f"G{g:02}": {f"S{s}": float(base[s, g % 4] + rng.normal()) for s in np.flatnonzero(rng.random(700) < 0.6)} for g in range(33)}
    profiles["flat"] = {f"S{s}": -9.9658 for s in range(700)}
    profiles["rare"] = {f"S{s}": float(s) for s in range(19)}
    rows = [(gene, sample, x) for gene, held in profiles.items() for sample, x in held.items()]
    df = spark.createDataFrame(rows, "gene_name string, patient_id string, expression double")
    apart = spark.createDataFrame([("G00", "G04"), ("G01", "unknown")], "gene_name string, other string")
    want = partners_of(profiles, {("G00", "G04")}, keep=6)
    check_partners(closest_partners(df, apart, keep=6, block=8).collect(), want)
    assert not closest_partners(df.limit(0), apart).collect()


def test_partners_work_out_the_values_once(spark):
    rows, schema = spark.sparkContext.accumulator(0), "gene_name string, patient_id string, expression double"

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    # Made up for the test: values far from zero, and a gene with measurements but no value.
    made = spark.range(1200).selectExpr("concat('G', id % 30) gene_name", "concat('S', id div 30) patient_id", "1e6 + hash(id) % 100 expression")
    apart = spark.createDataFrame([], "gene_name string, other string")
    measured = made.select("gene_name").union(spark.range(25).selectExpr("'none' gene_name"))
    got = closest_partners(made.mapInArrow(counted, schema), apart, block=8, measured=measured).collect()
    assert rows.value == 1200
    profiles = defaultdict(dict)
    for gene, sample, x in made.collect():
        profiles[gene][sample] = x
    check_partners(got, partners_of(profiles, set()))


def test_partners_of_the_cohort(spark, sf001):
    profiles = defaultdict(dict)
    for gene, sample, x in duckdb_frame(LARGEST, sf001).rows:
        profiles[gene][sample] = x
    apart = set(duckdb_frame("""SELECT a.gene_name, b.gene_name FROM gene_map a JOIN gene_map b USING (gene_id)
        WHERE a.gene_name < b.gene_name""", sf001).rows)
    check_partners(jobs.gene_coexpression_partners(spark, sf001).collect(), partners_of(profiles, apart))


def cuts_of(x, t, s):
    """Size below, statistic and value of every cut, from the definition."""
    n = len(x)
    scores = np.array([s[i] - sum(s[t == u].sum() / (t >= u).sum() for u in np.unique(t[s == 1]) if u <= t[i]) for i in range(n)])
    q, found = scores @ scores, []
    for c in np.unique(x):
        m = (x <= c).sum()
        if q > 0 and min(m, n - m) >= n / 10:
            found.append((int(m), round(-scores[x <= c].sum() / np.sqrt(q * m * (n - m) / (n * (n - 1))), 9), float(c)))
    return found, scores


def chance(found, scores, rng, tries=4000):
    """How often shuffled scores reach the best statistic."""
    n, q, best = len(scores), scores @ scores, max(abs(z) for _, z, _ in found)
    m = np.array([m for m, _, _ in found])
    sums = np.cumsum(rng.permuted(np.tile(scores, (tries, 1)), axis=1), axis=1)[:, m - 1]
    return (np.round(np.abs(sums / np.sqrt(q * m * (n - m) / (n * (n - 1)))).max(axis=1), 9) >= best).mean()


def check_cut(row, x, t, s, rng):
    found, scores = cuts_of(x, t, s)
    assert row["subject_count"] == len(x)
    if not found:
        assert [row[c] for c in ("cut_point", "low_count", "z_score", "p_value")] == [None] * 4
        return
    m, z, c = min(found, key=lambda cut: (-abs(cut[1]), cut[2]))
    assert (row["cut_point"], row["low_count"]) == (c, m) and row["z_score"] == pytest.approx(z, abs=2e-9)
    p = chance(found, scores, rng)
    assert abs(row["p_value"] - p) <= 0.005 + 0.16 * (p * (1 - p)) ** 0.5


def test_cutpoints_match_trying_every_cut(spark):
    rng = np.random.default_rng(9)
    groups = {}
    for gene, size, effect in (("strong", 120, 1.5), ("none", 90, 0.0), ("tied", 80, 0.5), ("large", 2600, 0.05), ("few", 3, 0.0)):
        x = rng.normal(size=size) if gene != "tied" else rng.integers(0, 4, size).astype(float)
        groups[gene] = x, np.ceil(rng.exponential(300 * np.exp(-effect * x))), (rng.random(size) < 0.6).astype(int)
    groups["flat"] = np.ones(30), np.arange(30.0), np.ones(30, int)
    groups["alive"] = np.arange(30.0), np.arange(30.0), np.zeros(30, int)
    rows = [(g, float(x), float(t), int(s)) for g, columns in groups.items() for x, t, s in zip(*columns)]
    got = {r["g"]: r for r in best_cutpoints(spark.createDataFrame(rows, "g string, x double, survival_time double, survival_status int"), "g", "x").collect()}
    assert got.keys() == groups.keys()
    for gene, columns in groups.items():
        check_cut(got[gene], *columns, rng)
    assert got["strong"]["p_value"] < 0.01 and got["strong"]["z_score"] > 0


def test_cutpoints_of_the_cohort(spark, sf001):
    subjects = defaultdict(list)
    for gene, *row in duckdb_frame(f"SELECT gene_name, x, survival_time, survival_status FROM ({LARGEST}) JOIN ({OUTCOMES}) USING (patient_id)", sf001).rows:
        subjects[gene].append(row)
    got = {r["gene_name"]: r for r in jobs.gene_survival_cutpoints(spark, sf001).collect()}
    assert got.keys() == subjects.keys()
    rng = np.random.default_rng(4)
    for gene in sorted(subjects, key=lambda g: (-len(subjects[g]), g))[:25] + sorted(subjects)[:300]:
        check_cut(got[gene], *np.array(subjects[gene], float).T, rng)


@DATASETS
def test_set_enrichment_matches_the_running_sum(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    sets = {"activation": {"CD8A", "GZMB", "IFNG", "PRF1"}, "suppression": {"PDCD1", "CD274", "CTLA4", "LAG3", "TIGIT"}, "exhaustion": {"TOX", "EOMES", "HAVCR2"}}
    profiles = defaultdict(dict)
    for gene, sample, x in duckdb_frame(LARGEST, data_dir).rows:
        profiles[sample][gene] = x
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.immune_set_enrichment(spark, data_dir).collect()}
    assert len(got) == 3 * len(profiles)
    for sample, profile in profiles.items():
        x = np.array(list(profile.values()))
        rank = np.array([((x < v).sum() + 1 + (x <= v).sum()) / 2 for v in x])
        for name, genes in sets.items():
            inside = np.array([g in genes for g in profile])
            count, enrichment = got[sample, name]
            assert count == inside.sum()
            if inside.all() or not inside.any():
                assert enrichment is None
                continue
            weight = np.where(inside, rank**0.25, 0)
            steps = [(weight * (x >= v)).sum() / weight.sum() - (~inside & (x >= v)).sum() / (~inside).sum() for v in x]
            assert enrichment == pytest.approx(np.mean(steps), abs=1e-9)


def test_sums_over_samples_with_few_and_with_many_genes():
    rng = np.random.default_rng(8)
    size, share = 70, np.repeat([0.05, 0.9, 0.0, 0.1], 30)
    x, y = (np.where(rng.random((120, size)) < share[:, None], rng.normal(size=(120, size)), np.nan) for _ in range(2))
    pair = BlockPair(0, 1, size)
    for start in range(0, 120, 50):
        pair.add(*[pa.array([[{"gene": g, "value": row[g]} for g in np.flatnonzero(~np.isnan(row))] for row in side[start : start + 50]],
                            pa.list_(pa.struct([("gene", pa.int32()), ("value", pa.float64())]))) for side in (x, y)])
    pair.multiply()
    both = ~np.isnan(x)[:, :, None] & ~np.isnan(y)[:, None]
    left, right = np.nan_to_num(x)[:, :, None] * both, np.nan_to_num(y)[:, None] * both
    want = [both, left, right, left**2, right**2, left * right]
    np.testing.assert_allclose(pair.sums, [w.sum(axis=0) for w in want], atol=1e-9)


def test_large_groups_share_their_random_orders():
    p = reached_by_chance(None, 10**6, np.array([1024]), 1.96, None)
    assert p == pytest.approx(0.05, abs=0.02)
