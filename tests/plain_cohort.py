"""The immune analyses in plain Python over the raw tables, to hold the Spark queries against.

NaN counts as the largest value and equals itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from statistics import mean, median

import numpy as np

from compare import duckdb_frame

PANEL = ("CD8A", "IFNG", "PDCD1", "CD274", "LAG3")
SIGNATURES = {"CD8A": 0, "GZMB": 0, "IFNG": 0, "PRF1": 0, "PDCD1": 1, "CD274": 1, "CTLA4": 1, "LAG3": 1, "TIGIT": 1, "TOX": 2, "EOMES": 2, "HAVCR2": 2}
LEVELS = {1: "low", 2: "mid", 3: "high"}
STAGES = {name + part: name for name, parts in {"Stage I": ["", "A", "B"], "Stage II": ["", "A", "B"], "Stage III": ["A", "B"]}.items() for part in parts}


def high(value):
    """Sort key: numbers, then NaN, then NULL."""
    return (2, 0) if value is None else (1, 0) if value != value else (0, value)


def of(function, *values):
    """The function of its arguments, NULL if one of them is."""
    return None if None in values else function(*values)


def sample_sd(values):
    return None if len(values) < 2 else float(np.std(values, ddof=1)) if all(map(math.isfinite, values)) else math.nan


def average(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def rounded(value, places=3):
    if value is None or not math.isfinite(value):
        return value
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def tiles(rows, key, count):
    """Equal tiles of the rows in the order of ``key``, from 1; the first ones hold a row more if need be."""
    size, extra = divmod(len(rows), count)
    numbers = [t + 1 for t in range(count) for _ in range(size + (t < extra))]
    return dict(zip(sorted(rows, key=key), numbers))


def spread(times):
    known = [t for t in times if t is not None]
    return tuple(map(float, np.percentile(known, [0, 25, 50, 75, 100]))) if known else (None,) * 5


def usable(rows):
    """Of (outcome, group): (group, time, status) where time and status can be used."""
    return [(group, o[1], o[2]) for o, group in rows if o[1] is not None and o[1] >= 0 and o[2] in (0, 1)]


def survival_curves(rows):
    """Kaplan-Meier curves of (group, time, status): group, time, at risk, deaths, share alive."""
    out = []
    for group in {r[0] for r in rows}:
        own, alive = [r[1:] for r in rows if r[0] == group], 1.0
        for t in sorted({t for t, s in own if s == 1}):
            at_risk, deaths = sum(u >= t for u, _ in own), sum(u == t and s == 1 for u, s in own)
            alive *= 1 - deaths / at_risk
            out.append((group, t, at_risk, deaths, alive))
    return out


class PlainCohort:
    """One read of the tables; ``survival`` replaces the table of that name."""

    def __init__(self, data_dir, survival="survival"):
        names = defaultdict(list)
        for gene, name in duckdb_frame("SELECT gene_id, gene_name FROM gene_map WHERE gene_id IS NOT NULL", data_dir).rows:
            names[gene].append(name)
        self.best, self.sums = defaultdict(dict), {}
        for gene, sample, x in duckdb_frame("SELECT gene, patient_id, expression FROM gene_expression WHERE patient_id IS NOT NULL", data_dir).rows:
            for name in names.get(gene, ()):
                sums = self.sums.setdefault(sample, [[], [], []])
                if name in SIGNATURES and x is not None:
                    sums[SIGNATURES[name]].append(x)
                if name in PANEL:
                    held = self.best[sample].get(name)
                    self.best[sample][name] = max((v for v in (held, x) if v is not None), key=high, default=None)
        self.outcomes = {r for r in duckdb_frame(f"SELECT patient_id, survival_time, survival_status FROM {survival}", data_dir).rows if r[0] is not None}
        self.stages = duckdb_frame("SELECT patient_id, cancer_stage FROM phenotype WHERE patient_id IS NOT NULL", data_dir).rows

    def simple_stages(self):
        return {(sample, STAGES.get(stage, stage)) for sample, stage in self.stages if stage}

    def rows(self, panel=PANEL):
        """Outcomes of samples with a measurement of the panel, which hold every value of it or None."""
        return [o for o in self.outcomes if self.best.get(o[0], {}).keys() & set(panel)]

    def value(self, row, marker):
        return self.best[row[0]].get(marker)

    def tertiles(self, rows, marker):
        return tiles(rows, lambda r: (high(self.value(r, marker)), r[0], *map(high, r[1:])), 3)

    def complete(self):
        return [r for r in self.rows() if all(self.value(r, g) is not None for g in PANEL)]

    def moments(self, rows):
        known = {g: [v for r in rows if (v := self.value(r, g)) is not None] for g in PANEL}
        return {g: (len(v), average(v), sample_sd(v)) for g, v in known.items()}

    def standardized(self, moments):
        """z-scores of all rows against the given moments."""
        def z(value, middle, sd):
            return None if value is None or not sd else (value - middle) / sd

        return {r: {g: z(self.value(r, g), *moments[g][1:]) for g in PANEL} for r in self.rows()}

    @cached_property
    def quadrants(self):
        """Axes, exhaustion, composite, quartile and state of each outcome."""
        rows = self.rows()
        quartile = tiles(rows, lambda r: (high(r[1]), r[0], high(r[2])), 4)
        found = {}
        for row, z in self.standardized(self.moments(rows)).items():
            a = of(lambda x, y: x + y, z["CD8A"], z["IFNG"])
            s = of(lambda x, y, w: x + y + w, z["PDCD1"], z["LAG3"], z["CD274"])
            state = "IMMUNE_DESERT"
            if a is not None and s is not None:
                hot, checked = high(a) >= high(0), high(s) >= high(0)
                if hot and checked:
                    state = "AGGRESSIVE_HOT_RESTRAINED" if quartile[row] == 1 else "HOT_RESTRAINED"
                elif hot or checked:
                    state = "INFLAMED_ACTIVE" if hot else "EXHAUSTED_COLD"
            found[row] = (a, s, of(lambda x, y: (x + y) / 2, z["PDCD1"], z["LAG3"]), of(lambda x, y: x * y, a, s), quartile[row], state)
        return found

    @cached_property
    def ici_scores(self):
        """Checkpoint-inhibitor score and response group of each outcome."""
        scores = {
            row: of(lambda c, i, p, g, d: (c + i) * ((p + g) / 2 + d), *(z[g] for g in ("CD8A", "IFNG", "PDCD1", "LAG3", "CD274")))
            for row, z in self.standardized(self.moments(self.complete())).items()
        }

        def falling(row):
            kind, value = high(scores[row])
            return -kind, -value, row[0], *map(high, row[1:])

        names = {1: "high_response_likelihood", 2: "intermediate_response", 3: "low_response_likelihood"}
        return {row: (scores[row], names[tile]) for row, tile in tiles(list(scores), falling, 3).items()}

    @cached_property
    def balance(self):
        """Signature means and immune state of each outcome."""
        found = {}
        for row in self.outcomes:
            if row[0] in self.sums:
                a, s, e = (average(values) for values in self.sums[row[0]])
                state = "balanced_immune_state"
                if a is not None and s is not None:
                    if high(a) > high(s) and e is not None:
                        state = f"activation_dominant_{'effective' if high(e) < high(a) else 'exhausted'}_immunity"
                    elif high(s) > high(a):
                        state = "suppression_dominant_immune_blockade"
                found[row] = (a, s, e, state)
        return found

    def state_outcomes(self):
        groups = defaultdict(list)
        for row, (*_, state) in self.balance.items():
            groups[state].append(row)
        return [(g, len(rows), average([r[1] for r in rows]), mean(r[2] == 1 for r in rows)) for g, rows in groups.items()]


def middle(times):
    known = [t for t in times if t is not None]
    return median(known) if known else None
