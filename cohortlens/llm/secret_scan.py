"""Secrets in texts: rules for well-known forms, and a small character network for all others.

Every string that could be a credential is a candidate.  A convolutional network over its characters and those around it
tells secrets from other strings.  It is trained on three quarters of all labelled findings, and its scores are calibrated on the
others.  A candidate is reported from a probability of one half, or from less where a required share of the secrets would be missed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.frames import materialize
from cohortlens.llm.linear import fit_logistic, sigmoid

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE = 12
#: Strings long enough to be a credential that hold a digit or change from small to capital letters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{12,}={0,2}")
_TELLING = re.compile(r"[0-9]|[a-z][A-Z]")
_SHAPE = str.maketrans(string.ascii_letters + string.digits, "a" * 52 + "0" * 10)
BEFORE, AFTER = 24, 16
#: Kinds of findings in the order in which those with the same start are listed.
KINDS = ["assign", "access", "hex", "model"]
RECALL = 0.98
#: With fewer findings of one label there is nothing to learn from.
FEWEST = 20
#: Findings that one task works through at least; more tasks would only wait for each other.
TASK_FINDINGS = 2_000

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType())])
_CANDIDATES = T.ArrayType(
    T.StructType([*SPAN.fields, T.StructField("context", T.ArrayType(T.StringType())), T.StructField("label", T.IntegerType())])
)
_SCAN = T.StructType([T.StructField("base", T.ArrayType(SPAN)), T.StructField("candidates", _CANDIDATES)])


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the rules find, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple]:
    """Every candidate with its surroundings and a label.

    Assigned values and access keys are secrets.  What only looks like a long number is neither labelled nor reported again.  Of the
    surroundings only the shape is kept, letters as ``a`` and digits as ``0``, so that the network can't learn the rules' own words.
    """
    found = []
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if not _TELLING.search(match[0]):
            continue
        kinds = {kind for begin, kind, stop in base if begin < end and start < stop}
        label = 1 if kinds & {0, 1} else None if kinds else 0
        before, after = text[max(0, start - BEFORE) : start], text[end : end + AFTER]
        found.append((start, 3, end, [before.translate(_SHAPE), match[0], after.translate(_SHAPE)], label))
    return found


@F.pandas_udf(_SCAN)
def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base = rule_spans(text or "")
        rows.append((base, candidates(text or "", base)))
    return pd.DataFrame(rows, columns=["base", "candidates"])


class CharacterNetwork:
    """One convolution over single characters, the maximum before, inside and after the candidate, and a logistic output."""

    WIDTH, FILTERS, SYMBOLS = 5, 16, 128

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.parts = [
            rng.normal(0, 0.1, (self.WIDTH, self.SYMBOLS, self.FILTERS)),
            rng.normal(0, 0.1, (3 * self.FILTERS)),
            np.zeros(1),
        ]

    def _pooled(self, contexts: list[list[str]]) -> tuple[np.ndarray, ...]:
        """Responses at all characters, their maxima per region, and where regions start.  Regions may have any length."""
        regions = [region + "\0" * self.WIDTH for context in contexts for region in context]
        sizes = np.array([len(region) for region in regions])
        codes = np.frombuffer("".join(regions).encode("ascii", "replace") + b"\0" * (self.WIDTH - 1), np.uint8) & 127
        size = len(codes) - self.WIDTH + 1
        responses = sum(self.parts[0][k][codes[k : k + size]] for k in range(self.WIDTH))
        ends = np.cumsum(sizes)
        inside = np.column_stack([ends - sizes, ends - self.WIDTH + 1]).ravel()  # what starts later sees the next region
        return responses, np.maximum.reduceat(responses, inside)[::2], sizes, codes

    def logits(self, contexts: list[list[str]], step: int = 512) -> np.ndarray:
        """The output before calibration, in hundredths, so that a count of every value stays small."""
        out = [np.zeros(0)]
        for i in range(0, len(contexts), step):
            peaks = self._pooled(contexts[i : i + step])[1]
            out.append(np.maximum(peaks, 0).reshape(-1, 3 * self.FILTERS) @ self.parts[1] + self.parts[2])
        return np.round(np.clip(np.concatenate(out), -35, 35), 2)

    def gradient(self, contexts: list[list[str]], labels: np.ndarray, weights: np.ndarray, step: int = 512) -> list[np.ndarray]:
        """The slope of the weighted loss over the findings, for each of the parts."""
        total = [np.zeros_like(part) for part in self.parts]
        for i in range(0, len(contexts), step):
            part = self._gradient(contexts[i : i + step], labels[i : i + step], weights[i : i + step])
            total = [a + b for a, b in zip(total, part)]
        return total

    def _gradient(self, contexts: list[list[str]], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        responses, peaks, sizes, codes = self._pooled(contexts)
        features = np.maximum(peaks, 0).reshape(len(contexts), -1)
        error = (sigmoid(features @ self.parts[1] + self.parts[2]) - labels) * weights
        back = (error[:, None] * self.parts[1] * (features > 0)).reshape(peaks.shape)
        region = np.repeat(np.arange(len(sizes)), sizes)
        at, channel = np.nonzero(responses == peaks[region])
        _, first = np.unique(region[at] * self.FILTERS + channel, return_index=True)
        at, channel = at[first], channel[first]
        kernel = np.zeros_like(self.parts[0])
        for k in range(self.WIDTH):
            np.add.at(kernel[k], (codes[at + k], channel), back[region[at], channel])
        return [kernel, error @ features, error.sum(keepdims=True)]

    def fit(self, gradient: Callable[[], list[np.ndarray]], size: int, rate: float = 0.01) -> None:
        """Adam steps; ``gradient`` gives the slope over all ``size`` findings for the parts as they are.

        Some findings have a wrong label.  Where there are few, more steps would learn those by heart.
        """
        first, second = [0.0] * 3, [0.0] * 3
        for step in range(1, min(max(size // 15, 12), 60) + 1):
            for i, slope in enumerate(gradient()):
                slope = slope + 1e-4 * self.parts[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                self.parts[i] = self.parts[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)


def shape(candidate: str) -> int:
    """Digits and marks only, hexadecimal, or mixed: each shape has its own threshold."""
    return 0 if not re.search("[A-Za-z]", candidate) else 1 if re.fullmatch("[0-9a-fA-F]+", candidate) else 2


class SecretModel:
    """The network with calibrated scores and a threshold per shape."""

    def __init__(self, contexts: list[list[str]], labels: np.ndarray, recall: float = RECALL):
        held = np.arange(len(labels)) % 4 == 0
        known, marks = [c for c, out in zip(contexts, held) if not out], labels[~held]
        weights = np.where(marks == 1, 0.5 / max(marks.sum(), 1), 0.5 / max((1 - marks).sum(), 1))
        self.network = CharacterNetwork()
        self.network.fit(lambda: self.network.gradient(known, marks, weights), len(known))
        kept = [c for c, out in zip(contexts, held) if out]
        self._calibrate(self.network.logits(kept), np.array([shape(c[1]) for c in kept]), labels[held], np.ones(len(kept)), recall)

    @classmethod
    def of_findings(cls, findings: DataFrame, recall: float = RECALL) -> SecretModel:
        """The model of a table of findings with ``context``, ``label`` and ``held``: whether a finding is kept from training."""
        model = cls.__new__(cls)
        model.network = CharacterNetwork()
        known = findings.where("not held")
        sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
        known = known.coalesce(1 + sum(sizes.values()) // TASK_FINDINGS)
        model.network.fit(lambda: _summed_gradient(known, model.network, sizes), sum(sizes.values()))
        counts = _counted_logits(findings.where("held"), model.network)
        model._calibrate(*[counts[c].to_numpy(float) for c in ("logit", "shape", "label", "count")], recall)
        return model

    def _calibrate(self, logits: np.ndarray, shapes: np.ndarray, marks: np.ndarray, counts: np.ndarray, recall: float) -> None:
        self.scale = fit_logistic(logits[:, None], marks, counts=counts)
        scores, secret = self._calibrated(logits), marks == 1
        overall = self._least(scores[secret], counts[secret], recall)
        self.thresholds = [self._least(scores[which], counts[which], recall, overall) for which in (secret & (shapes == s) for s in range(3))]

    def _calibrated(self, logits: np.ndarray) -> np.ndarray:
        return sigmoid(logits * self.scale[0] + self.scale[1])

    @staticmethod
    def _least(scores: np.ndarray, counts: np.ndarray, recall: float, default: float = 0.5) -> float:
        """The threshold: ``default``, or less if not even the share ``recall`` of the scores reaches it."""
        if not len(scores):
            return default
        order = np.argsort(scores)
        upto = np.cumsum(counts[order])
        return min(default, float(scores[order][np.searchsorted(upto, int((1 - recall) * upto[-1]), "right")]))

    def secrets(self, contexts: list[list[str]]) -> np.ndarray:
        """Which candidates are secrets."""
        return self._calibrated(self.network.logits(contexts)) >= np.array([self.thresholds[shape(c[1])] for c in contexts])


def _summed_gradient(findings: DataFrame, network: CharacterNetwork, sizes: dict[int, int]) -> list[np.ndarray]:
    """The gradient over all findings, summed in each task and then over the tasks; both labels weigh the same."""

    def slopes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = [np.zeros_like(part) for part in network.parts]
        for rows in parts:
            labels = rows["label"].to_numpy(float)
            weights = np.where(labels == 1, 0.5 / sizes.get(1, 1), 0.5 / sizes.get(0, 1))
            total = [a + b for a, b in zip(total, network.gradient([list(c) for c in rows["context"]], labels, weights))]
        yield pd.DataFrame({"slope": [np.concatenate([part.ravel() for part in total]).tobytes()]})

    flat = sum(np.frombuffer(row["slope"]) for row in findings.mapInPandas(slopes, "slope binary").toLocalIterator())
    ends = np.cumsum([part.size for part in network.parts])[:-1]
    return [piece.reshape(part.shape) for piece, part in zip(np.split(flat, ends), network.parts)]


def _counted_logits(findings: DataFrame, network: CharacterNetwork) -> pd.DataFrame:
    """How many findings have each output of the network, by shape and label."""

    def logits(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            contexts = [list(c) for c in rows["context"]]
            yield pd.DataFrame({"logit": network.logits(contexts), "shape": [shape(c[1]) for c in contexts], "label": rows["label"]})

    counted = findings.mapInPandas(logits, "logit double, shape int, label int").groupBy("logit", "shape", "label").count()
    return pd.DataFrame(counted.collect(), columns=counted.columns)


def labelled_findings(scans: DataFrame) -> DataFrame:
    """Surroundings and label of every different candidate that has one; a hash keeps a quarter of them from training."""
    found = scans.select(F.explode("candidates").alias("c")).select("c.context", "c.label").where("label is not null").distinct()
    return found.withColumn("held", F.pmod(F.xxhash64("context"), F.lit(4)) == 0)


def find_secrets(docs: DataFrame, recall: float = RECALL, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, with ``base`` and ``spans`` added: what the rules find, and that with the network's findings.

    Both list ``start``, ``kind`` (a place in ``KINDS``) and ``end`` in code points, the end not included, by start and kind.  The
    network judges every string of 12 or more characters that may be a credential, and adds those that no rule found.  It learns from all
    different candidates with a label: those that a rule recognises as assigned or access keys are secrets, those that no rule matches are not.
    With fewer than 20 of either, only the rules decide.

    NULL and empty texts hold no secrets.  Texts are read whole, however long.  Columns named ``base`` or ``spans`` are replaced; all others are
    kept, repeated rows too.  An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in (text_col, "base", "spans")]
    scans = materialize(docs.select(F.struct(F.lit(0), *others).alias("others"), _scan(F.col(text_col)).alias("scan")).select("others", "scan.*"))
    findings = materialize(labelled_findings(scans))
    sizes = [row["count"] for row in findings.groupBy("label").count().collect()]
    spans = F.col("base")
    if len(sizes) == 2 and min(sizes) >= FEWEST:
        model = SecretModel.of_findings(findings, recall)

        @F.pandas_udf(T.ArrayType(T.BooleanType()))
        def judge(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in parts:
                sizes = [len(row) for row in rows]
                secret = model.secrets([list(context) for row in rows for context in row])
                yield pd.Series([part.tolist() for part in np.split(secret, np.cumsum(sizes)[:-1])] if sizes else [], dtype=object)

        fresh = F.filter("candidates", lambda c: c["label"] == 0)
        judged = F.arrays_zip(fresh.alias("span"), judge(F.transform(fresh, lambda c: c["context"])).alias("secret"))
        added = F.transform(F.filter(judged, lambda c: c["secret"]), lambda c: F.struct(*[c["span"][f].alias(f) for f in SPAN.names]))
        spans = F.array_sort(F.concat("base", added))
    return scans.select(*[F.col("others").getField(c).alias(c) for c in others], "base", spans.alias("spans"))


def spelled_spans(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
