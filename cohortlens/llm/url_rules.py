"""URL allow and block rules, matched by one bit-parallel automaton for all globs.

Every glob is a row of bits, one per literal byte, packed one after another into 64-bit words.
A step of the automaton reads one byte of each URL of a batch and moves all globs of all URLs
at once (Shift-And); a ``*`` is a bit that keeps itself set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: (verdict, rule): a host with its subdomains, then the start of the path.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Hosts to block where no site rule fits; ``*`` stands for any run of characters.
HOST_GLOBS = ("*spam*", "*casino*", "*-pills.*", "*-bets.*", ".ads-*", "*.ads-*", "*porn*", "*torrent*")

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = {c: c + 32 for c in range(65, 91)}
_VERDICTS = T.StructType([T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")])


def host_and_path(url: str | None) -> tuple[str, str]:
    """The lower-cased host and the path of a URL; both empty if it has no ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class GlobAutomaton:
    """Tells for each text which globs fit it from its first byte on.

    A glob has to fit a beginning of the text; the rest of the text may be anything.
    """

    def __init__(self, globs: Sequence[str]):
        literals, stars, first, last = [], [], [], []
        for glob in globs:
            first.append(len(literals))
            pieces = glob.encode().split(b"*")
            literals.append(None)
            stars.append(False)
            for k, piece in enumerate(pieces):
                stars[-1] |= k > 0
                literals += piece
                stars += [False] * len(piece)
            last.append(len(literals) - 1)
        self.words = max(1, -(-len(literals) // 64))
        self.fits = np.zeros((256, self.words), np.uint64)
        self.stays = np.zeros(self.words, np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for at, literal in enumerate(literals):
            word, bit = at // 64, np.uint64(1) << np.uint64(at % 64)
            if literal is not None:
                self.fits[literal, word] |= bit
            if stars[at]:
                self.stays[word] |= bit
        for at in first:
            self.start[at // 64] |= np.uint64(1) << np.uint64(at % 64)
        self.last = np.array(last, np.int64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A row of booleans per text, one per glob."""
        sizes = np.array([len(text) for text in texts])
        order = np.argsort(-sizes, kind="stable")
        sizes, live = sizes[order], len(texts)
        flat = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        state = np.tile(self.start, (len(texts), 1))
        seen = state.copy()
        for at in range(int(sizes[0]) if live else 0):
            while sizes[live - 1] <= at:
                live -= 1
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.fits[flat[begin[:live] + at]]
            moved |= now & self.stays
            state[:live] = moved
            seen[:live] |= moved
        out = np.empty((len(texts), len(self.last)), bool)
        out[order] = (seen[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1)
        return out


def _judge(site_rules: Sequence[tuple[str, str]], host_globs: Sequence[str]):
    ranked = sorted(site_rules, key=lambda rule: -len(rule[1]))
    globs = [f"*.{rule.partition('/')[0]}#/{rule.partition('/')[2]}" for _, rule in ranked]
    verdicts = [verdict for verdict, _ in ranked] + ["block"] * len(host_globs) + ["allow"]
    rules = [rule for _, rule in ranked] + [None] * (len(host_globs) + 1)

    @F.pandas_udf(_VERDICTS)
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton([*globs, *(f"{glob}#" if glob.endswith("*") else f"{glob}*#" for glob in host_globs)])
        for urls in parts:
            split = [host_and_path(url) for url in urls]
            # '#' can be in neither part, so it marks the end of the host.
            fits = automaton.match([f".{host}#{path}".encode("utf-8", "surrogatepass") for host, path in split])
            best = np.argmax(np.column_stack([fits, np.ones(len(split), bool)]), axis=1) if split else []
            yield pd.DataFrame(
                [(*parts_, rules[i], verdicts[i]) for parts_, i in zip(split, best)], columns=_VERDICTS.names
            )

    return judge


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[tuple[str, str]] = SITE_RULES,
    host_globs: Sequence[str] = HOST_GLOBS,
    url_col: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) added.

    A site rule fits its host and all subdomains, if the path starts with the rule's
    path.  The longest fitting rule decides.  Where none fits, ``rule`` is NULL, a host glob
    blocks and anything else is allowed.

    A NULL URL, or one without ``://``, has an empty host and path and is allowed.  Columns that
    carry one of the added names are replaced; all others are kept, repeated rows too.
    """
    kept = pages.drop(*(c for c in _VERDICTS.names if c != url_col))
    judged = kept.withColumn("__judged", _judge(site_rules, host_globs)(F.col(url_col)))
    return judged.select(*kept.columns, *(F.col("__judged")[c].alias(c) for c in _VERDICTS.names))
