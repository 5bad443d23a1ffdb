"""Benchmark decontamination by winnowed word fingerprints.

Of every ``GUARANTEE`` consecutive ``GRAM``-word runs the one with the smallest hash is kept as a
fingerprint, on both sides.  The choice depends on those words alone, so any shared passage of
``window`` words or more has a fingerprint in common.  Each common fingerprint is extended to
the windows around it, and whole windows decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.frames import materialize
from cohortlens.llm.shingles import rolled, word_hashes

GRAM = 7
BLOCK_CHARS = 32_000_000

_SEPARATORS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 32 for b in range(256)
)
_HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SEPARATORS).split()


def winnow(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest (then last) hash of every ``span`` consecutive ones."""
    if len(grams) < span:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, span)
    return np.unique(np.arange(len(views)) + span - 1 - np.argmin(views[:, ::-1], axis=1))


class PassageIndex:
    """The fingerprints and windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window, self.span = window, window - GRAM + 1
        fingerprints, owners = [], defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            hashes = word_hashes(plain_words(text))
            if len(hashes) >= window:
                grams = rolled(hashes, GRAM)
                fingerprints.append(grams[winnow(grams, self.span)])
            width = min(window, len(hashes))
            for key in np.unique(rolled(hashes, width)).tolist() if width else []:
                owners[width][key].add(item_id)
        self.fingerprints = np.unique(np.concatenate(fingerprints)) if fingerprints else np.empty(0, np.uint64)
        self.owners = {width: {k: tuple(v) for k, v in found.items()} for width, found in owners.items()}
        self.windows = {width: np.array(sorted(found), np.uint64) for width, found in owners.items()}

    def find(self, hashes: np.ndarray) -> tuple[list[int], set[str | None]]:
        """Positions of the words inside any item's window, and those items."""
        hit, items = np.zeros(len(hashes) + 1, np.int32), set()
        for width, known in self.windows.items():
            runs = rolled(hashes, width)
            if width == self.window:
                starts = self._near_fingerprints(hashes, len(runs))
                starts = starts[_among(runs[starts], known)]
            else:
                starts = np.flatnonzero(_among(runs, known))
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + width, -1)
            for key in np.unique(runs[starts]).tolist():
                items.update(self.owners[width][key])
        return np.flatnonzero(np.cumsum(hit[:-1])).tolist(), items

    def _near_fingerprints(self, hashes: np.ndarray, runs: int) -> np.ndarray:
        grams = rolled(hashes, GRAM)
        at = winnow(grams, self.span)
        at = at[_among(grams[at], self.fingerprints)]
        starts = np.unique(at[:, None] - np.arange(self.span))
        return starts[(starts >= 0) & (starts < runs)]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _finder(index):
    @F.pandas_udf(_HITS)
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        passages = index.value
        for texts in parts:
            rows = []
            for text in texts:
                hashes = word_hashes(plain_words(text))
                hits, items = passages.find(hashes)
                rows.append((len(hashes), hits, sorted(items - {None})))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return find


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated`` added.

    A word is hit if it lies inside a run of ``window`` words that a benchmark item holds
    too.  An item of fewer words counts as one run.  ``items`` lists the ids (as strings,
    sorted) of the items with such runs.  A document is contaminated if at least
    ``min_share`` of its words are hit, and at least one.

    The benchmark is the query set: it is read in blocks of about ``BLOCK_CHARS`` characters,
    each sent to all tasks, and every document is held against every block.  A block's results are
    stored before the next one is sent, so tasks hold one at a time.  Texts are read whole, however long.

    A NULL or empty text has no words and is clean.  Items without words match nothing, and
    items without an id hit words but are not listed.  Repeated rows are judged alike.  Columns
    that carry one of the added names are replaced; all others are kept.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_CHARS))
    added = ["n_words", "n_hit", "items", "contaminated"]
    kept = docs.drop(*added)
    found, index = kept, None
    for block in range(blocks):
        if index:
            found = materialize(found)
            index.unpersist(blocking=True)
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(PassageIndex([tuple(row) for row in part.toLocalIterator()], window))
        found = found.withColumn(f"__found_{block}", _finder(index)(F.col(text_col)))
    columns = [F.col(f"__found_{block}") for block in range(blocks)]
    hits = reduce(F.array_union, [c["hits"] for c in columns])
    listed = reduce(F.array_union, [c["items"] for c in columns])
    return (
        found.withColumn("n_words", columns[0]["n_words"])
        .withColumn("n_hit", F.size(hits).cast("long"))
        .withColumn("items", F.array_sort(listed))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") / F.greatest("n_words", F.lit(1)) >= F.lit(min_share)))
        .select(*kept.columns, *added)
    )
