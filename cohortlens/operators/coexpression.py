"""Correlation of all pairs of genes, keeping only each gene's closest partners.

Genes are cut into a few large blocks, and the samples are stored once with one column per block.  One task holds a pair of
blocks: it reads only their two columns, and adds up what the correlations need over the samples that have both genes.  So
nothing is shuffled for the comparison, and each pair of blocks leaves a short list per gene instead of a table of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ranking import materialize
from cohortlens.session import FEW_ROWS, output_root, settings

#: A task holds six sums for each pair of genes of two blocks, which makes about 200 MB.
BLOCK_GENES = 2048
#: Samples that have a larger share of a task's pairs are multiplied as whole matrices.
DENSE = 0.05
#: Entries of samples that are multiplied at a time.
ENTRIES = 2**20
#: Genes whose sums are added up at a time.
SUMMED_GENES = 32
#: Genes whose partners are listed at a time.
LISTED_GENES = 256
#: A variance below this share of the mean square is rounding: the gene has one value there.
FLAT = 1e-12

FIELDS = [("gene", pa.int64()), ("partner", pa.int64()), ("shared_samples", pa.int64()), ("correlation", pa.float64()), ("strength", pa.float64())]
SCHEMA = "gene long, partner long, shared_samples long, correlation double, strength double"


class BlockPair:
    """Sums over shared samples for every pair of a gene of block ``a`` with one of block ``b``: n, x, y, x * x, y * y and x * y.

    If ``centred``, values are taken from about their gene's mean, which keeps the sums small and leaves correlations as they are.
    """

    def __init__(self, a: int, b: int, size: int, centred: bool = False):
        self.a, self.b, self.size = a, b, size
        self.sums = np.zeros((6, size, size))
        self.levels = np.full((2, size), np.nan if centred else 0.0)
        self.waiting, self.entries = [], 0

    def add(self, x: pa.ListArray, y: pa.ListArray) -> None:
        """Add samples by their entries (place in the block, value) in each of the blocks."""
        self.waiting.append((x, y))
        self.entries += len(x.flatten()) + len(y.flatten())
        if self.entries >= ENTRIES:
            self.multiply()

    def multiply(self) -> None:
        if not self.waiting:
            return
        (at_x, gene_x, x), (at_y, gene_y, y) = (self._entries(pa.concat_arrays(lists)) for lists in zip(*self.waiting))
        self.waiting, self.entries = [], 0
        x, y = (self._levelled(*side) for side in zip(self.levels, (gene_x, gene_y), (x, y)))
        sizes_x, sizes_y = np.diff(at_x), np.diff(at_y)
        dense = sizes_x * sizes_y > DENSE * self.size**2
        if dense.any():
            in_x, in_y = self._matrix(dense, at_x, gene_x, np.ones(len(x))), self._matrix(dense, at_y, gene_y, np.ones(len(y)))
            all_x, all_y = self._matrix(dense, at_x, gene_x, x), self._matrix(dense, at_y, gene_y, y)
            for k, (left, right) in enumerate(
                [(in_x, in_y), (all_x, in_y), (in_x, all_y), (all_x**2, in_y), (in_x, all_y**2), (all_x, all_y)]
            ):
                self.sums[k] += left.T @ right
        # All others pair by pair, a few genes at a time, so that their sums stay in the processor's cache.
        owner = np.repeat(np.arange(len(dense)), sizes_x)
        order = np.argsort(np.where(dense[owner], self.size, gene_x), kind="stable")
        gene, x, sizes, starts = gene_x[order], x[order], sizes_y[owner[order]], at_y[owner[order]]
        gene[len(gene) - int(sizes_x[dense].sum()) :] = self.size
        for first in range(0, self.size, SUMMED_GENES):
            last = min(first + SUMMED_GENES, self.size)
            part = slice(*np.searchsorted(gene, [first, last]))
            n = sizes[part]
            if not n.sum():
                continue
            place = np.arange(n.sum()) + np.repeat(starts[part] - np.cumsum(n) + n, n)
            cell = np.repeat((gene[part].astype(np.int64) - first) * self.size, n) + gene_y[place]
            own, other = np.repeat(x[part], n), y[place]
            for k, value in enumerate((None, own, other, own * own, other * other, own * other)):
                self.sums[k, first:last] += np.bincount(cell, value, (last - first) * self.size).reshape(-1, self.size)

    @staticmethod
    def _levelled(levels: np.ndarray, genes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Values from their gene's level; a new one is the mean over the first samples that have the gene."""
        new = np.isnan(levels[genes])
        if new.any():
            counts, sums = np.bincount(genes[new], minlength=len(levels)), np.bincount(genes[new], values[new], len(levels))
            found = counts > 0
            levels[found] = sums[found] / counts[found]
        return values - levels[genes]

    @staticmethod
    def _entries(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets, entries = lists.offsets.to_numpy(), lists.flatten()
        return offsets - offsets[0], *(entries.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))

    def _matrix(self, chosen: np.ndarray, offsets: np.ndarray, genes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """One row per chosen sample, zero where it lacks the gene."""
        sizes = np.diff(offsets)
        out, kept = np.zeros((chosen.sum(), self.size)), np.repeat(chosen, sizes)
        out[np.repeat(np.cumsum(chosen) - 1, sizes)[kept], genes[kept]] = values[kept]
        return out

    def best(self, least: int, keep: int, apart: set[tuple[int, int]]) -> Iterator[tuple[np.ndarray, ...]]:
        """Each gene's strongest partners here, equal ones in the order of the genes."""
        self.multiply()
        first, second = self.a * self.size, self.b * self.size
        sides = [(first, second, self.sums)]
        if self.a != self.b:
            sides.append((second, first, self.sums.swapaxes(1, 2)))
        for own, other, sums in sides:
            hidden = np.array([(g - own, h - other) for pair in apart for g, h in (pair, pair[::-1])
                               if 0 <= g - own < self.size and 0 <= h - other < self.size], int).reshape(-1, 2)
            for start in range(0, self.size, LISTED_GENES):
                n, x, y, xx, yy, xy = sums[:, start : start + LISTED_GENES]
                with np.errstate(all="ignore"):
                    spread_x, spread_y = n * xx - x * x, n * yy - y * y
                    correlation = np.round(np.clip((n * xy - x * y) / np.sqrt(spread_x * spread_y), -1, 1), 6)
                strength = np.abs(correlation) * np.sqrt(n)
                strength[(n < least) | (spread_x <= FLAT * n * xx) | (spread_y <= FLAT * n * yy)] = -1
                here = hidden[(hidden[:, 0] >= start) & (hidden[:, 0] < start + len(n))]
                strength[here[:, 0] - start, here[:, 1]] = -1
                if self.a == self.b:
                    rows = np.arange(len(n))
                    strength[rows, rows + start] = -1
                last = max(0, self.size - keep)
                rows, columns = np.nonzero(strength >= np.maximum(np.partition(strength, last, axis=1)[:, last, None], 0))
                order = np.lexsort((columns, -strength[rows, columns], rows))
                rows, columns = rows[order], columns[order]
                # Equal strengths may leave more than asked for.
                kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < keep
                cells = rows, columns = rows[kept], columns[kept]
                yield rows + start + own, columns + other, n[cells].astype(np.int64), correlation[cells], strength[cells]


def closest_partners(values: DataFrame, apart: DataFrame, least_shared: int = 20, keep: int = 10, block: int = BLOCK_GENES,
                     measured: DataFrame | None = None) -> DataFrame:
    """The ``keep`` partners of each gene with the largest |correlation| * sqrt(shared samples).

    ``values`` holds one row per ``gene_name`` and ``patient_id`` with a finite ``expression``; ``apart`` has pairs of symbols
    ``gene_name, other`` that are not compared.  Two genes are compared over the samples that have both, if there are at least ``least_shared`` and neither
    has a single value there.  ``measured`` may give the ``gene_name`` of each measurement behind ``values``: counting them is cheaper than
    working out all values once more.  Columns: ``gene_name``, ``partner``, ``partner_rank``, ``shared_samples``, ``correlation`` (six places) and ``strength``.
    """
    spark = values.sparkSession
    # Genes with fewer measurements have no partner.
    counts = (values if measured is None else measured).groupBy("gene_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_shared)
    genes = materialize(counts.select("gene_name", (F.row_number().over(Window.orderBy("gene_name")) - 1).alias("gene")))
    names = {row["gene_name"]: row["gene"] for row in genes.collect()}
    pairs = {tuple(sorted((names[a], names[b]))) for a, b in apart.select("gene_name", "other").collect() if a in names and b in names}
    blocks = max(1, -(-len(names) // block))
    size = max(1, -(-len(names) // blocks))

    entry = F.struct((F.col("gene") % size).alias("gene"), F.col("expression").alias("value"))
    columns = [F.collect_list(F.when(F.expr(f"gene div {size}") == b, entry)).alias(f"block_{b}") for b in range(blocks)]
    stored = f"{output_root(spark)}/profiles"
    # The driver has just listed the genes, so every task can hold them too.
    values.join(F.broadcast(genes), "gene_name").groupBy("patient_id").agg(*columns).drop("patient_id").write.parquet(stored)
    profiles = spark.read.parquet(stored)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                held = held or BlockPair(batch.column("a")[0].as_py(), batch.column("b")[0].as_py(), size, centred=True)
                held.add(batch.column("x"), batch.column("y"))
        for found in held.best(least_shared, keep, pairs) if held else ():
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(found, FIELDS)], names=[name for name, _ in FIELDS])

    tiles = [
        profiles.select(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"block_{a}").alias("x"), F.col(f"block_{b}").alias("y"))
        .where("size(x) > 0 AND size(y) > 0").coalesce(1)
        for a in range(blocks) for b in range(a, blocks)
    ]
    # Without the second setting Spark joins inputs of one partition each to a single one.
    with settings(spark, FEW_ROWS | {"spark.sql.unionOutputPartitioning": "false"}):
        found = materialize(reduce(DataFrame.union, tiles).mapInArrow(compare, SCHEMA))
    order = Window.partitionBy("gene").orderBy(F.desc("strength"), "partner")
    best = found.withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= keep)
    owner, partner = (genes.select(F.col("gene").alias(at), F.col("gene_name").alias(name)) for at, name in (("gene", "gene_name"), ("partner", "partner_name")))
    return best.join(owner, "gene").join(partner, "partner").select(
        "gene_name", F.col("partner_name").alias("partner"), "partner_rank", "shared_samples", "correlation", "strength"
    )
