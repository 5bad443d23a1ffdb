"""Ranked lexical search: the best documents for each query of a given set, by exact integer scores.

The score is an inner product: the query counts its terms, the document has an impact per term.  As in LEMP, documents are
taken in buckets of falling vector length.  By the Cauchy-Schwarz inequality, a bucket whose longest vector can't reach a
query's best results so far is skipped for that query.  Within a bucket, the product over the query's strongest terms, plus
the most that the rest of both vectors can add, bounds each document.  Those that remain are scored in integers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.decontamination import plain_words
from cohortlens.llm.frames import materialize

#: Queries are sent to the tasks in blocks of at most so many queries and about so many characters.
BLOCK_ITEMS, BLOCK_CHARS = 1024, 8_000_000
BUCKET_ROWS = 1024
#: Strongest terms of a query whose product is formed before a document is scored.
FOCUS = 6
#: Room for rounding in the bounds, which are floating-point numbers.
SLACK = 1 + 1e-6

_COUNTS = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())),
        T.StructField("tf", T.ArrayType(T.IntegerType())),
    ]
)


def _counter(places):
    """Terms of a text: how many in all, and the count of each that a query holds."""

    @F.pandas_udf(_COUNTS)
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = places.value
        for texts in parts:
            rows = []
            for text in texts:
                words = plain_words(text)
                found = [(known[word], k) for word, k in Counter(words).items() if word in known]
                rows.append((len(words), [t for t, _ in found], [k for _, k in found]))
            yield pd.DataFrame(rows, columns=["n", "terms", "tf"])

    return count


def length_norm(n: np.ndarray, docs: int, total: int) -> np.ndarray:
    """How much a document's length dampens its counts: 100 for one of average length."""
    return 100 - 75 + (75 * n * docs) // total


def impacts(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """A term's share of the score by its count, saturating at a million."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * norm)


class QueryBlock:
    """Term weights and the queries' vectors; both sides carry the root of a term's weight."""

    def __init__(self, queries: list[list[tuple[int, int]]], weights: np.ndarray, docs: int, total: int):
        self.weights, self.docs, self.total = weights, docs, total
        self.roots = np.sqrt(weights)
        self.queries = [(np.array([t for t, _ in q], np.int64), np.array([c for _, c in q], np.int64)) for q in queries]
        strength = [counts * self.roots[terms] for terms, counts in self.queries]
        self.length = np.array([math.sqrt(float(s @ s)) for s in strength])
        picked = [np.argsort(-s, kind="stable")[:FOCUS] for s in strength]
        used = np.unique(np.concatenate([terms[p] for (terms, _), p in zip(self.queries, picked)]))
        #: Column of each focus term in the bucket's matrix; the last one takes all other terms.
        self.column = np.full(len(weights), len(used))
        self.column[used] = np.arange(len(used))
        self.focus = np.zeros((len(used) + 1, len(queries)))
        for i, ((terms, _), p) in enumerate(zip(self.queries, picked)):
            self.focus[self.column[terms[p]], i] = strength[i][p]
        self.rest = np.sqrt(np.maximum(self.length**2 - (self.focus**2).sum(axis=0), 0))

    def lengths(self, n: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """The length of each document's vector."""
        owner = np.repeat(np.arange(len(n)), sizes)
        values = self.roots[terms] * impacts(tf, length_norm(n, self.docs, self.total)[owner])
        return np.sqrt(np.bincount(owner, values**2, minlength=len(n)))


class Bests:
    """The best results of each query, and the score that a document must reach to join them."""

    def __init__(self, size: int, least: np.ndarray):
        self.size, self.least, self.heaps = size, least.copy(), [[] for _ in least]

    def offer(self, query: int, score: int, doc_id) -> None:
        """Higher scores win, then smaller ids; a missing id comes last."""
        heap = self.heaps[query]
        entry = (score, doc_id is not None, -(doc_id or 0))
        (heapq.heappush if len(heap) < self.size else heapq.heappushpop)(heap, entry)
        if len(heap) == self.size:
            self.least[query] = max(self.least[query], heap[0][0])

    def rows(self) -> list[tuple]:
        return [(q, -i if known else None, score) for q, heap in enumerate(self.heaps) for score, known, i in heap]


def search_bucket(block: QueryBlock, bests: Bests, ids: list, n, sizes, terms, tf, length) -> None:
    """Offer every document of a bucket that may be among a query's best."""
    open_queries = np.flatnonzero(block.length * length.max() * SLACK >= bests.least)
    if not len(open_queries) or not len(terms):
        return
    owner = np.repeat(np.arange(len(ids)), sizes)
    impact = impacts(tf, length_norm(n, block.docs, block.total)[owner])
    matrix = np.zeros((len(ids), len(block.focus)))
    matrix[owner, block.column[terms]] = block.roots[terms] * impact
    matrix[:, -1] = 0
    focus = block.focus[:, open_queries]
    beside = np.maximum(length[:, None] ** 2 - matrix**2 @ (focus > 0), 0)
    bound = (matrix @ focus + np.sqrt(beside) * block.rest[open_queries]) * SLACK
    scored = impact * block.weights[terms]
    counts = np.zeros(len(block.weights), np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for column, query in enumerate(open_queries):
        alive = np.flatnonzero((bound[:, column] >= bests.least[query]) & (sizes > 0))
        if not len(alive):
            continue
        held, times = block.queries[query]
        counts[held] = times
        spans = sizes[alive]
        ends = np.cumsum(spans)
        at = np.arange(ends[-1]) + np.repeat(starts[alive] - ends + spans, spans)
        scores = np.add.reduceat(scored[at] * counts[terms[at]], ends - spans)
        counts[held] = 0
        for i in np.flatnonzero(scores >= max(bests.least[query], 1)):
            bests.offer(query, int(scores[i]), ids[alive[i]])


def _columns(batch: pa.RecordBatch) -> tuple:
    """Ids, lengths of the texts, terms per document, and the terms and counts of all in one row."""
    terms, tf = batch.column("terms"), batch.column("tf")
    sizes = np.diff(terms.offsets.to_numpy()).astype(np.int64)
    flat = [column.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for column in (terms, tf)]
    return batch.column("id").to_pylist(), batch.column("n").to_numpy().astype(np.int64), sizes, *flat


def _searcher(shared, best: int):
    """Search a task's documents, which come longest vector first."""

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, least = shared.value
        bests = Bests(best, least)
        for batch in parts:
            for start in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = batch.slice(start, BUCKET_ROWS)
                search_bucket(block, bests, *_columns(bucket), bucket.column("length").to_numpy())
        rows = bests.rows()
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])

    return search


def _measurer(shared):
    """Add the length of each document's vector."""

    def measure(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value[0]
        for batch in parts:
            yield batch.append_column("length", pa.array(block.lengths(*_columns(batch)[1:])))

    return measure


def _search_block(texts: DataFrame, items: list[tuple], best: int) -> DataFrame:
    """``item``, ``id`` and ``score`` of the best documents for each query of one block."""
    context = texts.sparkSession.sparkContext
    words = [Counter(plain_words(text)) for _, text in items]
    places = {word: i for i, word in enumerate(sorted(set(chain.from_iterable(words))))}
    counts = materialize(texts.select("id", _counter(context.broadcast(places))("text").alias("c")).select("id", "c.*"))
    docs, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(max(len(places), 1), np.int64)
    for term, df in holding:
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))
    queries = [[(places[word], k) for word, k in q.items()] for q in words]
    block = QueryBlock(queries, weights, docs, max(total, 1))

    measured = T.StructType([*counts.schema.fields, T.StructField("length", T.DoubleType())])
    found = T.StructType([T.StructField(c, T.LongType()) for c in ("query", "id", "score")])
    vectors = counts.where("size(terms) > 0").mapInArrow(_measurer(context.broadcast((block, None))), measured)

    def results(rows: DataFrame, least: np.ndarray) -> DataFrame:
        return rows.mapInArrow(_searcher(context.broadcast((block, least)), best), found)

    # Each task's longest vectors come first: the best that any task reaches with them, all can ask of the rest.
    ordered = vectors.sortWithinPartitions(F.desc("length"))
    longest = ordered.where(F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) < BUCKET_ROWS)
    least = np.zeros(len(items), np.int64)
    reached = results(longest, least).groupBy("query", F.spark_partition_id().alias("task")).agg(F.min("score").alias("least"), F.count("query").alias("n"))
    for query, score in reached.where(F.col("n") == best).groupBy("query").agg(F.max("least")).collect():
        least[query] = score
    hits = results(ordered, least)
    order = W.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return materialize(ranked.select("query", "rank", "id", "score"))


def _blocks(items: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Cut the queries into blocks that the driver and every task can hold."""
    block, size = [], 0
    for item in items:
        if block and (len(block) == BLOCK_ITEMS or size + len(item[1] or "") > BLOCK_CHARS):
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item[1] or "")
    if block:
        yield block


def search_documents(
    docs: DataFrame, queries: DataFrame, best: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The ``best`` documents for each query: ``item_col``, ``rank``, ``id_col`` and ``score``.

    A term is a run of letters, digits and non-ASCII characters, with A-Z lower-cased.  With N documents that have terms,
    L terms in all and df documents that hold a term, its weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``.  A document with
    n terms scores ``weight * (10**9 tf div (1000 tf + 8 m))`` for each term of the query, repeats included; tf is the term's count in the
    document and m is ``25 + 75 n N div L``.  Only scores above 0 are listed.  Equal scores go by ascending id, which is an integer; a NULL id comes last.

    ``queries`` is the query set, with ``item_col`` and ``text_col``; exact repeats count once.  It is taken in blocks of at most ``BLOCK_ITEMS``, each
    of which is held against every document.  NULL and empty texts have no terms and neither find nor are found.  Texts of any length are read whole.
    Other columns are ignored, and rows that repeat a document are ranked each.  Empty tables give an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = queries.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).distinct()
    kind, done = items.schema["item"].dataType, []
    for block in _blocks(map(tuple, items.toLocalIterator())):
        names = F.array(*[F.lit(item).cast(kind) for item, _ in block])
        found = _search_block(texts, block, best)
        done.append(found.select(F.get(names, F.col("query").cast("int")).alias("item"), "rank", "id", "score"))
    nothing = items.limit(0).select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, done, nothing).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
