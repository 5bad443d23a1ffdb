"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, exact confirmation.

A signature holds ``CHUNKS x SLOTS`` 16-bit MinHash values.  Two signatures that
differ in at most ``2 * CHUNKS - 1`` of them have, by pigeonhole, a chunk with at most one
difference.  So every document enters one index per chunk and left-out slot, and all
pairs within that distance meet.  A pair of similarity 0.85 is missed with a
probability of about 6e-6, one of similarity 0.8 with about 2e-4.

Documents under one index key are compared with the key's first document only.  What
that comparison does not link is then compared exactly with the other documents of the
same leader, in blocks of bounded size.  No pair list of a large group is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.components import connected_components
from cohortlens.llm.frames import materialize, text_key
from cohortlens.llm.shingles import MIX, MinHasher, shingle_set

CHUNKS, SLOTS = 8, 6
#: Bounds of a block of documents that are compared with each other in one task.
BLOCK_ROWS, BLOCK_CHARS = 1024, 64_000_000

_SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.BinaryType()),
        T.StructField("signature", T.BinaryType()),
    ]
)


def _sketcher(width: int):
    @F.pandas_udf(_SKETCH)
    def sketch(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = MinHasher(CHUNKS * SLOTS)
        for texts in parts:
            rows = []
            for text in texts:
                found = shingle_set(text, width)
                if len(found):
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), hasher.signature(found).tobytes()))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "node", "signature"])

    return sketch


@F.pandas_udf(T.ArrayType(T.LongType()))
def index_keys(signatures: pd.Series) -> pd.Series:
    """One key per chunk and left-out slot of each signature."""
    if not len(signatures):
        return pd.Series([], dtype=object)
    values = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(signatures), CHUNKS, SLOTS).astype(np.uint64)
    place = np.arange(1, CHUNKS * SLOTS + 1, dtype=np.uint64).reshape(CHUNKS, SLOTS)
    terms = (values + np.uint64(1)) * MIX + place * np.uint64(0xA0761D6478BD642F)
    terms ^= terms >> np.uint64(31)
    terms *= MIX
    terms ^= terms >> np.uint64(30)
    keys = terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms + place * MIX
    return pd.Series(list(keys.reshape(len(signatures), -1).view(np.int64)))


def _linked(shared: np.ndarray, left: int, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (left + right - shared)


def _confirmer(width: int, percent: int):
    @F.pandas_udf(T.BooleanType())
    def confirm(texts: pd.Series, leaders: pd.Series) -> pd.Series:
        held, leader_set, out = None, None, []
        for text, leader in zip(texts, leaders):
            if held is None or leader != held:
                held, leader_set = leader, shingle_set(leader, width)
            own = shingle_set(text, width)
            shared = len(np.intersect1d(own, leader_set, assume_unique=True))
            out.append(bool(_linked(shared, len(own), len(leader_set), percent)))
        return pd.Series(out, dtype=bool)

    return confirm


def _block_linker(width: int, percent: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the probes and all documents of one block, one per merged pair of groups."""
        rows = rows.sort_values("probe", ascending=False).drop_duplicates("node")
        sets = [shingle_set(text, width) for text in rows["text"]]
        sizes = np.array([len(found) for found in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, term = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(term, kind="stable")
        posting = owner[order]
        ends = np.cumsum(np.bincount(term))
        starts = np.concatenate([[0], ends[:-1]])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        group, edges, nodes = np.arange(len(sets)), [], rows["node"].tolist()
        group[rows["linked"].to_numpy()] = -1  # one group already, through the leader
        for i in np.flatnonzero(rows["probe"].to_numpy()):
            own = term[offsets[i] : offsets[i + 1]]
            shared = np.bincount(np.concatenate([posting[starts[t] : ends[t]] for t in own]), minlength=len(sets))
            near = _linked(shared, sizes[i], sizes, percent) & (group != group[i])
            while near.any():
                j = int(np.argmax(near))
                edges.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
                near &= group != group[i]
        return pd.DataFrame(edges, columns=["a", "b"])

    return link


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100, confirmed on the full sets.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the documents that carry it.

    NULL, empty and blank texts have no shingles and are linked with nothing; a text
    of fewer words is one shingle.  Rows that repeat an id stay rows of their own.  A NULL id
    loses to any other id.  Texts are compared whole, however long.  Other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    source = source.withColumn("text_key", text_key(F.col("text")))
    sketches = materialize(
        source.withColumn("sketch", _sketcher(words)("text")).select("doc_id", "text_key", "sketch.*")
    )
    nodes = materialize(
        sketches.filter("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_key")).alias("example"),
            F.first("signature").alias("signature"),
        )
        .withColumn("short", F.xxhash64("node"))
    )
    keyed = nodes.select("short", F.explode(index_keys("signature")).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("short").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    pairs = materialize(
        keyed.join(shared.select("key", "leader"), "key").filter("short <> leader").select("leader", "short").distinct()
    )
    texts = _texts_of(source, nodes, pairs)
    scored = _compare_with_leaders(pairs, texts, words, percent)
    edges = scored.filter("linked").select(F.col("leader_node").alias("a"), F.col("node").alias("b"))
    edges = edges.unionByName(_compare_in_blocks(scored, texts, words, percent))
    roots = connected_components(edges)
    # The small sides of these joins are stored tables, so Spark can split the rows of a large group or a much copied text.
    members = materialize(nodes.select("node", "first_id").join(roots, "node"))
    lowest = materialize(members.groupBy("root").agg(F.min("first_id").alias("component_id")))
    moved = members.join(lowest, "root").select("node", "component_id")
    labels = nodes.select("node", "first_id").join(moved, "node", "left")
    labels = materialize(labels.select("node", F.coalesce("component_id", "first_id").alias("component_id")))
    without_words = sketches.filter("node is null").withColumn("component_id", F.col("doc_id"))
    return (
        sketches.join(labels, "node")
        .unionByName(without_words)
        .select(
            F.col("doc_id").alias(id_col),
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def _texts_of(source: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The text of every document that is in a candidate pair, by its short key."""
    wanted = pairs.select("short").unionByName(pairs.select(F.col("leader").alias("short"))).distinct()
    wanted = nodes.join(wanted, "short").select("short", "node", "example")
    matches = (source["text_key"] == wanted["example.text_key"]) & source["doc_id"].eqNullSafe(wanted["example.doc_id"])
    return materialize(source.join(wanted, matches).select("short", "node", "text").dropDuplicates(["node"]))


def _compare_with_leaders(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    leaders = texts.select(
        F.col("short").alias("leader"), F.col("node").alias("leader_node"), F.col("text").alias("leader_text")
    )
    both = pairs.join(texts, "short").join(leaders, "leader")
    linked = _confirmer(words, percent)("text", "leader_text")
    return materialize(both.select("leader", "leader_node", "short", "node", F.length("text").alias("chars"), linked.alias("linked")))


def _compare_in_blocks(scored: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that do not touch a leader.

    Documents linked with their leader are one group already, so only the others
    (the probes) are compared, with every document under that leader.
    """
    probe = ~F.col("linked")
    units = scored.groupBy("leader").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(probe).alias("probes"),
        F.sum("chars").alias("chars"), F.sum(F.when(probe, F.col("chars"))).alias("probe_chars"),
    )

    def blocks(rows: str, chars: str) -> Column:
        return F.ceil(F.greatest(F.col(rows) / BLOCK_ROWS, F.col(chars) / BLOCK_CHARS)).cast("int")

    units = units.filter("probes > 0 and n > 1").select(
        "leader", blocks("n", "chars").alias("blocks"), blocks("probes", "probe_chars").alias("probe_blocks")
    )
    members = scored.join(units, "leader").withColumn("probe", probe)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    own_probe = F.pmod(F.xxhash64("node"), F.col("probe_blocks")).cast("int")
    fields = ["leader", "node", "linked", "probe", "row_block", "probe_block"]
    targets = (
        members.withColumn("row_block", own)
        .withColumn("probe_block", F.explode(F.expr("sequence(0, probe_blocks - 1)")))
        .withColumn("probe", F.lit(False))
        .select(fields)
    )
    probes = (
        members.filter("probe")
        .withColumn("probe_block", own_probe)
        .withColumn("row_block", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(fields)
    )
    rows = probes.unionByName(targets).join(texts.select("node", "text"), "node")
    return rows.groupBy("leader", "row_block", "probe_block").applyInPandas(
        _block_linker(words, percent), "a binary, b binary"
    )
