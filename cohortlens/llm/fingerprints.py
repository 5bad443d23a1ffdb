"""MinHash fingerprints of a document's informative terms.

The lexicon holds the terms within a band of document frequency: neither common words nor
rare ones.  Each hash belongs to one of ``SUBSETS`` random orders of the lexicon and is that of the
document's first term in it.  So long and short texts alike keep most hashes when a part of them
changes, which a hash of all their terms (I-Match) would not survive.

Every term is counted by itself.  Those in the band are kept as bits of a table of fixed size, so the lexicon
fits into every task for any corpus, and a term outside the band passes only where it shares a bit with one inside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import materialize, text_key
from cohortlens.operators.ranking import numbered_rows

SUBSETS = 16
BUCKETS = 1 << 22
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text: Column) -> Column:
    return F.split(F.lower(text), _BREAKS)


def _bucket(term_hash: Column) -> Column:
    return F.pmod(term_hash, F.lit(BUCKETS))


def band_lexicon(docs: DataFrame, text_col: str, least: float, most: float) -> DataFrame:
    """One row with ``bits``: a bit per bucket, set if the share of documents that hold one of its terms is within the band."""
    terms = docs.select(F.explode(F.array_distinct(terms_of(F.col(text_col)))).alias("term")).filter("term <> ''")
    counts = terms.groupBy(F.xxhash64("term").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    total = max(docs.count(), 1)
    within = counts.filter(F.col("n").between(least * total, most * total)).select(_bucket(F.col("term")).alias("bucket")).distinct()
    words = within.groupBy(F.expr("bucket div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bucket % 64 as int)))").alias("bits")
    )
    every = docs.sparkSession.range(BUCKETS // 64).join(words, F.col("id") == F.col("word"), "left")
    listed = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return materialize(every.agg(listed.getField("bits").alias("bits")))


def with_next(keys: DataFrame) -> DataFrame:
    """Distinct ``doc_id, text_key`` rows with ``next``: both of the row that follows, after the last the first.

    Only keys are numbered, across all tasks, and each number is joined with the one after it.
    """
    placed = numbered_rows(keys, [F.col("doc_id").asc_nulls_first(), F.col("text_key")], rank="place", size="rows")
    before = F.when(F.col("place") == 1, F.col("rows")).otherwise(F.col("place") - 1)
    following = placed.select(before.alias("place"), F.struct("doc_id", "text_key").alias("next"))
    return placed.drop("rows").join(following, "place").drop("place")


def likeness(left: Column, right: Column) -> Column:
    """The share of equal hashes of two fingerprints; 1 for two texts without terms."""
    equal = reduce(lambda a, b: a + b, [left[i].eqNullSafe(right[i]).cast("double") for i in range(SUBSETS)])
    return equal / SUBSETS


def spelled(hashes: Column) -> Column:
    """A fingerprint as a string; empty for a text without terms."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "-")


def hash_terms(rows: DataFrame, text_cols: list[str], lexicon: DataFrame) -> DataFrame:
    """Replace each text column by its ``SUBSETS`` hashes.

    Terms outside the lexicon rank behind all others, so they only count in texts that have none
    of its terms.  A text without terms has NULL hashes.
    """
    others = [c for c in rows.columns if c not in text_cols]
    bits = lexicon.select("bits").scalar()
    numbered = rows.withColumn("__row", F.monotonically_increasing_id())
    kinds = F.array(*(F.struct(F.lit(i).alias("kind"), F.col(c).alias("text")) for i, c in enumerate(text_cols)))
    texts = numbered.select("__row", *others, F.inline(kinds))
    terms = texts.select("__row", *others, "kind", F.explode(terms_of(F.col("text"))).alias("term"))
    bucket = _bucket(F.xxhash64("term"))
    word = F.element_at(bits, (F.floor(bucket / 64) + 1).cast("int"))
    inside = F.getbit(word, F.pmod(bucket, F.lit(64)).cast("int")) == 1
    hashed = terms.select(
        "__row",
        *others,
        "kind",
        F.when(F.col("term") != "", F.xxhash64("term")).alias("term"),
        F.when(inside, F.lit(0)).otherwise(F.lit(1 << 62)).alias("rank"),
    )
    least = [
        F.min(F.when(F.col("term").isNotNull(), F.shiftrightunsigned(F.xxhash64("term", F.lit(i)), 2) + F.col("rank"))).alias(f"h{i}")
        for i in range(SUBSETS)
    ]
    # The other columns are keys, as aggregates of strings would make Spark sort all terms.
    grouped = hashed.groupBy("__row", *others, "kind").agg(*least)
    grouped = grouped.withColumn("hashes", F.array(*(f"h{i}" for i in range(SUBSETS))))
    return (
        grouped.groupBy("__row")
        .agg(
            *(F.first(c).alias(c) for c in others),
            *(F.max(F.when(F.col("kind") == i, F.col("hashes"))).alias(c) for i, c in enumerate(text_cols)),
        )
        .drop("__row")
    )


def _edited(rows: DataFrame) -> DataFrame:
    """Each row's text as ``hashes`` and its edited text as ``edited_hashes``, still to be hashed.

    The order of the documents is found on ids alone.  Texts are then dealt out once, and both
    joins read them.
    """
    key = F.struct("doc_id", "text_key")
    sizes = rows.select("doc_id", "text_key", F.length("text").alias("size")).distinct()
    order = with_next(sizes.select("doc_id", "text_key")).select(key.alias("id"), "next")
    follower = order.join(sizes.select(key.alias("id"), F.floor(F.col("size") / 4).cast("int").alias("quarter")), "id")
    texts = rows.select(key.alias("at"), "text")
    begins = follower.join(texts, F.col("next") == F.col("at")).select(
        "id", "next", "quarter", F.substring(F.col("text"), F.lit(1), F.col("quarter")).alias("begin")
    )
    size = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), size - F.col("quarter")), "begin")
    both = texts.join(begins.dropDuplicates(["id"]), F.col("at") == F.col("id"))
    return both.select(
        "at",
        "next",
        size.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        F.col("text").alias("hashes"),
        edited.alias("edited_hashes"),
    )


def edit_fingerprints(
    docs: DataFrame, least: float = 2e-4, most: float = 0.1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprints of all documents, and how they take an edit of a quarter of the text.

    The edited text has its last ``floor(n_chars / 4)`` characters replaced by the first of the next
    document by id (after the last comes the first).  Returns one row per document: id,
    ``n_chars``, ``edited_sha256``, ``hashes``, ``edited_hashes``, ``near_edited`` and ``near_next``.
    The last two are the likeness of the document's fingerprint to the edited text's and to the
    next document's.  The lexicon takes terms in ``least`` to ``most`` of all documents.

    NULL counts as an empty text.  A text without terms has NULL hashes and is like other such texts only.
    Equal texts have equal hashes.  Rows without an id come first.  Rows that repeat an id with another
    text are documents of their own; rows that repeat both are treated alike.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lexicon = band_lexicon(rows, "text", least, most)
    pairs = _edited(rows.withColumn("text_key", text_key(F.col("text"))))
    hashed = materialize(hash_terms(pairs, ["hashes", "edited_hashes"], lexicon))
    following = hashed.select(F.col("at").alias("next"), F.col("hashes").alias("next_hashes")).dropDuplicates(["next"])
    return hashed.join(following, "next").select(
        F.col("at.doc_id").alias(id_col),
        "n_chars",
        "edited_sha256",
        "hashes",
        "edited_hashes",
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
