"""The corpus operators on a folder of tables, with production parameters.

Each function takes the session and a folder holding ``documents``, ``pages``, ``benchmark`` and ``labels`` as
Parquet, reads its whole tables and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import benchmark_overlap
from cohortlens.llm.fingerprints import edit_fingerprints, spelled
from cohortlens.llm.frames import read_table
from cohortlens.llm.lexical_search import search_documents
from cohortlens.llm.licences import find_licences
from cohortlens.llm.line_dedup import drop_common_lines
from cohortlens.llm.mixing import mix_to_targets
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.quality import score_quality
from cohortlens.llm.secret_scan import KINDS, find_secrets, spelled_spans
from cohortlens.llm.token_counts import count_tokens
from cohortlens.llm.toxicity import score_toxicity
from cohortlens.llm.url_rules import judge_urls

#: Shares of the mix; documents marked as low quality are a domain of their own.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.16, "es": 0.16, "fr": 0.16, "low quality": 0.02}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text, its source and its language section there."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return score_quality(docs, read_table(spark, folder, "labels")).drop("text")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return find_licences(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document after lines that ten or more documents share are gone."""
    done = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited copy and to the next document."""
    found = edit_fingerprints(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        spelled(F.col("hashes")).alias("fingerprint"),
        spelled(F.col("edited_hashes")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def _held_out(doc_id: Column) -> Column:
    """One id in five never enters training, so that the scores can be tested on it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, with a fifth of the ids held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, folder, "labels"), usable=lambda doc_id: ~_held_out(doc_id))
    return scored.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 % or more."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: its language, or ``low quality``."""
    known = labels.filter("quality is not null").select("doc_id", "quality").join(docs.select("doc_id", "lang"), "doc_id")
    return known.select("doc_id", F.when(F.col("quality") == 0, "low quality").otherwise(F.col("lang")).alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that languages and quality meet their target shares."""
    docs = read_table(spark, folder, "documents")
    return mix_to_targets(docs, labelled_domains(docs, read_table(spark, folder, "labels")), DOMAIN_WEIGHTS)


def benchmark_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts and a digest of those that rules find, and the places of all."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(spelled_spans(F.col("base")), 256).alias("base_sha256"),
        spelled_spans(F.col("spans")).alias("spans"),
    )
