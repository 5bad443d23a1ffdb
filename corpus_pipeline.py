"""From raw documents to a weighted training corpus, in five stages.

Each stage takes (spark, docs, folder): the documents that the stage before kept, and the folder of
the other tables.  ``run`` writes each stage's result as Parquet and reads it back, so a
lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import benchmark_overlap
from cohortlens.llm.frames import read_table, text_key
from cohortlens.llm.line_dedup import drop_common_lines
from cohortlens.llm.mixing import mix_to_targets
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.queries import DOMAIN_WEIGHTS, labelled_domains
from cohortlens.llm.toxicity import score_toxicity
from cohortlens.session import output_root


def packed(docs: DataFrame) -> DataFrame:
    """Id and text, with everything but the text in the column ``row``, so that no operator's column can clash."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def unpacked(rows: DataFrame, columns: list[str], added: tuple[str, ...] = ()) -> DataFrame:
    """The given columns of packed documents, then the ``added`` ones, which replace columns of the same name."""
    own = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns if c not in added]
    return rows.select(*own, *added)


def document_key() -> Column:
    """Tells documents apart even if they share an id; a missing id comes last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_key(F.col("text")).alias("text_key"))


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    scored = score_toxicity(packed(docs), read_table(spark, folder, "labels"))
    return unpacked(scored.filter("score < 0.5"), docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars`` follows the text.

    A NULL text becomes an empty one.
    """
    done = unpacked(drop_common_lines(packed(docs)), docs.columns)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that repeat both id and text count as one document, rows that repeat an id with another text as several.
    """
    rows = packed(docs).withColumn("key", document_key())
    kept = near_duplicates(rows, words=5, percent=80, id_col="key").filter("kept").select("key").distinct()
    return unpacked(rows.join(kept, "key").dropDuplicates(["key"]), docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = benchmark_overlap(packed(docs), read_table(spark, folder, "benchmark"))
    return unpacked(found.filter("not contaminated"), docs.columns)


def weigh_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with ``rate``: how often to take each so that the domains meet their target shares.

    ``n_tokens`` and ``memberships``, from which the rates follow, are added too.  Rows that repeat both id and text
    have the same rate.
    """
    rows = packed(docs).withColumn("key", document_key())
    domains = labelled_domains(docs, read_table(spark, folder, "labels"))
    known = rows.select("doc_id", "key").join(domains, "doc_id").select(F.col("key").alias("doc_id"), "domain")
    rates = mix_to_targets(rows, known, DOMAIN_WEIGHTS, id_col="key").dropDuplicates(["key"])
    return unpacked(rows.join(rates, "key"), docs.columns, ("n_tokens", "memberships", "rate"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_contaminated),
    ("mixing", weigh_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; the result holds the cleaned texts and their rates."""
    docs, root = read_table(spark, folder, "documents"), output_root(spark)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
