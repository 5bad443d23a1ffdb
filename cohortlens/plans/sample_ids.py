"""Repair of garbled sample ids, which otherwise drop out of every join."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators.ranking import materialize
from cohortlens.sources.cohort import Cohort


def is_proper(sample_id: Column | str) -> Column:
    return F.rlike(sample_id, F.lit(schemas.PROPER_SAMPLE_ID))


def one_edit_away(sample_id: Column) -> Column:
    """All well-formed ids that one inserted, deleted or replaced character makes of ``sample_id``, which is not well-formed itself.

    The shape of an id leaves few places where one edit can mend it.  So there are at most some dozens of such ids, and NULL
    for texts of other lengths.
    """
    whole = len(schemas.SAMPLE_ID_SHAPE)
    signs = {"0": digits, "A": ascii_uppercase}
    fitting = F.array(*[F.array(*map(F.lit, signs.get(sign, sign))) for sign in schemas.SAMPLE_ID_SHAPE])
    size = F.length(sample_id)

    def edited(place: Column) -> Column:
        rest = F.substr(sample_id, place + F.when(size < whole, 0).otherwise(1))
        choices = F.when(size > whole, F.array(F.lit(""))).otherwise(F.get(fitting, place - 1))
        return F.transform(choices, lambda sign: F.concat(F.left(sample_id, place - 1), sign, rest))

    # All choices at a place are of one kind, so the first one tells whether they give proper ids.
    mended = F.filter(F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(whole))), edited), lambda ids: is_proper(F.get(ids, 0)))
    return F.when(size.between(whole - 1, whole + 1), F.array_distinct(F.flatten(mended)))


def sample_id_repairs(tables: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """One row per table and malformed ``patient_id`` in it: the old and new id, the reason and the rows concerned.

    Ids in the wrong case or with outer spaces are cleaned.  Others become the one id of ``known`` (``patient_id``) that a single
    character tells them from; if there are several or none, ``new_id`` is NULL.
    """
    broken = reduce(
        DataFrame.unionByName,
        [rows.where(~is_proper("patient_id")).select(F.lit(name).alias("table_name"), F.col("patient_id").alias("old_id")) for name, rows in tables.items()],
    )
    counted = broken.groupBy("table_name", "old_id").agg(F.count(F.lit(1)).alias("row_count"))
    counted = counted.withColumn("cleaned", F.translate(F.trim("old_id"), ascii_lowercase, ascii_uppercase))
    candidates = counted.where(~is_proper("cleaned")).select("cleaned").distinct()
    candidates = candidates.select("cleaned", F.explode(one_edit_away(F.col("cleaned"))).alias("patient_id"))
    known = known.where(is_proper("patient_id")).select("patient_id").distinct()
    near = candidates.join(known, "patient_id").groupBy("cleaned").agg(F.count("patient_id").alias("near"), F.min("patient_id").alias("nearest"))
    tidy, near_count = is_proper("cleaned"), F.coalesce("near", F.lit(0))
    reason = F.when(tidy, "case_or_space").when(near_count == 1, "one_character").when(near_count > 1, "ambiguous").otherwise("unknown")
    new_id = F.when(tidy, F.col("cleaned")).when(near_count == 1, F.col("nearest"))
    return counted.join(near, "cleaned", "left").select("table_name", "old_id", new_id.alias("new_id"), reason.alias("reason"), "row_count")


def with_repaired_ids(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``rows`` with the new ids of ``repairs`` (``old_id``, ``new_id``).  Only rows with a malformed id are joined."""
    fine = F.coalesce(is_proper("patient_id"), F.lit(True))
    usable = repairs.where("new_id IS NOT NULL").select(F.col("old_id").alias("_old_id"), F.col("new_id").alias("_new_id"))
    mended = rows.where(~fine).join(usable, F.col("patient_id") == F.col("_old_id"), "left")
    mended = mended.withColumn("patient_id", F.coalesce("_new_id", "patient_id")).select(rows.columns)
    return rows.where(fine).unionByName(mended)


def repair_sample_ids(c: Cohort, contacts: DataFrame, output_dir: str) -> DataFrame:
    """Write measurements and contacts with repaired sample ids to ``<output_dir>/<table>`` and report each repair.

    The known ids are those of the clinical and survival tables.  Well-formed ids are never changed.
    """
    tables = {"gene_expression": c.gene_expression, "contacts": contacts}
    repairs = materialize(sample_id_repairs(tables, c.phenotype.select("patient_id").unionByName(c.survival.select("patient_id"))))
    for name, rows in tables.items():
        with_repaired_ids(rows, repairs.where(F.col("table_name") == name)).write.parquet(f"{output_dir}/{name}")
    return repairs
