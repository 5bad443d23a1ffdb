"""The clean analysis cohort: one tumour sample per person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import scores as S
from cohortlens.sources.cohort import Cohort
from cohortlens.sources.merge import survival_upsert

#: Recorded stages, in capitals, of each simplified stage.
STAGES = {
    "Stage I": ["STAGE I", "STAGE IA", "STAGE IB"],
    "Stage II": ["STAGE II", "STAGE IIA", "STAGE IIB"],
    "Stage III": ["STAGE III", "STAGE IIIA", "STAGE IIIB"],
    "Stage IV": ["STAGE IV"],
}


def with_clean_ids(df: DataFrame) -> DataFrame:
    """``patient_id`` without outer spaces and in capitals."""
    return df.withColumn("patient_id", F.translate(F.trim("patient_id"), ascii_lowercase, ascii_uppercase))


def _tidy_stage() -> Column:
    recorded = F.upper(F.trim("cancer_stage"))
    return F.coalesce(*[F.when(recorded.isin(known), stage) for stage, known in STAGES.items()])


def tumour_patient_cohort(c: Cohort) -> DataFrame:
    """One row per person with a measured tumour sample: the sample, tidy clinical data and the latest outcome.

    The first tumour sample is preferred to the second.  Clinical values come from all of the
    person's rows; where they differ the value is NULL and ``has_conflict`` is true.
    """
    whole = F.length("patient_id") == schemas.SAMPLE_ID_LENGTH
    tumour = F.right("patient_id", F.lit(4)).isin(schemas.TUMOUR_SUFFIXES)
    samples = with_clean_ids(c.gene_expression.select("patient_id")).where(whole & tumour)
    people = samples.groupBy(S.person_id().alias("person_id")).agg(F.min("patient_id").alias("sample_id"))

    gender = F.lower(F.trim("gender"))
    tidy = {
        "age": F.when(F.col("age") > 1, F.floor("age")).cast("int"),
        "gender": F.when(gender != "", gender),
        "stage": _tidy_stage(),
    }
    clinical = with_clean_ids(c.phenotype).where(whole).select(S.person_id().alias("person_id"), *[v.alias(k) for k, v in tidy.items()])
    ranges = clinical.groupBy("person_id").agg(*[f(k).alias(f"{k}_{name}") for k in tidy for f, name in ((F.min, "low"), (F.max, "high"))])
    agreed = {k: F.when(F.col(f"{k}_low") == F.col(f"{k}_high"), F.col(f"{k}_low")).alias(k) for k in tidy}
    conflict = F.greatest(*[F.coalesce(F.col(f"{k}_low") != F.col(f"{k}_high"), F.lit(False)) for k in tidy])

    updates = None if c.survival_updates is None else with_clean_ids(c.survival_updates)
    outcomes = survival_upsert(with_clean_ids(c.survival), updates).withColumnRenamed("patient_id", "sample_id")
    return people.join(ranges, "person_id", "left").join(outcomes, "sample_id", "left").select(
        "person_id", "sample_id", *agreed.values(), conflict.alias("has_conflict"), "survival_time", "survival_status"
    )
