"""Follow-up from the contact log, and how predicted response groups fared under checkpoint inhibitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions.scores import person_id
from cohortlens.plans.analyses import ici_rule_rows, ici_score_groups
from cohortlens.plans.people import with_clean_ids
from cohortlens.sources.cohort import Cohort

CHECKPOINT_CLASS = "checkpoint_inhibitor"
RESPONDED = ["complete", "partial"]
NOT_RESPONDED = ["stable", "progressive"]
DAYS_PER_YEAR = 365.25


def _tidy(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def contact_spans(contacts: DataFrame, cut_off: str = schemas.DATA_CUT_OFF) -> DataFrame:
    """Per sample with a diagnosis: ``diagnosed_on``, ``ended_on`` and ``died`` from its contacts up to ``cut_off``.

    The earliest diagnosis begins the span; the earliest death after it, or else the latest contact, ends it.  Contacts that lack the
    sample, the kind or the day are left out.  A sample is folded to its distinct days of death, so its rows never meet in one place.
    """
    known = with_clean_ids(contacts).where((F.col("contacted_on") <= F.lit(cut_off).cast("date")) & F.col("kind").isNotNull())
    kind, day = _tidy("kind"), F.col("contacted_on")
    folded = known.where("patient_id IS NOT NULL").groupBy("patient_id").agg(
        F.min(F.when(kind == "diagnosis", day)).alias("diagnosed_on"),
        F.max(day).alias("last_on"),
        F.collect_set(F.when(kind == "death", day)).alias("deaths"),
    )
    death = F.array_min(F.filter("deaths", lambda d: d >= F.col("diagnosed_on")))
    return folded.where("diagnosed_on IS NOT NULL").select(
        "patient_id", "diagnosed_on", F.coalesce(death, "last_on").alias("ended_on"), death.isNotNull().alias("died")
    )


def survival_from_contacts(
    contacts: DataFrame, survival: DataFrame, cut_off: str = schemas.DATA_CUT_OFF, lost_after_days: int = 180
) -> DataFrame:
    """Follow-up time and outcome of every diagnosed sample, how it ended, and whether the survival table says the same.

    A living sample's follow-up ended with the data (``administrative``) if it was seen in the last ``lost_after_days``
    before ``cut_off``; otherwise the sample was ``lost``.
    """
    recently = F.date_diff(F.lit(cut_off).cast("date"), "ended_on") <= lost_after_days
    spans = contact_spans(contacts, cut_off).select(
        "patient_id",
        "diagnosed_on",
        "ended_on",
        F.date_diff("ended_on", "diagnosed_on").alias("follow_up_days"),
        F.col("died").cast("int").alias("survival_status"),
        F.when(F.col("died"), "died").when(recently, "administrative").otherwise("lost").alias("ending"),
    )
    recorded = with_clean_ids(survival).where("patient_id IS NOT NULL")
    same = recorded.select("patient_id", F.col("survival_time").alias("_time"), F.col("survival_status").alias("_status"), F.lit(True).alias("_same"))
    listed = recorded.select("patient_id", F.lit(True).alias("_listed")).distinct()
    keys = ["patient_id", "_time", "_status"]
    checked = spans.withColumns({"_time": F.col("follow_up_days").cast("double"), "_status": F.col("survival_status")})
    checked = checked.join(same.distinct(), keys, "left").join(listed, "patient_id", "left")
    check = F.when(F.col("_same"), "agrees").when(F.col("_listed"), "differs").otherwise("absent")
    return checked.select(*spans.columns, check.alias("survival_check"))


def checkpoint_treatments(treatments: DataFrame) -> DataFrame:
    """One row per person who had a checkpoint inhibitor: its first day, and whether a response was ``evaluated`` and ``responded``."""
    given = F.exists("drug_classes", lambda drug: _tidy(drug) == CHECKPOINT_CLASS)
    response = F.coalesce(_tidy("best_response"), F.lit(""))
    return treatments.where(given & F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.min("started_on").alias("started_on"),
        F.max(response.isin(RESPONDED + NOT_RESPONDED)).alias("evaluated"),
        F.max(response.isin(RESPONDED)).alias("responded"),
    )


def of_sample(*suffixes: str) -> Column:
    """Whether ``patient_id`` is whole and names a sample with one of these suffixes."""
    return (F.length("patient_id") == schemas.SAMPLE_ID_LENGTH) & F.right("patient_id", F.lit(4)).isin(*suffixes)


def ici_response_validation(c: Cohort, treatments: DataFrame) -> DataFrame:
    """Per predicted response group: its people, how many of them had checkpoint inhibitors, and how they responded.

    Groups come from the marker scores (``score``) and from the marker rules (``rule``).  Only tumour samples count, and a person
    counts once in every group that one of their samples is in.
    """
    scored = ici_score_groups(c).select(F.lit("score").alias("scheme"), F.col("ici_response_group").alias("response_group"), "patient_id")
    ruled = ici_rule_rows(c).select(F.lit("rule").alias("scheme"), F.col("ici_response_stratification").alias("response_group"), "patient_id")
    people = scored.unionByName(ruled).where(of_sample(*schemas.TUMOUR_SUFFIXES)).select("scheme", "response_group", person_id().alias("person_id"))
    counted = people.distinct().join(checkpoint_treatments(treatments), "person_id", "left").groupBy("scheme", "response_group").agg(
        F.count("person_id").alias("person_count"),
        F.count("evaluated").alias("treated_count"),
        F.count_if("evaluated").alias("evaluated_count"),
        F.count_if("responded").alias("responder_count"),
    )
    return counted.withColumn("response_rate", F.try_divide("responder_count", "evaluated_count"))


def ici_survival_benefit(c: Cohort, treatments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Death rates before and after the start of checkpoint inhibitors, per score-based response group.

    A sample's days until the start count as untreated, so that nobody is credited with surviving long enough to be treated.
    Samples without a diagnosis in the contact log have no start of time and are left out.
    """
    time, status = F.col("survival_time"), F.col("survival_status")
    followed = (time > 0) & (time < float("inf")) & status.isin(0, 1)
    subjects = ici_score_groups(c).where(of_sample(schemas.TUMOUR_SUFFIXES[0]) & followed).withColumn("person_id", person_id())
    subjects = subjects.join(contact_spans(contacts).select("patient_id", "diagnosed_on"), "patient_id")
    subjects = subjects.join(checkpoint_treatments(treatments).select("person_id", "started_on"), "person_id", "left")
    waited = F.least(time, F.greatest(F.date_diff("started_on", "diagnosed_on"), F.lit(0)).cast("double"))
    subjects = subjects.withColumn("waited", F.when(F.col("started_on").isNull(), time).otherwise(waited))
    treated_at_end = F.col("waited") < time

    def part(treated: bool, days: Column, here: Column) -> Column:
        return F.struct(F.lit(treated).alias("treated"), days.alias("days"), ((status == 1) & here).alias("died"))

    parts = F.array(part(False, F.col("waited"), ~treated_at_end), part(True, time - F.col("waited"), treated_at_end))
    return subjects.select("ici_response_group", F.inline(parts)).groupBy("ici_response_group", "treated").agg(
        F.count_if(F.col("days") > 0).alias("subject_count"),
        (F.sum("days") / DAYS_PER_YEAR).alias("person_years"),
        F.count_if("died").alias("death_count"),
    ).withColumn("death_rate", F.try_divide("death_count", "person_years"))
