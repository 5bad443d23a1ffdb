"""Scalar column functions: ids, rounding, ratios and immune scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import schemas


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def person_id(sample_id="patient_id", n: int = schemas.PERSON_PREFIX_LENGTH) -> Column:
    """The person a sample belongs to: the first ``n`` characters of its id."""
    return F.substring(_col(sample_id), 1, n)


def round_half_away(x, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Rounding works on the shortest decimal form, so 0.5005 gives 0.501.  NaN
    stays NaN.
    """
    return F.round(_col(x).cast("double"), places)


def zscore(value, mean, sd) -> Column:
    """(value - mean) / sd; NULL when any input is NULL or sd is 0."""
    return F.when(_col(sd) != 0, (_col(value) - _col(mean)) / _col(sd))


def z_name(gene: str) -> str:
    return f"{gene.lower()}_z"


def immune_axes(z: dict[str, Column] | None = None) -> dict[str, Column]:
    """Activation and suppression axes and the scores built from them.

    The composite multiplies two signed axes, so a sample low on both scores
    as high as one high on both.
    """
    z = z or {g: F.col(z_name(g)) for g in schemas.CHECKPOINT_PANEL}
    activation = z["CD8A"] + z["IFNG"]
    suppression = z["PDCD1"] + z["LAG3"] + z["CD274"]
    return {
        "immune_activation_axis": activation,
        "immune_suppression_axis": suppression,
        "exhaustion_score": (z["PDCD1"] + z["LAG3"]) / 2,
        "composite_ici_score": activation * suppression,
    }


def ici_score(z: dict[str, Column] | None = None) -> Column:
    """(z(CD8A) + z(IFNG)) * ((z(PDCD1) + z(LAG3)) / 2 + z(CD274)).

    Unlike the composite of :func:`immune_axes`, PDCD1 and LAG3 weigh half.
    """
    z = z or {g: F.col(z_name(g)) for g in schemas.CHECKPOINT_PANEL}
    presence = z["CD8A"]
    functional = z["IFNG"]
    exhaustion = (z["PDCD1"] + z["LAG3"]) / 2
    tumour_suppression = z["CD274"]
    return (presence + functional) * (exhaustion + tumour_suppression)


def balance_metrics(a="immune_activation_strength", s="immune_checkpoint_suppression_strength",
                    e="immune_exhaustion_pressure") -> dict[str, Column]:
    """Effector balance, activity load and dysfunction gap from the signature means."""
    a, s, e = _col(a), _col(s), _col(e)
    return {
        "immune_effector_balance": a - s,
        "immune_system_activity_load": a + s,
        "immune_dysfunction_gap": e - a,
    }
