"""Labelling rules as Column expressions.

Every rule is a ``CASE WHEN`` chain evaluated JVM-side inside whole-stage
codegen.  The first matching branch wins; a comparison with NULL is not true,
so NULL inputs fall through to the default label, as in the SQL the rules come
from.  Matching of stage strings is exact: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import schemas

# Raw stage values folded into the three simplified stages.
STAGE_I = ["Stage I", "Stage IA", "Stage IB"]
STAGE_II = ["Stage II", "Stage IIA", "Stage IIB"]
STAGE_III = ["Stage IIIA", "Stage IIIB"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def known_stage(stage="cancer_stage") -> Column:
    """True when the stage is neither NULL nor the empty string (spaces count as known)."""
    s = _col(stage)
    return s.isNotNull() & (s != F.lit(""))


def simplify_stage(stage="cancer_stage") -> Column:
    """Fold sub-stages into Stage I / II / III; any other value is kept as it is."""
    s = _col(stage)
    return (
        F.when(s.isin(STAGE_I), F.lit("Stage I"))
        .when(s.isin(STAGE_II), F.lit("Stage II"))
        .when(s.isin(STAGE_III), F.lit("Stage III"))
        .otherwise(s)
    )


def stage_group(stage="cancer_stage") -> Column:
    """Like :func:`simplify_stage` plus ``Stage IV``; everything else is ``Unknown``.

    A bare ``Stage III`` is not among the recognised values and maps to
    ``Unknown``.
    """
    s = _col(stage)
    return (
        F.when(s.isin(STAGE_I), F.lit("Stage I"))
        .when(s.isin(STAGE_II), F.lit("Stage II"))
        .when(s.isin(STAGE_III), F.lit("Stage III"))
        .when(s == F.lit("Stage IV"), F.lit("Stage IV"))
        .otherwise(F.lit("Unknown"))
    )


def survival_band(
    time="survival_time", low: float = schemas.SURVIVAL_LOW_DAYS, high: float = schemas.SURVIVAL_HIGH_DAYS
) -> Column:
    """Below ``low`` days is low, ``low`` to ``high`` inclusive is mid, anything else
    (NULL included) is great."""
    t = _col(time)
    return (
        F.when(t < F.lit(low), F.lit("low_survival"))
        .when(t.between(F.lit(low), F.lit(high)), F.lit("mid_survival"))
        .otherwise(F.lit("great_survival"))
    )


def tertile_label(tile) -> Column:
    """Tile 1 is low, 2 is mid, anything else high."""
    t = _col(tile)
    return F.when(t == 1, F.lit("low")).when(t == 2, F.lit("mid")).otherwise(F.lit("high"))


def immune_presence(t_cd8a, t_ifng) -> Column:
    """Immune presence from the CD8A and IFNG tertiles."""
    a, b = _col(t_cd8a), _col(t_ifng)
    return (
        F.when((a == 3) & (b == 3), F.lit("functional_immunity"))
        .when((a == 3) & (b == 1), F.lit("inactive_immunity"))
        .otherwise(F.lit("heterogeneous"))
    )


def checkpoint_class(t_pdcd1, t_lag3) -> Column:
    """Checkpoint phenotype from the PDCD1 and LAG3 tertiles."""
    p, l3 = _col(t_pdcd1), _col(t_lag3)
    return (
        F.when((p == 3) & (l3 == 3), F.lit("co-exhausted_high"))
        .when((p == 1) & (l3 == 1), F.lit("immune_cold"))
        .otherwise(F.lit("intermediate"))
    )


# Labels of the detailed presence rule feeding the response stratification.
DESERT_LABEL = "immune desert"
DESERT_LABEL_AS_TESTED = "immune_desert"


def immune_presence_detailed(t_cd8a, t_ifng) -> Column:
    """Presence with a desert class: both CD8A and IFNG in their bottom tertile."""
    a, b = _col(t_cd8a), _col(t_ifng)
    return (
        F.when((a == 3) & (b == 3), F.lit("functional_immunity"))
        .when((a == 3) & (b == 1), F.lit("inactive_immunity"))
        .when((a == 1) & (b == 1), F.lit(DESERT_LABEL))
        .otherwise(F.lit("Non_canonical_immunity"))
    )


def exhaustion_class(t_pdcd1, t_lag3, t_cd274) -> Column:
    """Exhaustion phenotype; the rules overlap, so their order matters."""
    p, l3, c = _col(t_pdcd1), _col(t_lag3), _col(t_cd274)
    return (
        F.when((p == 3) & (l3 == 3), F.lit("tcell_exhausted"))
        .when(c == 3, F.lit("tumour_pdl1_high"))
        .when((p == 1) & (l3 == 1), F.lit("non_exhausted"))
        .otherwise(F.lit("intermediate"))
    )


def response_rule(presence, phenotype, desert_label: str = DESERT_LABEL) -> Column:
    """Rule-based checkpoint-inhibitor response from presence and exhaustion classes.

    ``desert_label`` is the presence label the desert branch tests for.  By
    default it is the label :func:`immune_presence_detailed` emits, so desert
    samples are reachable; passing ``DESERT_LABEL_AS_TESTED`` reproduces a rule
    set whose desert branch never fires (those samples stay ``uncertain``).
    """
    pr, ph = _col(presence), _col(phenotype)
    return (
        F.when((pr == "functional_immunity") & (ph == "tcell_exhausted"), F.lit("high_likelihood_response"))
        .when(
            (pr == "inactive_immunity") & ph.isin("tcell_exhausted", "tumour_pdl1_high"),
            F.lit("potential_response"),
        )
        .when(pr == F.lit(desert_label), F.lit("low_likelihood_response"))
        .when((pr == "functional_immunity") & (ph == "non_exhausted"), F.lit("low_incremental_benefit"))
        .otherwise(F.lit("uncertain"))
    )


def response_label(tile) -> Column:
    """Descending score tertile to response group: 1 high, 2 intermediate, else low."""
    t = _col(tile)
    return (
        F.when(t == 1, F.lit("high_response_likelihood"))
        .when(t == 2, F.lit("intermediate_response"))
        .otherwise(F.lit("low_response_likelihood"))
    )


def quadrant_state(activation, suppression, quartile) -> Column:
    """Tumour immune state from the activation and suppression axes and the
    survival-time quartile.  A NULL axis falls through to ``IMMUNE_DESERT``."""
    a, s, q = _col(activation), _col(suppression), _col(quartile)
    return (
        F.when((a >= 0) & (s >= 0) & (q == 1), F.lit("AGGRESSIVE_HOT_RESTRAINED"))
        .when((a >= 0) & (s >= 0), F.lit("HOT_RESTRAINED"))
        .when((a >= 0) & (s < 0), F.lit("INFLAMED_ACTIVE"))
        .when((a < 0) & (s >= 0), F.lit("EXHAUSTED_COLD"))
        .otherwise(F.lit("IMMUNE_DESERT"))
    )


def balance_state(activation, suppression, exhaustion) -> Column:
    """Immune balance state from the three signature means (NULLs give balanced)."""
    a, s, e = _col(activation), _col(suppression), _col(exhaustion)
    return (
        F.when((a > s) & (e < a), F.lit("activation_dominant_effective_immunity"))
        .when((a > s) & (e >= a), F.lit("activation_dominant_exhausted_immunity"))
        .when(s > a, F.lit("suppression_dominant_immune_blockade"))
        .otherwise(F.lit("balanced_immune_state"))
    )
