"""Grading expressions: PSI terms, drift status and overall status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def psi_term(actual: Column, expected: Column, eps: float = 1e-6) -> Column:
    """One bucket's PSI term ``(a - e) * ln(a / e)`` with both shares floored at ``eps``.

    Absent shares (null) count as 0 before the floor.  The term is never negative.
    """
    a = F.greatest(F.coalesce(actual, F.lit(0.0)), F.lit(eps))
    e = F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(eps))
    return (a - e) * F.log(a / e)


def drift_status(psi, warn=0.10, crit=0.25) -> Column:
    """``critical`` at psi >= crit, ``warning`` at >= warn, else ``normal``."""
    psi, warn, crit = _c(psi), _c(warn), _c(crit)
    return (
        F.when(psi >= crit, F.lit("critical"))
        .when(psi >= warn, F.lit("warning"))
        .otherwise(F.lit("normal"))
    )


def overall_status(max_psi, hallucination_rate, psi_warn=0.10, psi_crit=0.25,
                   hallucination_warn=0.05, hallucination_crit=0.10) -> Column:
    """The worse of the drift level and the hallucination level; nulls never trigger."""
    p, h = _c(max_psi), _c(hallucination_rate)
    crit = F.coalesce(p >= _c(psi_crit), F.lit(False)) | F.coalesce(h >= _c(hallucination_crit), F.lit(False))
    warn = F.coalesce(p >= _c(psi_warn), F.lit(False)) | F.coalesce(h >= _c(hallucination_warn), F.lit(False))
    return F.when(crit, F.lit("critical")).when(warn, F.lit("warning")).otherwise(F.lit("normal"))
