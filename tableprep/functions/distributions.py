"""Tail probabilities of Student's t and chi-square as column expressions.

Spark ships Apache Commons Math, so the regularised incomplete beta and gamma functions are
reached with ``reflect``; the result comes back as text and is cast to double. Everything
stays a JVM-side expression over the (tiny) table of test statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableprep.functions.util import as_col

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def t_two_sided_p(t: Column | str, dof: Column | str) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom: I(dof/(dof+t²); dof/2, 1/2)."""
    t, dof = as_col(t), as_col(dof).cast("double")
    x = dof / (dof + t * t)
    p = _reflect(_BETA, "regularizedBeta", x, dof / 2.0, F.lit(0.5))
    return F.when(t.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double")).when(t == 0, F.lit(1.0)).otherwise(p)


def chi_square_upper_p(stat: Column | str, dof: Column | str) -> Column:
    """P(X >= stat) for chi-square with ``dof`` degrees of freedom: Q(dof/2, stat/2); 1 when dof is 0."""
    stat, dof = as_col(stat), as_col(dof).cast("double")
    q = _reflect(_GAMMA, "regularizedGammaQ", dof / 2.0, stat / 2.0)
    return F.when(dof <= 0, F.lit(1.0)).when(stat <= 0, F.lit(1.0)).otherwise(q)
