"""Column expressions that normalise the many spellings of a missing value.

Raw inputs spell "missing" as SQL NULL, as floating-point NaN, or as a sentinel such as -1.
Spark propagates NaN through aggregates and sorts it above every number, so one stray NaN
would poison a mean or show up as the largest outlier. Every job therefore funnels values
through these helpers on entry and works with NULL alone afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableprep.functions.util import as_col


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    c = as_col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def sentinel_to_null(c: Column | str, sentinel: float = -1.0) -> Column:
    """NaN, NULL and the sentinel value all become NULL."""
    return F.nullif(nan_to_null(c), F.lit(float(sentinel)))


def is_missing(c: Column | str, sentinel: float | None = -1.0) -> Column:
    """True when the value is NULL, NaN or (optionally) the sentinel."""
    normalised = nan_to_null(c) if sentinel is None else sentinel_to_null(c, sentinel)
    return normalised.isNull()


def is_observed(c: Column | str, sentinel: float | None = -1.0) -> Column:
    """Negation of :func:`is_missing`, never NULL itself."""
    return ~is_missing(c, sentinel)


def row_is_complete(columns: list[tuple[str, str]]) -> Column:
    """True when no column of the row is NULL, and no floating column is NaN.

    ``columns`` is a DataFrame's ``dtypes`` list, so the check covers the whole row.
    """
    checks = []
    for name, dtype in columns:
        c = F.col(f"`{name}`")
        if dtype in ("double", "float"):
            checks.append(c.isNotNull() & ~F.isnan(c))
        else:
            checks.append(c.isNotNull())
    out = F.lit(True)
    for chk in checks:
        out = out & chk
    return out
