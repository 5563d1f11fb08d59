"""Numeric parsing, rounding and unit conversion expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableprep.functions.util import as_col

# A plain decimal number: optional sign, then digits with an optional fraction, or a bare
# fraction. 'NaN', 'inf', '1d', '1e5' and empty text are not plain numbers.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def coerce_number(c: Column | str, source_type: str = "string") -> Column:
    """Lenient value -> double: text that is not a plain decimal number becomes NULL.

    Spark's own cast accepts 'NaN', 'Infinity' and '1d'; the pattern guard rejects them.
    Columns that are already numeric (``source_type`` other than string) are cast
    directly, with NaN turned into NULL.
    """
    c = as_col(c)
    if source_type != "string":
        return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return F.when(c.rlike(PLAIN_NUMBER), F.trim(c).try_cast("double"))


def parse_grouped_integer(c: Column | str, what: str = "value") -> Column:
    """Text with thousands separators ('1,234') -> bigint. NULL stays NULL.

    Anything else that is not a run of digits after removing commas fails the job: a
    malformed count means the file is not what the job expects.
    """
    c = as_col(c)
    stripped = F.regexp_replace(c.cast("string"), ",", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(stripped.rlike(r"^\d+$"), stripped.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), c.cast("string"))).cast("bigint"))
    )


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals, ties to even on the nearest double.

    Matches NumPy/pandas rounding (scale, rint, unscale); Spark's ``round`` rounds half up.
    """
    scale = float(10**digits)
    return F.rint(as_col(c) * scale) / scale


def percent_half_up(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """100·a/b rounded half up to ``digits`` decimals, exactly, for integer counts.

    Works in integer arithmetic so a value sitting on a tie never depends on the
    binary representation of the quotient. NULL when the denominator is zero.
    """
    # Whole quotients are exact, so the remainder is taken off before dividing.
    a = as_col(numerator).cast("decimal(20,0)")
    b = as_col(denominator).cast("decimal(20,0)")
    top, bottom = a * F.lit(2 * 10 ** (digits + 2)) + b, b * F.lit(2)
    scaled = F.round((top - top % bottom) / bottom)
    return F.when(as_col(denominator) != 0, scaled.cast("double") / float(10**digits))


def kelvin_to_fahrenheit(c: Column | str) -> Column:
    """(K - 273.15) · 9/5 + 32."""
    return (as_col(c) - 273.15) * (9.0 / 5.0) + 32.0
