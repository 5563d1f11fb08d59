"""Timestamp parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableprep.functions.util import as_col

# Reading times arrive as 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS', with no zone.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"

# Month labels for calendar reports, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def try_parse_time(c: Column | str) -> Column:
    """Text -> timestamp_ntz; NULL for NULL or any text in neither accepted layout.

    No step goes through the session's time zone, whose clock changes would move readings.
    """
    c = as_col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def start_of_hour(c: Column | str) -> Column:
    """A timestamp_ntz without its minutes and seconds, in any session time zone."""
    c = as_col(c)
    zero = F.lit(0)
    return c - F.make_dt_interval(zero, zero, F.minute(c), F.date_part(F.lit("SECOND"), c))


def parse_time_strict(c: Column | str) -> Column:
    """Like :func:`try_parse_time`, but non-NULL text that does not parse fails the job."""
    c = as_col(c)
    parsed = try_parse_time(c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparsable time: "), c)).cast("timestamp_ntz")
    )


def decade(year: Column | str) -> Column:
    """Floor a year to its decade (1957 -> 1950), as int."""
    return (F.floor(as_col(year) / 10) * 10).cast("int")


def month_name(month: Column | str) -> Column:
    """1-12 -> 'Jan' ... 'Dec'."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), as_col(month).cast("int"))
