"""Column expressions for durations and lateness.

Board timestamps have no time zone. They are subtracted as ``timestamp_ntz``, so results do not
depend on the session time zone or on daylight saving time.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# YYYY-MM-DD from year 0001, optionally followed by HH:MM:SS after a space or a T.
TIME_TEXT_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"


def _elapsed_interval(start: Column, end: Column) -> Column:
    return end.cast("timestamp_ntz") - start.cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods (not calendar days) from ``start`` to ``end``."""
    return F.extract(F.lit("DAY"), _elapsed_interval(start, end)).cast("double")


def fractional_days_between(start: Column, end: Column) -> Column:
    """Return signed fractional days from ``start`` to ``end``. Dates are treated as midnight."""
    return (
        _elapsed_interval(start, end).cast("decimal(20,6)").cast("double")
        / SECONDS_PER_DAY
    )


def days_late(finished_at: Column, due_date: Column) -> Column:
    """Return calendar days from the due date to completion, negative when early."""
    return F.datediff(finished_at, due_date)


def is_late(finished_at: Column, due_date: Column) -> Column:
    """Return 1 if finished after the due date, 0 if not, and null if either input is null."""
    return (days_late(finished_at, due_date) > 0).cast("int")


def is_late_or_zero(finished_at: Column, due_date: Column) -> Column:
    """Like :func:`is_late`, but open tasks and tasks without a due date count as on time."""
    return F.coalesce(is_late(finished_at, due_date), F.lit(0))


def days_to_due(finished_at: Column, due_date: Column) -> Column:
    """Return days from completion to 00:00 on the due date, floored: 17:00 that day gives -1."""
    after_midnight = finished_at > finished_at.cast("date").cast("timestamp_ntz")
    return F.datediff(due_date, finished_at) - after_midnight.cast("int")


def suggested_due_date(requested_at: Column, effort_days: Column) -> Column:
    """Return the date of ``requested_at`` plus ``effort_days``, rounded half to even.

    Returns null if the effort is not finite or the result falls outside the years 1 to 9999.
    """
    request_date = requested_at.cast("date")
    min_date, max_date = (
        F.lit(bound.isoformat()).cast("date") for bound in (date.min, date.max)
    )
    days = F.rint(effort_days)
    in_range = days.between(
        F.datediff(min_date, request_date), F.datediff(max_date, request_date)
    )
    return F.date_add(request_date, F.when(in_range, days).cast("int"))


def parse_time(text: Column) -> Column:
    """Parse a date or timestamp matching ``TIME_TEXT_PATTERN``; return null for anything else."""
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))
