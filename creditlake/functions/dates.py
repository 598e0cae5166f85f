"""Calendar arithmetic.

Whole months between two instants follow the calendar: 12 × year difference plus
month difference, less one when the later instant's day and time of day come before
the earlier one's; a negative span is minus the same count taken the other way.
Spark's ``timestampdiff(MONTH, …)`` computes exactly that on ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_ntz(c: Column) -> Column:
    return c.cast("timestamp_ntz")


def whole_months_between(start: Column, end: Column) -> Column:
    """Signed number of whole calendar months from ``start`` to ``end``."""
    return F.timestamp_diff("MONTH", as_ntz(start), as_ntz(end)).cast("int")


def month_number(day: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def months_part(total_months: Column) -> Column:
    """The months field of an age: ``T - 12·trunc(T/12)``, so 26 gives 2 and −26 gives −2."""
    return (total_months % F.lit(12)).cast("int")


def add_calendar_months(d: Column, months: Column) -> Column:
    """Date plus whole months, clamped to the last day of the target month."""
    return F.add_months(d, months)
