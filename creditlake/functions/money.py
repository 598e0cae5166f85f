"""Exact decimal arithmetic for reports.

Means are taken as ``sum / count`` on decimals (never ``avg``, which rounds to six
places before the final rounding) and rounded half away from zero, which is what
``F.round`` does on decimals. Divisions go through ``try_divide`` so an empty group
gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _hundred() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def exact_mean(col: str | Column, scale: int, out_type: str) -> Column:
    """Mean of the non-NULL values of a decimal column, rounded to ``scale`` places."""
    c = F.col(col) if isinstance(col, str) else col
    q = F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))
    return F.round(q, scale).cast(out_type)


def ratio_pct(num: Column, den: Column, scale: int = 2, out_type: str = "decimal(7,2)") -> Column:
    """100 × num ÷ den rounded half away from zero; NULL when den is 0 or NULL."""
    q = F.try_divide(num.cast("decimal(22,2)") * _hundred(), den.cast("decimal(22,2)"))
    return F.round(q, scale).cast(out_type)


def default_rate_pct(total_defaults: Column, rows: Column) -> Column:
    """The reports' default rate: 100 × summed status ÷ row count, two places."""
    return ratio_pct(total_defaults, rows, 2, "decimal(7,2)")
