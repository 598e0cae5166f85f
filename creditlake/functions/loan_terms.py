"""Derived loan columns: term band, payment, and the seeded enrichment columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlake.functions.seeded import round_half_even_int, uniform

# Amount bands for the loan term: below 5,000 → 12 months, below 10,000 → 24,
# below 20,000 → 36, otherwise (NULL amounts too) → 60.
TERM_BOUNDS = (5000, 10000, 20000)
TERM_MONTHS = (12, 24, 36, 60)

# Regions by round(5u): 0 Northeast, 1 Southeast, 2 Midwest, 3 Southwest, else West.
REGION_LABELS = ("Northeast", "Southeast", "Midwest", "Southwest", "West")

# Recovery statuses: first draw below 0.3, else second draw below 0.6, else the last.
RECOVERY_LABELS = ("IN_COLLECTION", "PARTIALLY_RECOVERED", "CHARGED_OFF")

ORIGINATION_START = date(2020, 1, 1)
ORIGINATION_DAYS = 1825


def term_months(amount: Column, bounds=TERM_BOUNDS, labels=TERM_MONTHS) -> Column:
    expr = None
    for b, m in zip(bounds, labels):
        cond = amount < F.lit(b)
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr.otherwise(F.lit(labels[-1])).cast("int")


def monthly_payment(amount: Column, term: Column) -> Column:
    """Amount ÷ term rounded half away from zero to cents; no interest."""
    return F.round(amount / term.cast("decimal(10,0)"), 2).cast("decimal(12,2)")


def region(seed: int, *key: Column | str, labels=REGION_LABELS) -> Column:
    k = round_half_even_int(uniform(seed, "region", *key) * F.lit(5.0))
    expr = F.when(k == 0, labels[0])
    for i, lab in enumerate(labels[1:-1], start=1):
        expr = expr.when(k == i, lab)
    return expr.otherwise(labels[-1])


def origination_date(seed: int, *key: Column | str, start: date = ORIGINATION_START,
                     days: int = ORIGINATION_DAYS) -> Column:
    offset = round_half_even_int(uniform(seed, "origination", *key) * F.lit(float(days)))
    return F.date_add(F.lit(start), offset)


def default_date(origination: Column, term: Column, seed: int, *key: Column | str) -> Column:
    u = uniform(seed, "default_month", *key)
    m = round_half_even_int(term.cast("double") * (F.lit(0.3) + F.lit(0.4) * u))
    return F.add_months(origination, m).cast("timestamp_ntz")


def _cents(x: Column) -> Column:
    """Double to cents, halves away from zero, computed once in integer cents."""
    cents = F.signum(x) * F.floor(F.abs(x) * F.lit(100.0) + F.lit(0.5))
    return (cents.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,2)")


def outstanding_balance(amount: Column, seed: int, *key: Column | str) -> Column:
    u = uniform(seed, "balance", *key)
    return _cents(amount.cast("double") * (F.lit(0.4) + F.lit(0.4) * u))


def recovered_amount(amount: Column, seed: int, *key: Column | str) -> Column:
    u1 = uniform(seed, "recovery_base", *key)
    u2 = uniform(seed, "recovery_rate", *key)
    return _cents(amount.cast("double") * (F.lit(0.4) + F.lit(0.4) * u1) * (F.lit(0.2) + F.lit(0.3) * u2))


def recovery_status(seed: int, *key: Column | str, labels=RECOVERY_LABELS) -> Column:
    u1 = uniform(seed, "status_1", *key)
    u2 = uniform(seed, "status_2", *key)
    return F.when(u1 < 0.3, labels[0]).when(u2 < 0.6, labels[1]).otherwise(labels[2])
