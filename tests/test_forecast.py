"""The loss distribution against simulated books, and the lifetime forecast on a worked example."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pytest

from creditlake.plans import forecast

LOANS = "loan_id long, loan_grade string, loan_amnt decimal(12,2), loan_status int"
EVENTS = "loan_id long, recovered_amount decimal(12,2), outstanding_balance decimal(12,2)"


def test_loss_quantiles_agree_with_simulated_defaults(spark):
    random = np.random.default_rng(3)
    amounts = random.integers(1000, 30000, 1500)
    grades = random.choice(["A", "B", None], 1500)
    statuses = [int(random.random() < {"A": 0.05, "B": 0.3}.get(g, 0.6)) for g in grades]
    rows = [(i, g, Decimal(int(a)), s) for i, (g, a, s) in enumerate(zip(grades, amounts, statuses))]
    rows += [(-1, "A", None, 1), (-2, "C", Decimal(500), None), (-3, "C", Decimal(500), 2)]
    events = spark.createDataFrame([(1, Decimal(30), Decimal(100)), (2, None, Decimal(900))], EVENTS)
    got = forecast.portfolio_loss_distribution(spark.createDataFrame(rows, LOANS), events).collect()

    shares = {g: np.mean([s for s, other in zip(statuses, grades) if other == g]) for g in ("A", "B", None)}
    limits = np.array([NormalDist().inv_cdf(shares[g]) for g in grades])
    losses = []
    for _ in range(40):
        common, own = random.normal(size=(1000, 1)), random.normal(size=(1000, 1500))
        losses.append(0.7 * ((np.sqrt(0.15) * common + np.sqrt(0.85) * own < limits) @ amounts))
    losses = np.concatenate(losses)
    assert [str(row.level) for row in got] == list(forecast.LOSS_LEVELS)
    assert [row.loss for row in got[:4]] == pytest.approx([np.quantile(losses, float(row.level)) for row in got[:4]], rel=0.015)
    assert got[4].loss == pytest.approx(np.quantile(losses, 0.999), rel=0.04)  # 40 simulated books lie beyond
    assert got[0].expected_loss == pytest.approx(losses.mean(), rel=0.01)


def test_empty_book_loses_nothing(spark):
    got = forecast.portfolio_loss_distribution(spark.createDataFrame([], LOANS), spark.createDataFrame([], EVENTS)).collect()
    assert [(round(row.loss, 6), row.expected_loss) for row in got] == [(0, 0)] * 5


def test_lifetime_forecast_of_one_grade(spark):
    """Of four loans over 3 months, one defaulted at age 1 and one of the two seen at age 2."""
    day = date(2024, 10, 5)
    loans = [(1, day, 1), (2, day, 1), (3, day, 0), (4, date(2024, 11, 30), None), (5, date(2024, 12, 1), 0), (6, day, 1), (7, date(2025, 1, 1), 0)]
    loans = spark.createDataFrame([(i, None, 3, Decimal(10), *rest) for i, *rest in loans],
                                  "loan_id long, loan_grade string, loan_term_months int, monthly_payment decimal(12,2), origination_date date, loan_status int")
    defaults = [(1, datetime(2024, 11, 1), datetime(2024, 11, 2)), (2, datetime(2024, 12, 9), datetime(2025, 3, 1)), (2, datetime(2024, 11, 9), datetime(2024, 12, 1))]
    events = spark.createDataFrame(defaults, "loan_id long, default_date timestamp_ntz, recorded_at timestamp_ntz")
    got = {row.loan_id: (row.default_probability, row.expected_default_amount) for row in forecast.lifetime_default_forecast(loans, events).collect()}
    assert got == {3: (0, 0), 4: (0.5, pytest.approx(5)), 5: (pytest.approx(0.25 + 0.75 * 0.5), pytest.approx(10 * (0.25 * 2 + 0.375)))}
