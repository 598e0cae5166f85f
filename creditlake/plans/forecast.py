"""Forward-looking views of the loan book: lifetime default forecast and loss distribution.

Both reduce the book to a table that no longer grows with it (hazards per grade, term and age;
sums of amounts per grade) before anything is computed from it.
"""

from __future__ import annotations

from math import erf, sqrt
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.dates import month_number
from creditlake.operators.joins import null_safe_join

LOSS_LEVELS = ("0.500", "0.900", "0.950", "0.990", "0.999")
#: Share of a loan's risk that all loans have in common.
ASSET_CORRELATION = 0.15


def _aged_loans(loans: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    """grade, term, payment, age at as_of and default_age (null: never) of the loans that can be observed."""
    latest = events.groupBy("loan_id").agg(F.max(F.struct("recorded_at", "default_date")).alias("r"))
    defaults = latest.select("loan_id", month_number(F.col("r.default_date")).alias("default_month")).where("default_month is not null")
    start = month_number(F.col("origination_date"))
    book = loans.where("monthly_payment is not null").select(
        "loan_id", "loan_status", F.col("loan_grade").alias("grade"), F.col("loan_term_months").alias("term"),
        F.col("monthly_payment").cast("double").alias("payment"), start.alias("start"), (as_of - start).alias("age")).where("age >= 0")
    defaulted = book.where("loan_status = 1").join(defaults, "loan_id").withColumn("default_age", F.col("default_month") - F.col("start"))
    others = book.where("loan_status is null or loan_status <> 1").withColumn("default_age", F.lit(None).cast("int"))
    columns = ["loan_id", "grade", "term", "payment", "age", "default_age"]
    return defaulted.select(columns).unionByName(others.select(columns))


def _outlooks(aged: DataFrame) -> DataFrame:
    """For each grade and term, what lies ahead of a loan just before each age at which loans have defaulted.

    `outlook` holds (age, probability, instalments) by falling age: the chance of default at that
    age or later, and the expected number of instalments then left unpaid.
    """
    last_age = F.least("term", "default_age", "age")
    by_age = (aged.groupBy("grade", "term", last_age.alias("at"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("default_age") == last_age).alias("defaults")).where("at >= 1"))
    still_observed = F.sum("n").over(Window.partitionBy("grade", "term").orderBy(F.desc("at")))
    hazards = by_age.withColumn("hazard", F.col("defaults") / still_observed).where("defaults > 0")
    steps = hazards.groupBy("grade", "term").agg(F.sort_array(F.collect_list(F.struct("at", "hazard")), asc=False).alias("steps"))

    def earlier(ahead: Column, step: Column) -> Column:
        later, survives = F.get(ahead, F.size(ahead) - 1), 1 - step["hazard"]
        probability = step["hazard"] + survives * F.coalesce(later["probability"], F.lit(0.0))
        unpaid = step["hazard"] * (F.col("term") - step["at"]) + survives * F.coalesce(later["instalments"], F.lit(0.0))
        return F.concat(ahead, F.array(F.struct(step["at"].alias("age"), probability.alias("probability"), unpaid.alias("instalments"))))

    none = F.array().cast("array<struct<age:int,probability:double,instalments:double>>")
    return steps.select("grade", "term", F.aggregate("steps", none, earlier).alias("outlook"))


def lifetime_default_forecast(loans: DataFrame, events: DataFrame, as_of: str = "2024-12-01") -> DataFrame:
    """Chance of default over the remaining life of each running loan, and the amount to expect in default.

    Hazards are the shares of loans of one grade and term that defaulted at each age in months,
    as seen by the month of `as_of`. Every loan row counts, repeated ones too.
    """
    aged = _aged_loans(loans, events, month_number(F.lit(as_of).cast("date")))
    running = aged.where("age < term and (default_age is null or default_age > age)")
    ahead = null_safe_join(running, _outlooks(aged), ["grade", "term"], "left")
    # The outlook falls in age, so the last entry beyond the loan's age is the next one to come.
    following = F.filter("outlook", lambda o: o["age"] > F.col("age"))
    ahead = ahead.withColumn("next", F.get(following, F.size(following) - 1))
    return ahead.select("loan_id", F.coalesce("next.probability", F.lit(0.0)).alias("default_probability"),
                        (F.col("payment") * F.coalesce("next.instalments", F.lit(0.0))).alias("expected_default_amount"))


def _loss_quantiles(grades: list[tuple[float, float, float, float]], severity: float, levels: list[float]) -> list[float]:
    """Quantiles of the book's loss from (default probability, sums of amount, amount² and amount³) per grade.

    Given the state of the economy, loans default independently and their sum is close to normal;
    its skewness is corrected for. The distribution is the mean over 8001 states.
    """
    state = np.linspace(-8, 8, 8001)
    weight = np.exp(-state**2 / 2)
    weight /= weight.sum()
    cdf = np.vectorize(lambda t: (1 + erf(t / sqrt(2))) / 2, otypes=[float])
    mean, variance, third = np.zeros_like(state), np.zeros_like(state), np.zeros_like(state)
    for p, amount, squares, cubes in grades:
        if p in (0.0, 1.0):
            mean += p * amount * severity
            continue
        q = cdf((NormalDist().inv_cdf(p) - sqrt(ASSET_CORRELATION) * state) / sqrt(1 - ASSET_CORRELATION))
        mean += q * amount * severity
        variance += q * (1 - q) * squares * severity**2
        third += q * (1 - q) * (1 - 2 * q) * cubes * severity**3
    deviation = np.sqrt(variance)
    deviation = np.maximum(deviation, 1e-12 * max(1.0, np.abs(mean).max()))
    skewness = third / deviation**3

    def share_below(loss: float) -> float:
        t = np.clip((loss - mean) / deviation, -40, 40)
        density = np.exp(-t**2 / 2) / sqrt(2 * np.pi)
        return float(weight @ np.clip(cdf(t) - skewness / 6 * (t**2 - 1) * density, 0, 1))

    found = []
    for level in levels:
        low, high = float((mean - 10 * deviation).min()), float((mean + 10 * deviation).max())
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if share_below(middle) >= level else (middle, high)
        found.append(high)
    return found


def portfolio_loss_distribution(loans: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Loss that the whole book stays below with given probabilities, when defaults are correlated.

    One factor, shared by all loans, carries ASSET_CORRELATION of their risk. Each loan defaults
    with its grade's observed rate and then loses the share of the balance that the book's current
    default records have not recovered. The result is close for books of some hundred loans or
    more of which no few dominate.
    """
    amount = F.col("loan_amnt").cast("double")
    rate = F.coalesce(F.try_divide(F.count_if(F.col("loan_status") == 1), F.count_if(F.col("loan_status").isin(0, 1))), F.lit(0.0))
    by_grade = loans.where("loan_amnt is not null").groupBy("loan_grade").agg(
        rate.alias("p"), *(F.sum(F.pow(amount, F.lit(k))).alias(f"m{k}") for k in (1, 2, 3)))
    grades = [tuple(row) for row in by_grade.select("p", "m1", "m2", "m3").collect()]
    recovered = F.try_divide(F.sum("recovered_amount").cast("double"), F.sum("outstanding_balance").cast("double"))
    known = latest_events.where("recovered_amount is not null and outstanding_balance is not null")
    severity = 1 - (known.agg(recovered).first()[0] or 0.0)
    expected = severity * sum(p * total for p, total, _, _ in grades)
    losses = _loss_quantiles(grades, severity, [float(level) for level in LOSS_LEVELS])
    rows = loans.sparkSession.createDataFrame([(level, loss, expected) for level, loss in zip(LOSS_LEVELS, losses, strict=True)],
                                              "level string, loss double, expected_loss double")
    return rows.withColumn("level", F.col("level").cast("decimal(4,3)"))
