"""What was known about a borrower at a past date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.operators.quality import union_all

MONEY = "decimal(22,2)"


def borrower_history_at_origination(loans: DataFrame, events: DataFrame) -> DataFrame:
    """For every loan, its customer's earlier loans, their principal, and the defaults on record before that day.

    Loans and first records of defaults are added up per customer and day and run through in one
    order. A customer thus has at most one row for each calendar day, however many loans are
    booked to it, and the loans take their history from the row of their own day.
    """
    no_money = F.lit(None).cast("decimal(12,2)")
    granted = loans.where("customer_id is not null and origination_date is not null").select(
        "customer_id", F.col("origination_date").alias("day"), F.lit(1).alias("loans"), F.col("loan_amnt").alias("amount"), F.lit(0).alias("defaults"))
    # A loan counts from its customer's first record on: a record of any time of a day is known on the next.
    first = events.where("customer_id is not null and recorded_at is not null").groupBy("customer_id", "loan_id").agg(F.min("recorded_at").alias("at"))
    known = first.select("customer_id", F.to_date("at").alias("day"), F.lit(0).alias("loans"), no_money.alias("amount"),
                         F.col("loan_id").isNotNull().cast("int").alias("defaults"))
    days = union_all([granted, known]).groupBy("customer_id", "day").agg(*(F.sum(c).alias(c) for c in ("loans", "amount", "defaults")))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        "customer_id", F.col("day").alias("origination_date"), F.coalesce(F.sum("loans").over(before), F.lit(0)).alias("prior_loans"),
        F.coalesce(F.sum("amount").over(before), F.lit(0)).cast(MONEY).alias("prior_amount"),
        F.coalesce(F.sum("defaults").over(before), F.lit(0)).alias("known_defaults"))
    return (loans.select("loan_id", "customer_id", "origination_date").join(history, ["customer_id", "origination_date"], "left")
            .select("loan_id", "customer_id", "origination_date", "prior_loans", "prior_amount", "known_defaults"))
