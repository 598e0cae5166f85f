"""Month-by-month views of the loan book and reconciliation of its recoveries.

Every job first reduces its rows to one per loan, or to one per calendar month and loan, and
adds up changes: a loan's schedule or a record's validity is its first and its last month,
never a row for each month between them. Windows run over calendar months only, or over the
months of one loan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.dates import month_number, whole_months_between
from creditlake.functions.money import ratio_pct

MONEY = "decimal(22,2)"


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def _all_months(changes: DataFrame, last: Column | None = None) -> DataFrame:
    """One row `month` for each calendar month from the first to the last of changes(month)."""
    span = changes.agg(F.min("month").alias("a"), F.max("month" if last is None else last).alias("b")).where("a is not null")
    return span.select(F.explode(F.sequence("a", "b")).alias("month"))


def _counted_once(payments: DataFrame) -> DataFrame:
    """Payments without further copies of one payment_id."""
    return payments.dropDuplicates(["payment_id"])


def default_book_by_month_end(events: DataFrame) -> DataFrame:
    """Loans, balances and recoveries of the default book at each month end, as known then.

    A loan's state at a month end is its latest record written by then. Each record thus counts
    from its month until the loan's next one: it adds its amounts and takes off those before it.
    """
    amounts = ("outstanding_balance", "recovered_amount")
    state = F.max(F.struct("recorded_at", *amounts)).alias("state")
    monthly = events.where("recorded_at is not null").groupBy("loan_id", month_number(F.col("recorded_at")).alias("month")).agg(state)
    before = F.lag("state").over(Window.partitionBy("loan_id").orderBy("month"))
    steps = monthly.withColumn("before", before)
    is_new = F.col("before").isNull()
    changes = steps.groupBy("month").agg(
        F.count_if(is_new).alias("new_loans"), F.count_if(~is_new).alias("updated_loans"),
        *(F.sum(F.coalesce(F.col(f"state.{c}"), F.lit(0)) - F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c) for c in amounts),
        *((F.count(F.col(f"state.{c}")) - F.count(F.col(f"before.{c}"))).alias(f"n_{c}") for c in amounts))
    to_date = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = _all_months(changes).join(changes, "month", "left")

    def total(column: str) -> Column:
        return F.when(F.sum(f"n_{column}").over(to_date) > 0, F.sum(column).over(to_date)).cast(MONEY)

    return months.select(
        F.last_day(_first_day(F.col("month"))).alias("month_end"), F.sum("new_loans").over(to_date).alias("known_loans"),
        F.coalesce("new_loans", F.lit(0)).alias("new_loans"), F.coalesce("updated_loans", F.lit(0)).alias("updated_loans"),
        total("outstanding_balance").alias("total_outstanding"), total("recovered_amount").alias("total_recovered"))


def repayment_calendar(loans: DataFrame, events: DataFrame) -> DataFrame:
    """Instalments expected, missed through default and still to come, for each calendar month.

    A loan pays from the month after its origination; if it has defaulted, those after the month
    of its latest default date are missed. Loans of equal months are added up first, then enter
    with what changes in their first month, after their last payment and after their term.
    """
    latest = events.groupBy("loan_id").agg(F.max(F.struct("recorded_at", "default_date")).alias("r"))
    defaulted = latest.select("loan_id", month_number(F.col("r.default_date")).alias("default_month"))
    due = loans.where("origination_date is not null and monthly_payment is not null and loan_term_months > 0")
    due = due.select("loan_id", "loan_status", "monthly_payment", month_number(F.col("origination_date")).alias("start"), F.col("loan_term_months").alias("term"))
    paid_until = F.least(F.col("start") + F.col("term"), F.greatest("start", "default_month"))
    schedules = (due.where("loan_status = 1").join(defaulted, "loan_id", "left")
                 .withColumn("paid_until", F.when(F.col("default_month").isNull(), F.col("start") + F.col("term")).otherwise(paid_until)).drop("default_month"))
    schedules = schedules.unionByName(due.where("loan_status is null or loan_status <> 1").withColumn("paid_until", F.col("start") + F.col("term")))
    alike = schedules.groupBy("start", "paid_until", "term").agg(F.count(F.lit(1)).alias("n"), F.sum("monthly_payment").alias("p"))

    def change(month: Column, loans: int, missed: int) -> Column:
        return F.struct(month.alias("month"), (F.col("n") * loans).alias("loans"), (F.col("p") * loans).cast(MONEY).alias("expected"),
                        (F.col("p") * missed).cast(MONEY).alias("missed"))

    end = F.col("start") + F.col("term")
    changes = alike.select(F.inline(F.array(change(F.col("start") + 1, 1, 0), change(F.col("paid_until") + 1, -1, 1), change(end + 1, 0, -1))))
    by_month = changes.groupBy("month").agg(*(F.sum(c).alias(c) for c in ("loans", "expected", "missed")))
    to_date = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last change is that of the month after the last instalment.
    flows = (_all_months(by_month, F.col("month") - 1).join(by_month, "month", "left")
             .select("month", *(F.sum(c).over(to_date).alias(c) for c in ("loans", "expected", "missed"))))
    later = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    return flows.select(_first_day(F.col("month")).alias("due_month"), F.col("loans").alias("paying_loans"),
                        F.col("expected").cast(MONEY).alias("expected_amount"), F.col("missed").cast(MONEY).alias("missed_amount"),
                        F.coalesce(F.sum("expected").over(later), F.lit(0)).cast(MONEY).alias("remaining_amount"))


def recovery_ledger_reconciliation(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans whose latest default record disagrees with the payments booked by then, and payments without a record."""
    record = F.max(F.struct("recorded_at", F.coalesce("recovered_amount", F.lit(0).cast("decimal(12,2)")).alias("amount"))).alias("r")
    latest = events.groupBy("loan_id").agg(record).select("loan_id", F.col("r.recorded_at").alias("recorded_at"), F.col("r.amount").alias("recorded_amount"))
    booked = (_counted_once(payments).join(latest.select("loan_id", "recorded_at"), "loan_id", "left").groupBy("loan_id")
              .agg(F.sum(F.when(F.col("paid_at") <= F.col("recorded_at"), F.col("amount"))).alias("by_then"), F.sum("amount").alias("ever")))
    both = latest.join(booked, "loan_id", "full")
    known = F.col("recorded_amount").isNotNull()
    amount = F.coalesce(F.when(known, F.col("by_then")).otherwise(F.col("ever")), F.lit(0)).cast(MONEY)
    difference = (F.col("recorded_amount") - F.col("booked_amount")).cast(MONEY)
    return (both.select("loan_id", F.when(known, "AMOUNT_DIFFERS").otherwise("NO_DEFAULT_RECORD").alias("issue"), "recorded_amount",
                        amount.alias("booked_amount"))
            .withColumn("difference", difference).where("difference is null or difference <> 0"))


def _current_defaults(events: DataFrame) -> DataFrame:
    """default_date and outstanding_balance of each loan's latest record."""
    latest = events.groupBy("loan_id").agg(F.max(F.struct("recorded_at", "default_date", "outstanding_balance")).alias("r"))
    return latest.select("loan_id", "r.default_date", "r.outstanding_balance")


def _complete_payments(payments: DataFrame) -> DataFrame:
    return _counted_once(payments.where("loan_id is not null and paid_at is not null and amount is not null"))


def recovery_curve(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of the defaulted balance collected by each month after default, per year of default."""
    defaults = (_current_defaults(events).where("default_date is not null and outstanding_balance is not null")
                .withColumn("default_year", F.year("default_date")))
    years = defaults.groupBy("default_year").agg(F.count(F.lit(1)).alias("defaulted_loans"), F.sum("outstanding_balance").cast(MONEY).alias("defaulted_balance"))
    months = F.greatest(whole_months_between(F.col("default_date"), F.col("paid_at")), F.lit(0))
    collected = (_complete_payments(payments).join(defaults, "loan_id").groupBy("default_year", months.alias("months_since_default"))
                 .agg(F.sum("amount").alias("recovered")))
    last = collected.groupBy("default_year").agg(F.max("months_since_default").alias("last"))
    grid = years.join(last, "default_year", "left").withColumn("months_since_default", F.explode(F.sequence(F.lit(0), F.coalesce("last", F.lit(0)))))
    to_date = Window.partitionBy("default_year").orderBy("months_since_default").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (grid.join(collected, ["default_year", "months_since_default"], "left")
             .withColumn("recovered", F.coalesce("recovered", F.lit(0)).cast(MONEY))
             .withColumn("cumulative_recovered", F.sum("recovered").over(to_date).cast(MONEY)))
    rate = ratio_pct(F.col("cumulative_recovered"), F.col("defaulted_balance"), 2, "decimal(9,2)")
    return curve.select("default_year", "months_since_default", "defaulted_loans", "defaulted_balance", "recovered", "cumulative_recovered",
                        rate.alias("recovery_rate_pct"))


def realised_loss_given_default(events: DataFrame, loans: DataFrame, payments: DataFrame, usual_rate: float = 10.0) -> DataFrame:
    """Loss of each defaulted loan after discounting its recoveries to the day of default.

    Recoveries are discounted at the loan's own interest rate; `usual_rate` stands for missing ones.
    """
    defaults = _current_defaults(events).where("default_date is not null and outstanding_balance > 0")
    usual = F.lit(usual_rate).cast("decimal(5,2)")
    rates = loans.groupBy("loan_id").agg(F.max(F.coalesce("loan_int_rate", usual)).alias("rate"))
    rated = defaults.join(rates, "loan_id", "left").withColumn("discount_rate", F.coalesce("rate", usual)).drop("rate")
    days = F.greatest(F.datediff(F.col("paid_at"), F.col("default_date")), F.lit(0))
    value = F.col("amount").cast("double") / F.pow(1 + F.col("discount_rate").cast("double") / 100, days / 365.0)
    values = (_complete_payments(payments).join(rated.select("loan_id", "default_date", "discount_rate"), "loan_id")
              .groupBy("loan_id").agg(F.sum(value).alias("value")))
    recovered = F.coalesce("value", F.lit(0.0))
    return rated.join(values, "loan_id", "left").select(
        "loan_id", "default_date", "outstanding_balance", "discount_rate", recovered.alias("recovered_value"),
        (1 - recovered / F.col("outstanding_balance").cast("double")).alias("loss_given_default"))
