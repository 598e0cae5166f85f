"""Portfolio reports over loans, borrowers and default records.

Joins to the customer table are made *after* aggregating the loans per customer:
a customer holding a tenth of all loans becomes one row before any shuffle, and the
join then pairs one aggregate row with each matching customer row, which is exactly
what pairing every loan with every matching customer row would sum to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.dates import whole_months_between
from creditlake.functions.money import default_rate_pct, exact_mean, ratio_pct
from creditlake.operators.latest import latest_per_key


def grade_report(loans: DataFrame, by: str = "loan_grade") -> DataFrame:
    """Per grade: loans, mean amount and rate, defaults and default rate, ordered by grade
    with NULL last."""
    agg = loans.groupBy(by).agg(
        F.count(F.lit(1)).alias("loan_count"),
        exact_mean("loan_amnt", 0, "decimal(12,0)").alias("avg_loan_amount"),
        exact_mean("loan_int_rate", 2, "decimal(5,2)").alias("avg_interest_rate"),
        F.sum("loan_status").cast("long").alias("total_defaults"),
    )
    return (agg.withColumn("default_rate_pct", default_rate_pct(F.col("total_defaults"), F.col("loan_count")))
            .orderBy(F.col(by).asc_nulls_last()))


def portfolio_kpis(loans: DataFrame) -> DataFrame:
    """One row: loans, distinct customers, volume, mean size, defaults, default rate, mean rate."""
    agg = loans.agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.round(F.sum("loan_amnt"), 0).cast("decimal(22,0)").alias("total_loan_volume"),
        exact_mean("loan_amnt", 0, "decimal(12,0)").alias("avg_loan_size"),
        F.sum("loan_status").cast("long").alias("total_defaults"),
        exact_mean("loan_int_rate", 2, "decimal(5,2)").alias("avg_interest_rate"),
    )
    return agg.select("total_loans", F.col("unique_customers").cast("long").alias("unique_customers"),
                      "total_loan_volume", "avg_loan_size", "total_defaults",
                      default_rate_pct(F.col("total_defaults"), F.col("total_loans")).alias("overall_default_rate"),
                      "avg_interest_rate")


def _loans_per_customer(loans: DataFrame) -> DataFrame:
    return (loans.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("loan_amnt").alias("_amt"),
                 F.sum("loan_status").alias("_st")))


def default_rate_by_customer_attribute(loans: DataFrame, borrowers: DataFrame, attribute: str,
                                       with_amount: bool = False) -> DataFrame:
    """Loans, (amount,) defaults and default rate per value of a customer column."""
    per_customer = _loans_per_customer(loans)
    pairs = per_customer.join(borrowers.select("customer_id", attribute), "customer_id", "inner")
    cols = [F.sum("_n").cast("long").alias("loan_count")]
    if with_amount:
        cols.append(F.sum("_amt").cast("decimal(22,2)").alias("total_loan_amount"))
    cols.append(F.sum("_st").cast("long").alias("total_defaults"))
    out = pairs.groupBy(attribute).agg(*cols)
    return out.withColumn("default_rate_pct", default_rate_pct(F.col("total_defaults"), F.col("loan_count")))


def default_rate_by_region(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    return default_rate_by_customer_attribute(loans, borrowers, "region", with_amount=True)


def default_rate_by_credit_history_flag(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    return default_rate_by_customer_attribute(loans, borrowers, "historical_default")


def default_rate_by_home_ownership(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    return default_rate_by_customer_attribute(loans, borrowers, "person_home_ownership")


def default_rate_by_intent(loans: DataFrame) -> DataFrame:
    out = loans.groupBy("loan_intent").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amnt").cast("decimal(22,2)").alias("total_loan_amount"),
        F.sum("loan_status").cast("long").alias("total_defaults"))
    return out.withColumn("default_rate_pct", default_rate_pct(F.col("total_defaults"), F.col("loan_count")))


def default_rate_by_income_share_band(loans: DataFrame) -> DataFrame:
    """Loans, volume, defaults and default rate per tenth of loan-to-income ratio
    (0.0 holds ratios in [0, 0.1), 0.1 holds [0.1, 0.2), ...); a NULL ratio is its
    own band. The affordability view of the book: how default rates climb as the
    loan takes a larger share of the borrower's income."""
    band = (F.floor(F.col("loan_percent_income") * F.lit(10)).cast("decimal(6,1)") / F.lit(10)).cast("decimal(6,1)")
    out = loans.groupBy(band.alias("income_share_band")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amnt").cast("decimal(22,2)").alias("total_loan_amount"),
        F.sum("loan_status").cast("long").alias("total_defaults"))
    return out.withColumn("default_rate_pct", default_rate_pct(F.col("total_defaults"), F.col("loan_count")))


def default_rate_by_term(loans: DataFrame) -> DataFrame:
    out = loans.groupBy("loan_term_months").agg(
        F.count(F.lit(1)).alias("loan_count"),
        exact_mean("monthly_payment", 2, "decimal(12,2)").alias("avg_monthly_payment"),
        F.sum("loan_status").cast("long").alias("total_defaults"))
    return out.withColumn("default_rate_pct", default_rate_pct(F.col("total_defaults"), F.col("loan_count")))


def vintage_default_rates(loans: DataFrame) -> DataFrame:
    out = (loans.withColumn("origination_year", F.year("origination_date").cast("int"))
           .groupBy("origination_year", "loan_grade")
           .agg(F.count(F.lit(1)).alias("loan_count"), F.sum("loan_status").cast("long").alias("total_defaults")))
    return out.withColumn("default_rate_pct", default_rate_pct(F.col("total_defaults"), F.col("loan_count")))


def _recovery_sums(df: DataFrame, weight: str | None = None) -> list:
    both = F.col("outstanding_balance").isNotNull() & F.col("recovered_amount").isNotNull()
    return [F.count(F.lit(1)).alias("_n"),
            F.sum("outstanding_balance").alias("_o"), F.sum("recovered_amount").alias("_r"),
            F.sum(F.when(both, F.col("outstanding_balance"))).alias("_ob"),
            F.sum(F.when(both, F.col("recovered_amount"))).alias("_rb")]


def recovery_summary_by_status(events: DataFrame) -> DataFrame:
    g = events.groupBy("recovery_status").agg(*_recovery_sums(events))
    return g.select("recovery_status", F.col("_n").alias("record_count"),
                    F.col("_o").cast("decimal(22,2)").alias("total_outstanding"),
                    F.col("_r").cast("decimal(22,2)").alias("total_recovered"),
                    ratio_pct(F.col("_rb"), F.col("_ob"), 2, "decimal(9,2)").alias("recovery_rate_pct"))


def recovery_rate_by_region(events: DataFrame, borrowers: DataFrame) -> DataFrame:
    per_customer = (events.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(*_recovery_sums(events)))
    pairs = per_customer.join(borrowers.select("customer_id", "region"), "customer_id", "inner")
    g = pairs.groupBy("region").agg(F.sum("_n").alias("_n"), F.sum("_o").alias("_o"), F.sum("_r").alias("_r"),
                                    F.sum("_ob").alias("_ob"), F.sum("_rb").alias("_rb"))
    return g.select("region", F.col("_n").cast("long").alias("default_records"),
                    F.col("_o").cast("decimal(22,2)").alias("total_outstanding"),
                    F.col("_r").cast("decimal(22,2)").alias("total_recovered"),
                    ratio_pct(F.col("_rb"), F.col("_ob"), 2, "decimal(9,2)").alias("recovery_rate_pct"))


def loss_by_grade(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Balances, recoveries and net loss per grade of the loans the records point at.

    Both sides are reduced per loan id first (records to sums, loans to a count per
    grade), and the pair sums are the products.
    """
    both = F.col("outstanding_balance").isNotNull() & F.col("recovered_amount").isNotNull()
    ev = events.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("outstanding_balance").alias("_o"),
        F.sum("recovered_amount").alias("_r"),
        F.sum(F.when(both, F.col("outstanding_balance") - F.col("recovered_amount"))).alias("_net"))
    ln = loans.groupBy("loan_id", "loan_grade").agg(F.count(F.lit(1)).alias("_m"))
    pairs = ev.join(ln, "loan_id", "inner")
    m = F.col("_m").cast("decimal(20,0)")
    g = pairs.groupBy("loan_grade").agg(
        F.sum(F.col("_n") * F.col("_m")).alias("default_records"),
        F.sum(F.col("_o") * m).alias("_o"), F.sum(F.col("_r") * m).alias("_r"), F.sum(F.col("_net") * m).alias("_net"))
    return g.select("loan_grade", F.col("default_records").cast("long"),
                    F.col("_o").cast("decimal(22,2)").alias("total_outstanding"),
                    F.col("_r").cast("decimal(22,2)").alias("total_recovered"),
                    F.col("_net").cast("decimal(22,2)").alias("net_loss"))


def monthly_default_counts(events: DataFrame) -> DataFrame:
    """Records and balance per calendar month of default, with a running record count.

    The running count is a window over the monthly table, whose size is bounded by
    the calendar span (twelve rows a year), not by the data volume.
    """
    m = (events.where(F.col("default_date").isNotNull())
         .groupBy(F.trunc(F.col("default_date").cast("date"), "month").alias("default_month"))
         .agg(F.count(F.lit(1)).alias("default_records"),
              F.sum("outstanding_balance").cast("decimal(22,2)").alias("total_outstanding")))
    w = Window.orderBy("default_month").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("cumulative_records", F.sum("default_records").over(w).cast("long"))


def cumulative_defaults_by_date(loans: DataFrame) -> DataFrame:
    """Daily originations and defaults with running totals and rate.

    The daily table has one row per calendar day that occurs, so the running window
    is bounded by the calendar span rather than the number of loans.
    """
    d = (loans.where(F.col("origination_date").isNotNull())
         .groupBy("origination_date")
         .agg(F.count(F.lit(1)).alias("loans_originated"),
              F.count_if(F.col("loan_status") == 1).alias("defaulted_loans")))
    w = Window.orderBy("origination_date").rowsBetween(Window.unboundedPreceding, 0)
    d = (d.withColumn("cumulative_loans", F.sum("loans_originated").over(w).cast("long"))
         .withColumn("cumulative_defaults", F.sum("defaulted_loans").over(w).cast("long")))
    return d.withColumn("cumulative_default_rate_pct",
                        default_rate_pct(F.col("cumulative_defaults"), F.col("cumulative_loans")))


def months_to_default_by_term(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Whole months from origination to default per term, over record–loan pairs."""
    ev = (events.where(F.col("default_date").isNotNull())
          .groupBy("loan_id", "default_date").agg(F.count(F.lit(1)).alias("_n")))
    ln = (loans.where(F.col("origination_date").isNotNull())
          .groupBy("loan_id", "origination_date", "loan_term_months").agg(F.count(F.lit(1)).alias("_m")))
    pairs = ev.join(ln, "loan_id", "inner")
    return (pairs.withColumn("months_to_default", whole_months_between(F.col("origination_date"), F.col("default_date")))
            .groupBy("loan_term_months", "months_to_default")
            .agg(F.sum(F.col("_n") * F.col("_m")).cast("long").alias("record_count")))


def expected_loss_by_grade(loans: DataFrame, events: DataFrame) -> DataFrame:
    """Expected loss per grade: exposure × probability of default × loss given default.

    Exposure is the grade's total principal, probability of default its share of loan rows with
    status 1. Loss given default is net loss over outstanding balance, over the latest record of
    each loan where both amounts are known, once for each loan row of its id. The percentages are
    shown with two places, but the loss comes from the unrounded shares; it is NULL when the grade
    has no such record. Both sides are reduced per grade, and per loan id for the pairing, before
    any join, so one grade or loan holding a third of the rows is one row in the join.
    """
    per_grade = loans.groupBy("loan_grade").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amnt").cast("decimal(22,2)").alias("exposure"),
        F.count_if(F.col("loan_status") == 1).alias("_defaults"))
    ev = (latest_per_key(events.select("loan_id", "recorded_at", "outstanding_balance", "recovered_amount"), "loan_id", "recorded_at")
          .where("outstanding_balance is not null and recovered_amount is not null"))
    ln = loans.groupBy("loan_id", "loan_grade").agg(F.count(F.lit(1)).alias("_m"))
    m = F.col("_m").cast("decimal(20,0)")
    losses = (ev.join(ln, "loan_id", "inner").groupBy("loan_grade")
              .agg(F.sum(F.col("outstanding_balance") * m).alias("_ob"),
                   F.sum((F.col("outstanding_balance") - F.col("recovered_amount")) * m).alias("_net")))
    share = F.try_divide(F.col("_defaults").cast("double"), F.col("loan_count")) * F.try_divide(F.col("_net").cast("double"), F.col("_ob").cast("double"))
    return per_grade.join(losses, per_grade["loan_grade"].eqNullSafe(losses["loan_grade"]), "left").select(
        per_grade["loan_grade"], "loan_count", "exposure",
        default_rate_pct(F.col("_defaults"), F.col("loan_count")).alias("default_rate_pct"),
        ratio_pct(F.col("_net"), F.col("_ob"), 2, "decimal(9,2)").alias("loss_given_default_pct"),
        F.round(F.col("exposure").cast("double") * share, 2).cast("decimal(22,2)").alias("expected_loss"))


def vintage_default_curve(loans: DataFrame, events: DataFrame) -> DataFrame:
    """Cumulative default rate by months on book for each origination year (vintage).

    A loan row defaults at the whole calendar months from its origination to the default
    date in the latest record of its loan id. Per vintage and months on book: the loan
    rows defaulting then, their running total over months on book, the vintage's loan
    rows (with a known origination date) and the running total as a percentage of them. A
    vintage without defaults has one row, at 0 months.

    Default records are reduced to one date per loan id and loans to a count per
    (loan id, origination date) before joining; the running window is partitioned by
    vintage and spans only the months that occur, so it stays small whatever the data.
    """
    current = (latest_per_key(events.select("loan_id", "recorded_at", "default_date"), "loan_id", "recorded_at")
               .where("default_date is not null").select("loan_id", "default_date"))
    dated = loans.where(F.col("origination_date").isNotNull())
    ln = dated.groupBy("loan_id", "origination_date").agg(F.count(F.lit(1)).alias("_m"))
    year = F.year("origination_date").cast("int").alias("vintage_year")
    per_month = (ln.join(current, "loan_id", "inner")
                 .groupBy(year, whole_months_between(F.col("origination_date"), F.col("default_date")).alias("months_on_book"))
                 .agg(F.sum("_m").cast("long").alias("new_defaults")))
    sizes = dated.groupBy(year).agg(F.count(F.lit(1)).alias("vintage_loans"))
    w = Window.partitionBy("vintage_year").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    curve = per_month.withColumn("cumulative_defaults", F.sum("new_defaults").over(w).cast("long"))
    return (sizes.join(curve, "vintage_year", "left").fillna(0, ["months_on_book", "new_defaults", "cumulative_defaults"])
            .select("vintage_year", "months_on_book", "new_defaults", "cumulative_defaults", "vintage_loans",
                    default_rate_pct(F.col("cumulative_defaults"), F.col("vintage_loans"))
                    .alias("cumulative_default_rate_pct")))


def exposure_concentration_by_grade(loans: DataFrame) -> DataFrame:
    """Single-name concentration per grade: borrowers, exposure, the largest borrower's
    exposure and share of the grade (percent, two places), and the Herfindahl index
    (sum of squared borrower shares; 1 when one borrower holds everything).

    A borrower's exposure is the sum of its non-NULL principal in the grade; borrowers
    with a NULL id or no known principal are left out. Loans are reduced to one row per
    (grade, borrower) first, with map-side partial sums, so a borrower holding a third of
    the book is one row before the per-grade aggregation.
    """
    per_borrower = (loans.where(F.col("customer_id").isNotNull())
                    .groupBy("loan_grade", "customer_id").agg(F.sum("loan_amnt").alias("_e"))
                    .where(F.col("_e").isNotNull()))
    e = F.col("_e").cast("double")
    g = per_borrower.groupBy("loan_grade").agg(
        F.count(F.lit(1)).alias("borrowers"),
        F.sum("_e").cast("decimal(22,2)").alias("exposure"),
        F.max("_e").cast("decimal(22,2)").alias("largest_exposure"),
        F.sum(e * e).alias("_sq"))
    total = F.col("exposure").cast("double")
    return g.select("loan_grade", "borrowers", "exposure", "largest_exposure",
                    ratio_pct(F.col("largest_exposure"), F.col("exposure"), 2, "decimal(9,2)").alias("largest_share_pct"),
                    F.when(total != 0, F.col("_sq") / (total * total)).alias("herfindahl_index"))


def borrower_exposure(loans: DataFrame) -> DataFrame:
    return (loans.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amnt").cast("decimal(22,2)").alias("total_amount"),
        F.count_if(F.col("loan_status") == 1).alias("defaulted_loans"),
        F.min("origination_date").alias("first_origination"),
        F.max("origination_date").alias("last_origination")))


def top_borrowers_by_exposure(loans: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by total principal (ties: smaller id first), numbered 1..top.

    ``orderBy(...).limit(top)`` plans as a distributed top-k: each task keeps its
    best ``top`` rows and only those reach the final merge.
    """
    per = (loans.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.sum("loan_amnt").cast("decimal(22,2)").alias("total_amount"),
                F.count(F.lit(1)).alias("loan_count"))
           .where(F.col("total_amount").isNotNull()))
    best = per.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc()).limit(top)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(w).alias("exposure_rank"), "customer_id", "total_amount", "loan_count")


def approx_unique_borrowers(loans: DataFrame, log2_slots: int = 15) -> DataFrame:
    """Loans and estimated distinct customers per grade; 2**15 slots keep the standard error near 0.6%."""
    return loans.groupBy("loan_grade").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_slots)).cast("long").alias("approx_unique_customers"))
