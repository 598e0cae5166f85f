"""Window analytics: rankings, running totals, previous values, moving averages and
percent ranks, over whole tables or within groups.

None of these runs a window over a whole table or a whole group on one task:

* ranks and running totals aggregate per distinct order value first and use the
  bucketed prefix sums of :mod:`creditlake.operators.cumulative`;
* row-level orders (numbering, previous row, moving average, per-customer sequence)
  use the range-partitioned global index of :mod:`creditlake.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.cumulative import rank_in_order, running_totals
from creditlake.operators.joins import null_safe_join
from creditlake.operators.ordering import ordered_index, previous_in_order


def salary_row_number(employees: DataFrame) -> DataFrame:
    """Employees numbered 1..N by salary descending (NULL first), then employee name."""
    ix = ordered_index(employees, [F.col("salary").desc_nulls_first(), F.col("employee").asc()])
    return ix.df.select("employee", "salary", (F.col("_idx") + 1).cast("long").alias("row_num"))


def salary_rank(employees: DataFrame) -> DataFrame:
    """SQL RANK() by salary descending, NULL salaries first."""
    r = rank_in_order(employees, [], "salary", descending=True, nulls_first=True, rank_col="rank")
    return r.select("employee", "salary", "rank")


def region_income_total(customers: DataFrame) -> DataFrame:
    """Each region's total income on every customer row of the region.

    The totals are one aggregate row per region, joined back; no window holds a
    region's rows.
    """
    totals = customers.groupBy("region").agg(F.sum("person_income").cast("decimal(22,2)").alias("region_total_income"))
    j = null_safe_join(customers.select("region", "customer_id", "person_income"), totals, ["region"], "inner")
    return j.select("region", "customer_id", "person_income", "region_total_income")


def region_income_rank(customers: DataFrame) -> DataFrame:
    r = rank_in_order(customers.select("region", "customer_id", "person_income"), ["region"], "person_income",
                      descending=True, nulls_first=True, rank_col="region_income_rank")
    return r.select("region", "customer_id", "person_income", "region_income_rank")


def interest_rate_rank_in_grade(loans: DataFrame) -> DataFrame:
    r = rank_in_order(loans.select("loan_id", "loan_grade", "loan_int_rate"), ["loan_grade"], "loan_int_rate",
                      descending=True, nulls_first=True, rank_col="rate_rank")
    return r.select("loan_id", "loan_grade", "loan_int_rate", "rate_rank")


def loan_running_total(loans: DataFrame) -> DataFrame:
    """Cumulative principal in loan id order; rows sharing an id share one total."""
    keyed = loans.groupBy("loan_id").agg(F.sum("loan_amnt").alias("_amt"))
    totals = running_totals(keyed, [], "loan_id", {"running_total": "_amt"}, inclusive=True)
    totals = totals.select("loan_id", F.col("running_total").cast("decimal(22,2)").alias("running_total"))
    j = null_safe_join(loans.select("loan_id", "loan_amnt"), totals, ["loan_id"], "inner")
    return j.select("loan_id", "loan_amnt", "running_total")


def loan_amount_percent_rank(loans: DataFrame) -> DataFrame:
    """(rank − 1) ÷ (N − 1) by amount ascending, NULL last; 0 when N is 1."""
    r = rank_in_order(loans.select("loan_id", "loan_amnt"), [], "loan_amnt", descending=False,
                      nulls_first=False, rank_col="_rank")
    n = loans.count()
    pct = F.lit(0.0) if n <= 1 else (F.col("_rank") - 1).cast("double") / F.lit(float(n - 1))
    return r.select("loan_id", "loan_amnt", pct.alias("pct"))


def previous_loan_amount(loans: DataFrame) -> DataFrame:
    ix = ordered_index(loans.select("loan_id", "loan_amnt"), [F.col("loan_id").asc_nulls_last()])
    p = previous_in_order(ix, ["loan_amnt"], depth=1)
    return p.select("loan_id", "loan_amnt", F.col("_prev1_loan_amnt").alias("previous_loan"))


def loan_amount_moving_average(loans: DataFrame, preceding: int = 2) -> DataFrame:
    """Unrounded mean of the non-NULL amounts of this row and the ``preceding`` rows before it."""
    ix = ordered_index(loans.select("loan_id", "loan_amnt"), [F.col("loan_id").asc_nulls_last()])
    p = previous_in_order(ix, ["loan_amnt"], depth=preceding)
    vals = [F.col("loan_amnt")] + [F.col(f"_prev{j}_loan_amnt") for j in range(1, preceding + 1)]
    total = None
    count = None
    for v in vals:
        s = F.coalesce(v, F.lit(0).cast("decimal(12,2)"))
        c = F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = s if total is None else total + s
        count = c if count is None else count + c
    mean = F.when(count > 0, F.try_divide(total, count.cast("decimal(10,0)")).cast("double"))
    return p.select("loan_id", "loan_amnt", mean.alias("moving_avg"))


def borrower_loan_sequence(loans: DataFrame) -> DataFrame:
    """Each customer's loans numbered in origination order (NULL dates last, then loan id),
    with the previous loan's origination date."""
    base = loans.where(F.col("customer_id").isNotNull()).select("customer_id", "loan_id", "origination_date")
    ix = ordered_index(base, [F.col("customer_id").asc(), F.col("origination_date").asc_nulls_last(),
                              F.col("loan_id").asc_nulls_last()])
    p = previous_in_order(ix, ["customer_id", "origination_date"], depth=1)
    first = ix.df.groupBy("customer_id").agg(F.min("_idx").alias("_first"))
    j = p.join(first, "customer_id", "inner")
    same = F.col("_prev1_customer_id") == F.col("customer_id")
    return j.select("customer_id", (F.col("_idx") - F.col("_first") + 1).cast("long").alias("loan_seq"),
                    "loan_id", "origination_date",
                    F.when(same, F.col("_prev1_origination_date")).alias("previous_origination_date"))


def recovery_status_transitions(events: DataFrame) -> DataFrame:
    """Status changes between successive distinct records of each loan."""
    distinct = events.dropDuplicates()
    ix = ordered_index(distinct.select("loan_id", "recorded_at", "recovery_status"),
                       [F.col("loan_id").asc_nulls_last(), F.col("recorded_at").asc()])
    p = previous_in_order(ix, ["loan_id", "recovery_status"], depth=1)
    moves = p.where(F.col("_prev1_loan_id") == F.col("loan_id"))
    return (moves.groupBy(F.col("_prev1_recovery_status").alias("from_status"),
                          F.col("recovery_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("loan_id").alias("loans")))
