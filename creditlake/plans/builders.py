"""Building the customer, loan and default tables from staged applications.

Every random column is a seeded keyed draw (:mod:`creditlake.functions.seeded`)
keyed by the row's content and its copy number, so a rebuild with the same seed
gives the same tables on any cluster, and copies of a row get independent draws.

The loan table links each loan to the customer *of the same number*: customer and
loan ids are two independent shuffles of the staged rows, so the link does not
follow the application. That is how the tables are defined; analyses that need a
loan's own applicant should join staging on the application instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.dates import months_part, whole_months_between
from creditlake.functions.loan_terms import (default_date, monthly_payment, origination_date, outstanding_balance,
                                             recovered_amount, recovery_status, region, term_months)
from creditlake.operators.copies import with_occurrence
from creditlake.operators.numbering import shuffled_ids
from creditlake.operators.quality import key_violations, reference_violations, union_all, violates

DEFAULT_SEED = 42
EMP_LENGTH_FILL = 0
INT_RATE_FILL = 10.0


def shuffled_surrogate_keys(staging: DataFrame, seed: int = DEFAULT_SEED, stream: str = "surrogate_id") -> DataFrame:
    """Every staged row with a surrogate id 1..N in seeded random order."""
    return shuffled_ids(staging, seed, stream, "surrogate_id").select("application_id", "surrogate_id")


def build_customers(staging: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One customer per staged row: shuffled id, demographics, bureau columns, region."""
    key = [*staging.columns, "_occ"]
    ids = shuffled_ids(staging, seed, "customer_id", "customer_id", keep_occurrence=True)
    return ids.select(
        "customer_id", "person_age", "person_income", "person_home_ownership",
        F.coalesce(F.col("person_emp_length"), F.lit(EMP_LENGTH_FILL).cast("decimal(5,2)")).alias("person_emp_length"),
        F.col("cb_person_default_on_file").alias("historical_default"),
        F.col("cb_person_cred_hist_length").alias("credit_history_length"),
        region(seed, *key).alias("region"))


def build_loans(staging: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One loan per staged row: shuffled id (also its customer id), imputed rate,
    origination date, term by amount band and monthly payment."""
    key = [*staging.columns, "_occ"]
    ids = shuffled_ids(staging, seed, "loan_id", "loan_id", keep_occurrence=True)
    term = term_months(F.col("loan_amnt"))
    return ids.select(
        "loan_id", F.col("loan_id").alias("customer_id"), "loan_amnt", "loan_intent", "loan_grade",
        F.coalesce(F.col("loan_int_rate"), F.lit(INT_RATE_FILL).cast("decimal(5,2)")).alias("loan_int_rate"),
        "loan_percent_income", "loan_status",
        origination_date(seed, *key).alias("origination_date"),
        term.alias("loan_term_months"),
        monthly_payment(F.col("loan_amnt"), term).alias("monthly_payment"))


def build_defaults(loans: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One default record per stored loan with status 1: date, balance, recovery, status."""
    defaulted = with_occurrence(loans.where(F.col("loan_status") == 1))
    key = [*loans.columns, "_occ"]
    amount = F.col("loan_amnt")
    return defaulted.select(
        "loan_id", "customer_id",
        default_date(F.col("origination_date"), F.col("loan_term_months"), seed, *key).alias("default_date"),
        outstanding_balance(amount, seed, *key).alias("outstanding_balance"),
        recovered_amount(amount, seed, *key).alias("recovered_amount"),
        recovery_status(seed, *key).alias("recovery_status"))


def customer_violations(customers: DataFrame) -> DataFrame:
    """constraint_name and violations of the customer key and value rules."""
    rules = customers.agg(F.count_if(violates(F.col("person_income") >= 0)).alias("chk_income"),
                          F.count_if(violates(F.col("person_emp_length") >= 0)).alias("chk_emp_length"))
    return union_all([_rows_of("customers_pkey", key_violations(customers, "customer_id")),
                      rules.select(F.expr("stack(2, 'chk_income', chk_income, 'chk_emp_length', chk_emp_length) AS (constraint_name, violations)"))])


def loan_violations(loans: DataFrame, customers: DataFrame) -> DataFrame:
    status = loans.agg(F.count_if(violates(F.col("loan_status").isin(0, 1))).alias("violations"))
    return union_all([_rows_of("loans_pkey", key_violations(loans, "loan_id")),
                      _rows_of("loans_customer_id_fkey", reference_violations(loans, "customer_id", customers, "customer_id")),
                      status.select(F.lit("chk_loan_status").alias("constraint_name"), "violations")])


def default_violations(defaults: DataFrame, loans: DataFrame, customers: DataFrame) -> DataFrame:
    return union_all([_rows_of("defaults_pkey", key_violations(defaults, "loan_id")),
                      _rows_of("defaults_loan_id_fkey", reference_violations(defaults, "loan_id", loans, "loan_id")),
                      _rows_of("defaults_customer_id_fkey", reference_violations(defaults, "customer_id", customers, "customer_id"))])


def _rows_of(constraint: str, broken: DataFrame) -> DataFrame:
    return broken.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("violations")).select(F.lit(constraint).alias("constraint_name"), "violations")


SUMMARY_COLUMNS = [
    "loan_id", "customer_id", "person_age", "person_income", "person_home_ownership", "person_emp_length",
    "credit_history_length", "historical_default", "region", "loan_amnt", "loan_intent", "loan_grade",
    "loan_int_rate", "loan_percent_income", "loan_status", "origination_date", "loan_term_months",
    "monthly_payment", "default_date", "outstanding_balance", "recovered_amount", "recovery_status",
    "loan_age_months",
]
SUMMARY_VIEW = "vw_loan_summary"
SUMMARY_COMMENT = "Denormalized view combining loan, customer, and default data"


def _as_of(as_of: date | str | None):
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def loan_age_end(status: F.Column, default_dt: F.Column, as_of) -> F.Column:
    return F.when((status == 1) & default_dt.isNotNull(), default_dt).otherwise(_as_of(as_of).cast("timestamp_ntz"))


def loan_summary(loans: DataFrame, customers: DataFrame, defaults: DataFrame, as_of: date | str | None = None,
                 view_name: str | None = SUMMARY_VIEW) -> DataFrame:
    """Each loan with its customer, its default record if any, and the months part of
    its age (to the default date for defaulted loans, else to ``as_of``).

    Registered as the replaceable temporary view ``view_name``; over published
    tables :func:`creditlake.plans.publish.define_summary_view` stores the same view
    with its description.
    """
    cust = customers.select("customer_id", "person_age", "person_income", "person_home_ownership",
                            "person_emp_length", "credit_history_length", "historical_default", "region")
    dflt = defaults.select("loan_id", "default_date", "outstanding_balance", "recovered_amount", "recovery_status")
    j = loans.join(cust, "customer_id", "inner").join(dflt, "loan_id", "left")
    end = loan_age_end(F.col("loan_status"), F.col("default_date"), as_of)
    age = months_part(whole_months_between(F.col("origination_date"), end))
    out = j.withColumn("loan_age_months", age).select(*SUMMARY_COLUMNS)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def loan_age_distribution(loans: DataFrame, customers: DataFrame, defaults: DataFrame,
                          as_of: date | str | None = None) -> DataFrame:
    """Summary-view rows per loan age in months, with how many are defaulted.

    Counts the view's rows without building them: loans are reduced to the fields
    the age needs, customers to a row count per id and default records to a count
    per (loan, date); the view's row count for a loan is the product of the counts.
    """
    ln = loans.groupBy("customer_id", "loan_id", "loan_status", "origination_date").agg(F.count(F.lit(1)).alias("_l"))
    cu = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    df = defaults.groupBy("loan_id", "default_date").agg(F.count(F.lit(1)).alias("_d"))
    j = ln.join(cu, "customer_id", "inner").join(df, "loan_id", "left")
    end = loan_age_end(F.col("loan_status"), F.col("default_date"), as_of)
    w = F.col("_l") * F.col("_c") * F.coalesce(F.col("_d"), F.lit(1))
    return (j.withColumn("loan_age_months", months_part(whole_months_between(F.col("origination_date"), end)))
            .groupBy("loan_age_months")
            .agg(F.sum(w).cast("long").alias("row_count"),
                 F.sum(F.when(F.col("loan_status") == 1, w).otherwise(0)).cast("long").alias("defaulted_rows")))
