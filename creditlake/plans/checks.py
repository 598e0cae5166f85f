"""Validation jobs for the published tables: keys, references, value rules, the
constraint gate and the integrity report, plus the row lists used for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.loan_terms import monthly_payment, term_months
from creditlake.operators.quality import (count_unmatched, key_violations, reference_violations, union_all,
                                          unmatched_rows, violates)

RULES = {
    "chk_income": ("person_income", lambda: F.col("person_income") >= 0),
    "chk_emp_length": ("person_emp_length", lambda: F.col("person_emp_length") >= 0),
    "chk_loan_status": ("loan_status", lambda: F.col("loan_status").isin(0, 1)),
}


def primary_key_check(borrowers: DataFrame, loans: DataFrame, events: DataFrame) -> DataFrame:
    parts = [key_violations(df, key).select(F.lit(name).alias("table_name"), "key_value", "row_count")
             for name, df, key in (("borrowers", borrowers, "customer_id"), ("loans", loans, "loan_id"),
                                   ("default_events", events, "loan_id"))]
    return union_all(parts)


def foreign_key_check(loans: DataFrame, borrowers: DataFrame, events: DataFrame) -> DataFrame:
    refs = [("loans", "customer_id", loans, borrowers, "customer_id"),
            ("default_events", "loan_id", events, loans, "loan_id"),
            ("default_events", "customer_id", events, borrowers, "customer_id")]
    parts = [reference_violations(child, col, parent, pcol)
             .select(F.lit(t).alias("child_table"), F.lit(col).alias("child_column"), "key_value", "row_count")
             for t, col, child, parent, pcol in refs]
    return union_all(parts)


def row_rule_check(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    b = borrowers.agg(F.count_if(violates(RULES["chk_income"][1]())).alias("chk_income"),
                      F.count_if(violates(RULES["chk_emp_length"][1]())).alias("chk_emp_length"))
    l = loans.agg(F.count_if(violates(RULES["chk_loan_status"][1]())).alias("chk_loan_status"))
    return _rules(b, l)


def _rules(b: DataFrame, l: DataFrame) -> DataFrame:
    def row(df, rule, table):
        return df.select(F.lit(rule).alias("rule_name"), F.lit(table).alias("table_name"),
                         F.col(rule).cast("long").alias("violations"))
    return union_all([row(b, "chk_income", "borrowers"), row(b, "chk_emp_length", "borrowers"),
                      row(l, "chk_loan_status", "loans")])


def _key_rows(df: DataFrame, key: str) -> DataFrame:
    return key_violations(df, key).agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violations"))


def _ref_rows(child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    return (reference_violations(child, col, parent, pcol)
            .agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violations")))


def constraint_summary(customers: DataFrame, loans: DataFrame, defaults: DataFrame) -> DataFrame:
    """Violations of the nine declared keys, references and rules, one row each."""
    def label(df, name, table):
        return df.select(F.lit(name).alias("constraint_name"), F.lit(table).alias("table_name"), "violations")

    rules_c = customers.agg(F.count_if(violates(F.col("person_income") >= 0)).cast("long").alias("a"),
                            F.count_if(violates(F.col("person_emp_length") >= 0)).cast("long").alias("b"))
    rules_l = loans.agg(F.count_if(violates(F.col("loan_status").isin(0, 1))).cast("long").alias("violations"))
    return union_all([
        label(_key_rows(customers, "customer_id"), "customers_pkey", "customers"),
        label(rules_c.select(F.col("a").alias("violations")), "chk_income", "customers"),
        label(rules_c.select(F.col("b").alias("violations")), "chk_emp_length", "customers"),
        label(_key_rows(loans, "loan_id"), "loans_pkey", "loans"),
        label(_ref_rows(loans, "customer_id", customers, "customer_id"), "loans_customer_id_fkey", "loans"),
        label(rules_l, "chk_loan_status", "loans"),
        label(_key_rows(defaults, "loan_id"), "defaults_pkey", "defaults"),
        label(_ref_rows(defaults, "loan_id", loans, "loan_id"), "defaults_loan_id_fkey", "defaults"),
        label(_ref_rows(defaults, "customer_id", customers, "customer_id"), "defaults_customer_id_fkey", "defaults"),
    ])


class ConstraintViolation(RuntimeError):
    """Raised by the publish gate when any declared constraint is violated."""


def require_no_violations(summary: DataFrame) -> None:
    """Raise if any count of a :func:`constraint_summary` is above zero."""
    bad = summary.where(F.col("violations") > 0).collect()  # at most nine rows
    if bad:
        raise ConstraintViolation("constraint violations: " + ", ".join(f"{r['constraint_name']}={r['violations']}" for r in bad))


def integrity_report(loans: DataFrame, borrowers: DataFrame, events: DataFrame) -> DataFrame:
    orphan = count_unmatched(loans, "customer_id", borrowers, "customer_id")
    missing = count_unmatched(loans.where(F.col("loan_status") == 1), "loan_id", events, "loan_id")
    dangling = count_unmatched(events, "loan_id", loans, "loan_id")
    return union_all([
        orphan.select(F.lit("Orphaned Loans").alias("integrity_check"), "issue_count"),
        missing.select(F.lit("Loans with status=1 missing default record").alias("integrity_check"), "issue_count"),
        dangling.select(F.lit("Defaults without matching loan").alias("integrity_check"), "issue_count"),
    ])


def orphaned_loans(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    return unmatched_rows(loans, "customer_id", borrowers, "customer_id").select(*loans.columns)


def defaulted_loans_missing_event(loans: DataFrame, events: DataFrame) -> DataFrame:
    return unmatched_rows(loans.where(F.col("loan_status") == 1), "loan_id", events, "loan_id").select(*loans.columns)


def events_without_loan(events: DataFrame, loans: DataFrame) -> DataFrame:
    return unmatched_rows(events, "loan_id", loans, "loan_id").select(*events.columns)


def derived_loan_terms_check(loans: DataFrame) -> DataFrame:
    """Loans whose stored term or payment disagrees with the amount-band rules."""
    x = (loans.withColumn("expected_term", term_months(F.col("loan_amnt")))
         .withColumn("expected_payment", monthly_payment(F.col("loan_amnt"), F.col("expected_term"))))
    bad = ~F.col("loan_term_months").eqNullSafe(F.col("expected_term")) | \
        ~F.col("monthly_payment").eqNullSafe(F.col("expected_payment"))
    return x.where(bad).select("loan_id", "loan_amnt", "loan_term_months", "expected_term",
                               "monthly_payment", "expected_payment")


def table_row_counts(staging: DataFrame, customers: DataFrame, loans: DataFrame, defaults: DataFrame) -> DataFrame:
    labels = [("STAGING", staging, "Raw CSV data"), ("CUSTOMERS", customers, "Unique customer records"),
              ("LOANS", loans, "All loan records"), ("DEFAULTS", defaults, "Defaulted loans only")]
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count", F.lit(desc).alias("description"))
                      for name, df, desc in labels])
