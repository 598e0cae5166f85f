"""Small worked examples of the window analytics, planted violations for the checks,
distribution properties of the seeded columns, calendar cases, independence from the
partition count, and plan properties (no Python in the plans, one scan per profile)."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlake.functions.dates import add_calendar_months, months_part, whole_months_between
from creditlake.operators.sketches import approx_quantiles
from creditlake.plans import analytics, builders, checks, jobs
from creditlake.plans.reports import approx_unique_borrowers
from creditlake.sources.tables import read_table
from tests.conftest import data_dir

# --- worked examples of the window analytics --------------------------------------------


def test_salary_order_with_a_tie_and_a_missing_salary(spark):
    emp = spark.createDataFrame([("ida", 52000), ("olu", 61000), ("jan", 52000), ("kim", None), ("bo", 47000)],
                                "employee string, salary int")
    rn = {r["employee"]: r["row_num"] for r in analytics.salary_row_number(emp).collect()}
    rk = {r["employee"]: r["rank"] for r in analytics.salary_rank(emp).collect()}
    assert rn == {"kim": 1, "olu": 2, "ida": 3, "jan": 4, "bo": 5}
    assert rk == {"kim": 1, "olu": 2, "ida": 3, "jan": 3, "bo": 5}


def test_quantiles_of_loans_without_amounts(spark):
    loans = spark.createDataFrame([(7, None), (8, None)], "loan_id bigint, loan_amnt decimal(12,2)")
    assert [tuple(r) for r in approx_quantiles(loans, "loan_amnt", [0.1, 0.9]).collect()] == [(0.1, None), (0.9, None)]


def test_estimated_borrowers_are_within_two_percent(spark):
    loans = spark.range(60_000).selectExpr("if(id % 3 = 0, 'A', 'B') loan_grade", "id div 6 * 7 customer_id")
    assert all(abs(r["approx_unique_customers"] - 10_000) <= 200 for r in approx_unique_borrowers(loans).collect())


def test_region_totals_and_ranks_with_a_tie(spark):
    rows = [("Midwest", 5, 31000), ("Midwest", 6, 47500), ("Midwest", 8, 47500), ("Southeast", 7, 22000)]
    cust = spark.createDataFrame([(r, i, Decimal(v)) for r, i, v in rows],
                                 "region string, customer_id bigint, person_income decimal(12,2)")
    totals = {r["customer_id"]: r["region_total_income"] for r in analytics.region_income_total(cust).collect()}
    ranks = {r["customer_id"]: r["region_income_rank"] for r in analytics.region_income_rank(cust).collect()}
    assert totals == {5: 126000, 6: 126000, 8: 126000, 7: 22000}
    assert ranks == {5: 3, 6: 1, 8: 1, 7: 1}


def test_loans_with_a_gap_in_ids_and_equal_amounts(spark):
    rows = [(3, Decimal("750")), (11, Decimal("1200")), (12, Decimal("750")), (40, Decimal("2100")), (41, Decimal("300"))]
    loans = spark.createDataFrame(rows, "loan_id bigint, loan_amnt decimal(12,2)")
    running = {r["loan_id"]: r["running_total"] for r in analytics.loan_running_total(loans).collect()}
    previous = {r["loan_id"]: r["previous_loan"] for r in analytics.previous_loan_amount(loans).collect()}
    moving = {r["loan_id"]: r["moving_avg"] for r in analytics.loan_amount_moving_average(loans).collect()}
    pct = {r["loan_id"]: r["pct"] for r in analytics.loan_amount_percent_rank(loans).collect()}
    assert moving == pytest.approx({3: 750.0, 11: 975.0, 12: 900.0, 40: 1350.0, 41: 1050.0})
    assert running == {3: 750, 11: 1950, 12: 2700, 40: 4800, 41: 5100}
    assert previous == {3: None, 11: 750, 12: 1200, 40: 750, 41: 2100}
    assert pct == pytest.approx({3: 0.25, 11: 0.75, 12: 0.25, 40: 1.0, 41: 0.0})


# --- planted violations -----------------------------------------------------------------

def _planted(spark):
    # Made-up clean tables with one planted fault per rule.
    borrowers = spark.createDataFrame(
        [(1, Decimal("100"), Decimal("1")), (2, Decimal("-1"), Decimal("2")), (3, Decimal("5"), Decimal("-0.5")),
         (4, None, Decimal("1"))],
        "customer_id bigint, person_income decimal(12,2), person_emp_length decimal(5,2)")
    loans = spark.createDataFrame(
        [(10, 1, 0), (10, 2, 1), (None, 3, 0), (11, 99, 2), (12, None, None), (13, 1, 1)],
        "loan_id bigint, customer_id bigint, loan_status int")
    events = spark.createDataFrame([(10, 1), (77, 1)], "loan_id bigint, customer_id bigint")
    return borrowers, loans, events


def test_planted_violations_are_found(spark):
    borrowers, loans, events = _planted(spark)
    pk = {(r["table_name"], r["key_value"]): r["row_count"]
          for r in checks.primary_key_check(borrowers, loans, events).collect()}
    assert pk == {("loans", 10): 2, ("loans", None): 1}
    fk = {(r["child_table"], r["child_column"], r["key_value"])
          for r in checks.foreign_key_check(loans, borrowers, events).collect()}
    assert fk == {("loans", "customer_id", 99), ("default_events", "loan_id", 77)}
    rules = {r["rule_name"]: r["violations"] for r in checks.row_rule_check(borrowers, loans).collect()}
    assert rules == {"chk_income": 1, "chk_emp_length": 1, "chk_loan_status": 1}
    report = {r["integrity_check"]: r["issue_count"] for r in checks.integrity_report(loans, borrowers, events).collect()}
    # Orphans: customer 99 and the NULL customer; status-1 loan 13 has no record; record 77 has no loan.
    assert report == {"Orphaned Loans": 2, "Loans with status=1 missing default record": 1,
                      "Defaults without matching loan": 1}


# --- seeded columns -----------------------------------------------------------------------

def test_seeded_shares_and_ranges(spark):
    root = data_dir("sf0.01")
    customers = jobs.build_customers(spark, root)
    n = customers.count()
    shares = {r["region"]: r["count"] / n for r in customers.groupBy("region").count().collect()}
    assert shares == pytest.approx({"Northeast": 0.1, "Southeast": 0.2, "Midwest": 0.2, "Southwest": 0.2,
                                    "West": 0.3}, abs=0.02)
    loans = jobs.build_loans(spark, root)
    span = loans.agg(F.min("origination_date").alias("lo"), F.max("origination_date").alias("hi")).first()
    assert span["lo"] >= date(2020, 1, 1) and span["hi"] <= date(2024, 12, 30)
    stored = spark.read.parquet(os.path.join(root, "loans.parquet"))
    defaults = jobs.build_defaults(spark, root)
    m = defaults.count()
    status = {r["recovery_status"]: r["count"] / m for r in defaults.groupBy("recovery_status").count().collect()}
    assert status == pytest.approx({"IN_COLLECTION": 0.3, "PARTIALLY_RECOVERED": 0.42, "CHARGED_OFF": 0.28},
                                   abs=0.03)
    # Amount ranges and default-date offsets, joined to the one stored loan each record came from.
    one = stored.groupBy("loan_id").count().where("count = 1").select("loan_id")
    j = defaults.join(one, "loan_id").join(stored.select("loan_id", "loan_amnt", "origination_date",
                                                         "loan_term_months"), "loan_id")
    offset = ((F.year("default_date") * 12 + F.month("default_date"))
              - (F.year("origination_date") * 12 + F.month("origination_date")))
    bounds = {12: (4, 8), 24: (7, 17), 36: (11, 25), 60: (18, 42)}
    bad_offset = F.lit(False)
    for term, (lo, hi) in bounds.items():
        bad_offset = bad_offset | ((F.col("loan_term_months") == term) & ~offset.between(lo, hi))
    assert j.where(bad_offset).count() == 0
    amt = F.col("loan_amnt")
    assert j.where(~F.col("outstanding_balance").between(amt * 0.4 - 0.01, amt * 0.8 + 0.01)).count() == 0
    assert j.where(~F.col("recovered_amount").between(amt * 0.08 - 0.01, amt * 0.4 + 0.01)).count() == 0


# --- calendar -----------------------------------------------------------------------------

def test_calendar_cases(spark):
    df = spark.createDataFrame(
        [(date(2020, 1, 31), date(2020, 1, 31)), (date(2021, 2, 28), date(2021, 2, 28)),
         (date(2021, 1, 31), date(2021, 2, 28)), (date(2020, 1, 15), date(2022, 3, 15)),
         (date(2020, 1, 15), date(2021, 1, 15)), (date(2022, 3, 15), date(2020, 1, 15))], "a date, b date")
    out = df.select(add_calendar_months(F.col("a"), F.lit(1)).alias("plus"),
                    whole_months_between(F.col("a"), F.col("b")).alias("total"),
                    months_part(whole_months_between(F.col("a"), F.col("b"))).alias("part")).collect()
    assert out[0]["plus"] == date(2020, 2, 29) and out[1]["plus"] == date(2021, 3, 28)
    assert [(r["total"], r["part"]) for r in out[2:]] == [(0, 0), (26, 2), (12, 0), (-26, -2)]


# --- partition count ------------------------------------------------------------------------

@pytest.mark.parametrize("name", ["salary_row_number", "salary_rank", "loan_running_total",
                                  "shuffled_surrogate_keys", "borrower_loan_sequence", "region_income_rank"])
def test_results_do_not_depend_on_partition_count(spark, name):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = getattr(jobs, name)(spark, root).checkpoint()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = getattr(jobs, name)(spark, root).checkpoint()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# --- plans ------------------------------------------------------------------------------------

LAZY_JOBS = ["grade_report", "portfolio_kpis", "default_rate_by_region", "vintage_default_rates", "loss_by_grade",
             "months_to_default_by_term", "borrower_exposure", "top_borrowers_by_exposure", "staging_profile",
             "null_profile", "category_value_profile", "duplicate_application_rows", "constraint_summary",
             "integrity_report", "latest_default_record", "loan_summary_view", "salary_rank",
             "loan_running_total", "previous_loan_amount", "loan_amount_moving_average", "expected_loss_by_grade",
             "vintage_default_curve", "repayment_calendar", "default_book_by_month_end", "recovery_ledger_reconciliation",
             "borrower_history_at_origination"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plans(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("build, table", [(builders.build_customers, "loan_applications"), (builders.build_loans, "loan_applications"),
                                          (builders.build_defaults, "loans")])
def test_no_python_in_what_is_stored(spark, build, table):
    plan = build(read_table(spark, data_dir("sf0.001"), table))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_null_profile_scans_once(spark):
    plan = jobs.null_profile(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
