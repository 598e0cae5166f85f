"""Runnable jobs over a folder of the loan book's Parquet tables.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns the job's result as a DataFrame, reading only what the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators.latest import latest_per_key
from creditlake.operators.sketches import approx_percent_rank, approx_quantiles
from creditlake.plans import (analytics, attributes, builders, cashflows, checks, forecast, history, layout, model, origination_model, profiling,
                              publish, rebuild, repair, reports, versions)
from creditlake.sources import application_files
from creditlake.sources.tables import (APPLICATION_LINES, BORROWERS, DEFAULT_EVENTS, EMPLOYEES, LOAN_APPLICATIONS, LOANS,
                                       RECOVERY_PAYMENTS, read_table, replace_table, table_path)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- portfolio reports -------------------------------------------------------------

def grade_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.grade_report(_t(spark, root, LOANS))


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.portfolio_kpis(_t(spark, root, LOANS))


def default_rate_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_region(_t(spark, root, LOANS), _t(spark, root, BORROWERS))


def default_rate_by_intent(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_intent(_t(spark, root, LOANS))


def default_rate_by_income_share_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_income_share_band(_t(spark, root, LOANS))


def default_rate_by_term(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_term(_t(spark, root, LOANS))


def vintage_default_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.vintage_default_rates(_t(spark, root, LOANS))


def default_rate_by_credit_history_flag(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_credit_history_flag(_t(spark, root, LOANS), _t(spark, root, BORROWERS))


def default_rate_by_home_ownership(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_home_ownership(_t(spark, root, LOANS), _t(spark, root, BORROWERS))


def recovery_summary_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.recovery_summary_by_status(_t(spark, root, DEFAULT_EVENTS))


def recovery_rate_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.recovery_rate_by_region(_t(spark, root, DEFAULT_EVENTS), _t(spark, root, BORROWERS))


def loss_by_grade(spark: SparkSession, root: str) -> DataFrame:
    return reports.loss_by_grade(_t(spark, root, DEFAULT_EVENTS), _t(spark, root, LOANS))


def expected_loss_by_grade(spark: SparkSession, root: str) -> DataFrame:
    return reports.expected_loss_by_grade(_t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def vintage_default_curve(spark: SparkSession, root: str) -> DataFrame:
    return reports.vintage_default_curve(_t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def exposure_concentration_by_grade(spark: SparkSession, root: str) -> DataFrame:
    return reports.exposure_concentration_by_grade(_t(spark, root, LOANS))


def monthly_default_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_default_counts(_t(spark, root, DEFAULT_EVENTS))


def cumulative_defaults_by_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_defaults_by_date(_t(spark, root, LOANS))


def months_to_default_by_term(spark: SparkSession, root: str) -> DataFrame:
    return reports.months_to_default_by_term(_t(spark, root, DEFAULT_EVENTS), _t(spark, root, LOANS))


def borrower_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.borrower_exposure(_t(spark, root, LOANS))


def top_borrowers_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_borrowers_by_exposure(_t(spark, root, LOANS))


def approx_unique_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_unique_borrowers(_t(spark, root, LOANS))


# --- cash flows and histories --------------------------------------------------------

def default_book_by_month_end(spark: SparkSession, root: str) -> DataFrame:
    return cashflows.default_book_by_month_end(_t(spark, root, DEFAULT_EVENTS))


def repayment_calendar(spark: SparkSession, root: str) -> DataFrame:
    return cashflows.repayment_calendar(_t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def recovery_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return cashflows.recovery_ledger_reconciliation(_t(spark, root, DEFAULT_EVENTS), _t(spark, root, RECOVERY_PAYMENTS))


def recovery_curve(spark: SparkSession, root: str) -> DataFrame:
    return cashflows.recovery_curve(_t(spark, root, DEFAULT_EVENTS), _t(spark, root, RECOVERY_PAYMENTS))


def realised_loss_given_default(spark: SparkSession, root: str) -> DataFrame:
    return cashflows.realised_loss_given_default(_t(spark, root, DEFAULT_EVENTS), _t(spark, root, LOANS),
                                                 _t(spark, root, RECOVERY_PAYMENTS))


def borrower_history_at_origination(spark: SparkSession, root: str) -> DataFrame:
    return history.borrower_history_at_origination(_t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def lifetime_default_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.lifetime_default_forecast(_t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def portfolio_loss_distribution(spark: SparkSession, root: str) -> DataFrame:
    return forecast.portfolio_loss_distribution(_t(spark, root, LOANS), latest_default_record(spark, root))


# --- loading raw application files ------------------------------------------------

STAGING_DATABASE = "creditlake_staging"


def load_application_files(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all valid files, stored as the staging table ``credit_risk_staging``."""
    loaded = application_files.load_application_files(_t(spark, root, APPLICATION_LINES))
    return replace_table(loaded, STAGING_DATABASE, "credit_risk_staging")


def application_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The invalid lines of all files, stored as the quarantine table ``application_lines_quarantine``."""
    rejects = application_files.application_line_rejects(_t(spark, root, APPLICATION_LINES))
    return replace_table(rejects, STAGING_DATABASE, "application_lines_quarantine")


def application_file_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return application_files.application_file_load_summary(_t(spark, root, APPLICATION_LINES))


# --- profiling ----------------------------------------------------------------------

def staging_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.staging_profile(_t(spark, root, LOAN_APPLICATIONS))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_profile(_t(spark, root, LOAN_APPLICATIONS))


def duplicate_application_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_rows(_t(spark, root, LOAN_APPLICATIONS))


def column_length_violations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_length_violations(_t(spark, root, LOAN_APPLICATIONS))


def category_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.category_value_profile(_t(spark, root, LOAN_APPLICATIONS))


def scorecard_attribute_strength(spark: SparkSession, root: str) -> DataFrame:
    return attributes.scorecard_attribute_strength(_t(spark, root, LOAN_APPLICATIONS))


def application_drift(spark: SparkSession, root: str) -> DataFrame:
    return attributes.application_drift(_t(spark, root, LOAN_APPLICATIONS), _t(spark, root, APPLICATION_LINES))


# --- validation ---------------------------------------------------------------------

def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.primary_key_check(_t(spark, root, BORROWERS), _t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.foreign_key_check(_t(spark, root, LOANS), _t(spark, root, BORROWERS), _t(spark, root, DEFAULT_EVENTS))


def row_rule_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.row_rule_check(_t(spark, root, BORROWERS), _t(spark, root, LOANS))


def constraint_summary(spark: SparkSession, root: str) -> DataFrame:
    return checks.constraint_summary(_t(spark, root, BORROWERS), _t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.integrity_report(_t(spark, root, LOANS), _t(spark, root, BORROWERS), _t(spark, root, DEFAULT_EVENTS))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return checks.table_row_counts(_t(spark, root, LOAN_APPLICATIONS), _t(spark, root, BORROWERS),
                                   _t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def orphaned_loans(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphaned_loans(_t(spark, root, LOANS), _t(spark, root, BORROWERS))


def defaulted_loans_missing_event(spark: SparkSession, root: str) -> DataFrame:
    return checks.defaulted_loans_missing_event(_t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS))


def events_without_loan(spark: SparkSession, root: str) -> DataFrame:
    return checks.events_without_loan(_t(spark, root, DEFAULT_EVENTS), _t(spark, root, LOANS))


def derived_loan_terms_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.derived_loan_terms_check(_t(spark, root, LOANS))


# --- window analytics ---------------------------------------------------------------

def salary_row_number(spark: SparkSession, root: str) -> DataFrame:
    return analytics.salary_row_number(_t(spark, root, EMPLOYEES))


def salary_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.salary_rank(_t(spark, root, EMPLOYEES))


def region_income_total(spark: SparkSession, root: str) -> DataFrame:
    return analytics.region_income_total(_t(spark, root, BORROWERS))


def region_income_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.region_income_rank(_t(spark, root, BORROWERS))


def interest_rate_rank_in_grade(spark: SparkSession, root: str) -> DataFrame:
    return analytics.interest_rate_rank_in_grade(_t(spark, root, LOANS))


def loan_running_total(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loan_running_total(_t(spark, root, LOANS))


def previous_loan_amount(spark: SparkSession, root: str) -> DataFrame:
    return analytics.previous_loan_amount(_t(spark, root, LOANS))


def loan_amount_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loan_amount_moving_average(_t(spark, root, LOANS))


def loan_amount_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loan_amount_percent_rank(_t(spark, root, LOANS))


def borrower_loan_sequence(spark: SparkSession, root: str) -> DataFrame:
    return analytics.borrower_loan_sequence(_t(spark, root, LOANS))


def recovery_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.recovery_status_transitions(_t(spark, root, DEFAULT_EVENTS))


def latest_default_record(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(_t(spark, root, DEFAULT_EVENTS), "loan_id", "recorded_at")


# --- table builders -----------------------------------------------------------------

def shuffled_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return builders.shuffled_surrogate_keys(_t(spark, root, LOAN_APPLICATIONS))


BUILD_DATABASE = "creditlake_build"
SUMMARY_DATABASE = "creditlake_summary"


def build_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer table, stored with the number of violations of its key and rules in ``customers_checks``."""
    customers = replace_table(builders.build_customers(_t(spark, root, LOAN_APPLICATIONS)), BUILD_DATABASE, "customers")
    replace_table(builders.customer_violations(customers), BUILD_DATABASE, "customers_checks")
    return customers


def build_loans(spark: SparkSession, root: str) -> DataFrame:
    """The loan table, stored with the violations of its key, its rule and its reference to the
    customers built from the same applications in ``loans_checks``."""
    staging = _t(spark, root, LOAN_APPLICATIONS)
    loans = replace_table(builders.build_loans(staging), BUILD_DATABASE, "loans")
    replace_table(builders.loan_violations(loans, builders.build_customers(staging)), BUILD_DATABASE, "loans_checks")
    return loans


def build_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The default records of the stored loans, with the violations of their key and references in ``defaults_checks``."""
    loans = _t(spark, root, LOANS)
    defaults = replace_table(builders.build_defaults(loans), BUILD_DATABASE, "defaults")
    replace_table(builders.default_violations(defaults, loans, _t(spark, root, BORROWERS)), BUILD_DATABASE, "defaults_checks")
    return defaults


def loan_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """Define the described view ``vw_loan_summary`` over the given tables and return its rows."""
    sources = {"loans": LOANS, "customers": BORROWERS, "defaults": DEFAULT_EVENTS}
    return publish.define_summary_view(spark, SUMMARY_DATABASE, {t: table_path(root, name) for t, name in sources.items()})


def loan_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    return builders.loan_age_distribution(_t(spark, root, LOANS), _t(spark, root, BORROWERS),
                                          _t(spark, root, DEFAULT_EVENTS))


# --- publishing ---------------------------------------------------------------------

PUBLISH_DATABASE = "creditlake"
LAYOUT_DATABASE = "creditlake_layout"
REBUILD_DATABASE = "creditlake_rebuild"
VERSIONS_DATABASE = "creditlake_year_ends"
REPAIR_DATABASE = "creditlake_repaired"


def publish_credit_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the given tables as described tables; they are known to break some
    constraints, so the gate reports instead of stopping the publish."""
    return publish.publish_credit_tables(
        spark, _t(spark, root, BORROWERS), _t(spark, root, LOANS), _t(spark, root, DEFAULT_EVENTS),
        PUBLISH_DATABASE, require_valid=False)


def repair_credit_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repair the given tables, publish the rows that stay and quarantine the others."""
    return repair.repair_credit_tables(spark, _t(spark, root, BORROWERS), _t(spark, root, LOANS),
                                       _t(spark, root, DEFAULT_EVENTS), REPAIR_DATABASE)


def publish_year_end_versions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables as they stood at the end of each year, every year's together."""
    return versions.publish_year_end_versions(spark, _t(spark, root, BORROWERS), _t(spark, root, LOANS),
                                              _t(spark, root, DEFAULT_EVENTS), VERSIONS_DATABASE)


def indexed_loan_lookup(spark: SparkSession, root: str, customer_id: int | None = None, loan_intent: str = "VENTURE") -> DataFrame:
    """All loans of one customer, by default the first real one (1 is a placeholder), and all of one purpose."""
    loans = _t(spark, root, LOANS)
    if customer_id is None:
        customer_id = loans.where("customer_id > 1").agg(F.min("customer_id")).first()[0]
    layout.write_loan_index(loans, LAYOUT_DATABASE)
    return layout.look_up_loans(spark, LAYOUT_DATABASE, customer_id, loan_intent)


def clustered_layout_write(spark: SparkSession, root: str) -> DataFrame:
    tables = layout.write_clustered_tables(spark, _t(spark, root, LOANS), _t(spark, root, BORROWERS),
                                           _t(spark, root, DEFAULT_EVENTS), LAYOUT_DATABASE)
    return tables["loans"]


def rebuild_credit_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Load, profile, build, validate, publish and verify from the raw application files.

    Delivered files are not guaranteed to meet the declared rules, so the gate reports
    violations in the result instead of stopping the rebuild.
    """
    return rebuild.rebuild_credit_dataset(spark, _t(spark, root, APPLICATION_LINES), REBUILD_DATABASE,
                                          require_valid=False)


# --- sketches -----------------------------------------------------------------------

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def loan_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(_t(spark, root, LOANS), "loan_amnt", list(QUANTILE_PROBABILITIES))


def approx_loan_amount_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    loans = _t(spark, root, LOANS).select("loan_id", "loan_amnt")
    return approx_percent_rank(loans, "loan_amnt", "approx_pct")


# --- default model ---------------------------------------------------------------------


MODEL_DATABASE = "creditlake_model"


def _scored_applications(spark: SparkSession, root: str) -> DataFrame:
    return model.default_probability_model(_t(spark, root, LOAN_APPLICATIONS), model.held_out_by_odd_id())


def default_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of default per application, fitted on even ids and stored.

    The area under the ROC curve and the mean probability over the odd ids are stored beside it,
    in ``default_model_report``.
    """
    scored = replace_table(_scored_applications(spark, root), MODEL_DATABASE, "application_scores")
    replace_table(model.evaluate(scored.where(model.held_out_by_odd_id())).table(spark), MODEL_DATABASE, "default_model_report")
    return scored


def default_probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted probability against observed default share per score decile, on the
    held-out applications (odd ids) of the default model."""
    return model.calibration_by_decile(_scored_applications(spark, root), model.held_out_by_odd_id())


def default_probability_at_origination(spark: SparkSession, root: str) -> DataFrame:
    """Probability of default within a year for each loan granted since 2022, from what was known then.

    The quality per year of origination is stored beside it, in ``origination_model_report``.
    """
    events = _t(spark, root, DEFAULT_EVENTS)
    scored = replace_table(origination_model.default_probability_at_origination(_t(spark, root, LOANS), events), MODEL_DATABASE, "origination_scores")
    replace_table(origination_model.quality_by_year(scored, events), MODEL_DATABASE, "origination_model_report")
    return scored
