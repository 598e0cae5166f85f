"""Publishing the built tables as named, described catalog tables.

``publish_credit_tables`` first runs the constraint gate (keys, references and value
rules) and publishes only when it passes. Each table is then written, unchanged, as a
managed Parquet table of the target database, replacing the earlier version, and the
table and column comments are attached through the catalog. The result lists every
stored comment as the catalog reports it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlake.plans.builders import SUMMARY_COMMENT, SUMMARY_VIEW
from creditlake.plans.checks import constraint_summary, require_no_violations
from creditlake.sources.tables import replace_table

CONSTRAINT_REPORT = "constraint_report"

# Table comments of the published tables.
TABLE_COMMENTS = {
    "customers": "Customer demographic and credit history information",
    "loans": "Loan application details, terms, and status",
    "defaults": "Default events and recovery information for defaulted loans",
}

# Column comments of the published tables, per table.
COLUMN_COMMENTS = {
    "customers": {
        "customer_id": "Unique customer identifier (Primary Key)",
        "historical_default": "Y = previous default history, N = no history",
        "credit_history_length": "Length of credit history in years",
    },
    "loans": {
        "loan_id": "Unique loan identifier (Primary Key)",
        "loan_status": "0 = current/paid, 1 = defaulted",
        "loan_percent_income": "Loan amount as percentage of annual income (debt-to-income ratio)",
        "origination_date": "Date loan was originated",
    },
    "defaults": {
        "outstanding_balance": "Remaining balance at time of default",
        "recovered_amount": "Amount recovered through collections",
    },
}

COMMENTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                         T.StructField("comment", T.StringType())])


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_described_table(spark: SparkSession, df: DataFrame, database: str, table: str) -> None:
    """Replace ``database.table`` with ``df`` and attach its table and column comments."""
    name = f"`{database}`.`{table}`"
    replace_table(df, database, table)
    spark.sql(f"COMMENT ON TABLE {name} IS {_sql_text(TABLE_COMMENTS[table])}")
    for column, comment in COLUMN_COMMENTS[table].items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT {_sql_text(comment)}")


def stored_comments(spark: SparkSession, database: str, tables=tuple(TABLE_COMMENTS)) -> DataFrame:
    """Every table and column comment stored in the catalog for the published tables."""
    rows = []
    for table in tables:
        meta = spark.catalog.getTable(f"{database}.{table}")
        if meta.description:
            rows.append((table, None, meta.description))
        for col in spark.catalog.listColumns(f"{database}.{table}"):
            if col.description:
                rows.append((table, col.name, col.description))
    return spark.createDataFrame(rows, COMMENTS)


def publish_tables(spark: SparkSession, customers: DataFrame, loans: DataFrame, defaults: DataFrame,
                   database: str) -> DataFrame:
    """Write customers, loans and defaults as described tables of ``database``, without a gate."""
    for table, df in (("customers", customers), ("loans", loans), ("defaults", defaults)):
        write_described_table(spark, df, database, table)
    return stored_comments(spark, database)


def publish_credit_tables(spark: SparkSession, customers: DataFrame, loans: DataFrame, defaults: DataFrame,
                          database: str, require_valid: bool = True) -> DataFrame:
    """Gate, then publish customers, loans and defaults as described tables of ``database``.

    The number of violations of each of the nine keys, references and rules is stored first, in
    the table ``constraint_report``. With ``require_valid`` (the default) any violation then stops
    the publish with :class:`~creditlake.plans.checks.ConstraintViolation`; without it the tables
    are published as they are, for tables known to be dirty.
    """
    report = replace_table(constraint_summary(customers, loans, defaults), database, CONSTRAINT_REPORT)
    if require_valid:
        require_no_violations(report)
    return publish_tables(spark, customers, loans, defaults, database)


# The stored summary view over the published tables: each loan with its customer, its
# default record if any, and the months part of its age (to the default date for a
# defaulted loan with a record, else to today). Same rows as builders.loan_summary.
SUMMARY_VIEW_SQL = """
CREATE OR REPLACE VIEW `{database}`.`{view}` COMMENT {comment} AS
SELECT l.loan_id, l.customer_id, c.person_age, c.person_income, c.person_home_ownership,
       c.person_emp_length, c.credit_history_length, c.historical_default, c.region,
       l.loan_amnt, l.loan_intent, l.loan_grade, l.loan_int_rate, l.loan_percent_income,
       l.loan_status, l.origination_date, l.loan_term_months, l.monthly_payment,
       d.default_date, d.outstanding_balance, d.recovered_amount, d.recovery_status,
       CAST(timestampdiff(MONTH, CAST(l.origination_date AS TIMESTAMP_NTZ),
            CASE WHEN l.loan_status = 1 AND d.default_date IS NOT NULL
                 THEN CAST(d.default_date AS TIMESTAMP_NTZ)
                 ELSE CAST(current_date() AS TIMESTAMP_NTZ) END) % 12 AS INT) AS loan_age_months
FROM {loans} l
JOIN {customers} c ON l.customer_id = c.customer_id
LEFT JOIN {defaults} d ON l.loan_id = d.loan_id
"""


def define_summary_view(spark: SparkSession, database: str, sources: dict[str, str] | None = None) -> DataFrame:
    """Store the described summary view in ``database``, replacing an earlier one, and return its rows.

    ``sources`` names the folders of the Parquet tables loans, customers and defaults; without it
    the view reads the tables published in the same database.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = {t: f"parquet.`{sources[t]}`" if sources else f"`{database}`.`{t}`" for t in TABLE_COMMENTS}
    spark.sql(SUMMARY_VIEW_SQL.format(database=database, view=SUMMARY_VIEW, comment=_sql_text(SUMMARY_COMMENT), **tables))
    return spark.table(f"{database}.{SUMMARY_VIEW}")
