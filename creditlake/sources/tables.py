"""Reading the loan book's tables from a folder of Parquet files.

Each table lives at ``<root>/<name>.parquet``. Reads are lazy; Catalyst prunes the
columns and pushes filters into the Parquet scan of whatever the job selects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditlake.session import warehouse_root

APPLICATION_LINES = "application_lines"
LOAN_APPLICATIONS = "loan_applications"
BORROWERS = "borrowers"
LOANS = "loans"
DEFAULT_EVENTS = "default_events"
EMPLOYEES = "employees"
RECOVERY_PAYMENTS = "recovery_payments"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def new_location(spark: SparkSession, database: str, table: str) -> str:
    """A new folder of the warehouse for one version of a table; creates the database if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return f"{warehouse_root(spark)}/{database}.versions/{table}/{uuid.uuid4().hex}"


def replace_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Store ``df`` as the named table, in place of an earlier version, and read it back.

    The rows are written first and the name then moves to them, so a failed write leaves the
    earlier version in place. Its files stay until the warehouse's owner removes them.
    """
    spark = df.sparkSession
    path = new_location(spark, database, table)
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.catalog.createTable(f"{database}.{table}", path, "parquet", df.schema)
    return spark.table(f"{database}.{table}")
