"""Repair of the customer, loan and default tables before publishing.

Every row gets one outcome, the first that applies among its table's rows without an earlier
one. Repairs cascade: loans are judged against the customers that stay, default records
against the customers and loans that stay. Rows that stay are published once all nine keys,
references and rules hold; all others go to quarantine tables with their outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators.copies import with_occurrence
from creditlake.operators.quality import key_violations, reference_violations, union_all, violates
from creditlake.plans.checks import RULES
from creditlake.plans.publish import publish_credit_tables
from creditlake.session import stored
from creditlake.sources.tables import replace_table

PUBLISHED = "PUBLISHED"
OUTCOME = "_outcome"


def _stored(df: DataFrame) -> DataFrame:
    return stored(df, "repair")


def _judged_alone(df: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Rows with REPEATED for all but one of equal ones, then BROKEN_RULE."""
    broken: Column = F.lit(False)
    for rule in rules:
        broken = broken | violates(RULES[rule][1]())
    outcome = F.when(F.col("_occ") > 1, "REPEATED").when(broken, "BROKEN_RULE")
    return _stored(with_occurrence(df).withColumn(OUTCOME, outcome).drop("_occ"))


def _open(df: DataFrame) -> DataFrame:
    return df.where(F.col(OUTCOME).isNull())


def _mark(df: DataFrame, column: str, keys: DataFrame, outcome: str) -> DataFrame:
    """Give rows without an outcome this one if their column is among keys(key_value), NULL being a key too.

    The keys are stored first: once their size is known, a short list goes to the rows, which stay where they are.
    """
    found = _stored(keys.select("key_value")).select(F.col("key_value").alias("_key"), F.lit(outcome).alias("_new"))
    joined = df.join(found, df[column].eqNullSafe(found["_key"]), "left")
    return joined.withColumn(OUTCOME, F.coalesce(OUTCOME, "_new")).drop("_key", "_new")


def _published(df: DataFrame) -> DataFrame:
    return df.where(F.col(OUTCOME) == PUBLISHED).drop(OUTCOME)


def _settled(df: DataFrame) -> DataFrame:
    return _stored(df.withColumn(OUTCOME, F.coalesce(OUTCOME, F.lit(PUBLISHED))))


def judge_tables(customers: DataFrame, loans: DataFrame, defaults: DataFrame) -> dict[str, DataFrame]:
    """Every row of the three tables with its outcome in the column ``_outcome``.

    Keys are counted and references looked up per distinct key, so a customer or loan with a
    large share of the rows is one row there. A NULL key conflicts: the tables' keys are required.
    """
    judged = _judged_alone(customers, ("chk_income", "chk_emp_length"))
    customers = _settled(_mark(judged, "customer_id", key_violations(_open(judged), "customer_id"), "CONFLICTING_KEY"))
    kept_customers = _published(customers)

    judged = _judged_alone(loans, ("chk_loan_status",))
    judged = _mark(judged, "loan_id", key_violations(_open(judged), "loan_id"), "CONFLICTING_KEY")
    missing = reference_violations(loans, "customer_id", kept_customers, "customer_id")
    loans = _settled(_mark(judged, "customer_id", missing, "MISSING_REFERENCE"))

    judged = _judged_alone(defaults, ())
    latest = _open(judged).groupBy(F.col("loan_id").alias("_loan")).agg(F.max("recorded_at").alias("_latest"), F.count(F.lit(1)).alias("_records"))
    latest = _stored(latest.where("_records > 1").drop("_records"))
    judged = judged.join(latest, judged["loan_id"].eqNullSafe(latest["_loan"]), "left")
    superseded = F.when(F.col("recorded_at").isNull() | (F.col("recorded_at") < F.col("_latest")), "SUPERSEDED")
    judged = judged.withColumn(OUTCOME, F.coalesce(OUTCOME, F.when(F.col("_latest").isNotNull(), superseded))).drop("_loan", "_latest")
    judged = _stored(judged)
    judged = _mark(judged, "loan_id", key_violations(_open(judged), "loan_id"), "CONFLICTING_KEY")
    for column, parent in (("customer_id", kept_customers), ("loan_id", _published(loans))):
        judged = _mark(judged, column, reference_violations(defaults, column, parent, column), "MISSING_REFERENCE")
    return {"customers": customers, "loans": loans, "defaults": _settled(judged)}


def repair_credit_tables(spark: SparkSession, customers: DataFrame, loans: DataFrame, defaults: DataFrame, database: str) -> DataFrame:
    """Repair the tables, publish what stays in ``database``, quarantine the rest; rows per table and outcome.

    Rows set aside are stored in ``<table>_quarantine`` with their outcome as the last column. If
    a check fails on the repaired tables, nothing is published and
    :class:`~creditlake.plans.checks.ConstraintViolation` is raised. Repairing the published
    tables again publishes every row.
    """
    judged = judge_tables(customers, loans, defaults)
    kept = [_published(judged[name]) for name in ("customers", "loans", "defaults")]
    publish_credit_tables(spark, *kept, database)
    for name, df in judged.items():
        replace_table(df.where(F.col(OUTCOME) != PUBLISHED).withColumnRenamed(OUTCOME, "outcome"), database, f"{name}_quarantine")
    counts = [df.groupBy(F.col(OUTCOME).alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "outcome", "row_count") for name, df in judged.items()]
    return union_all(counts)
