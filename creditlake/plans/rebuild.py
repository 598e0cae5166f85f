"""End-to-end rebuild of the credit dataset from the delivered application files.

The steps, in order:

1. load the raw application files into typed staging rows (a file with any invalid
   line loads nothing) and store them;
2. profile the staging rows (ranges, default share, missing values);
3. build customers and loans from the staging rows and default records from the
   stored loans, all with seeded enrichment, and store them;
4. validate the stored tables against the nine declared keys, references and rules;
5. publish them as described catalog tables (stopping here if the gate is strict and
   fails) and store the described summary view over them;
6. run the verification reports over the published tables.

Every stage is written once into a run folder under the session's checkpoint root and
read back, so later stages read stored data instead of recomputing the parsing and the
random draws, and a lost executor only repeats the stage it was in. The result is one
long report: (section, item, value, detail) rows from the load, the profile, the gate,
the row counts, the integrity checks and the published comments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators.quality import union_all
from creditlake.plans import builders, checks, profiling, publish
from creditlake.schemas import APPLICATION_FIELDS
from creditlake.session import scratch_path
from creditlake.sources import application_files


def _store(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _rows(section: str, df: DataFrame, item: Column, value: Column, detail: Column | None = None) -> DataFrame:
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     value.cast("double").alias("value"),
                     (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def _wide_row(section: str, row: DataFrame) -> DataFrame:
    """A one-row aggregate as one report row per column."""
    names = row.columns
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("double").alias("v")) for n in names]))
    return _rows(section, row.select(pairs.alias("p")), F.col("p.k"), F.col("p.v"))


def rebuild_credit_dataset(spark: SparkSession, application_lines: DataFrame, database: str,
                           seed: int = builders.DEFAULT_SEED, require_valid: bool = True) -> DataFrame:
    """Rebuild, validate and publish the customer, loan and default tables into
    ``database`` from raw application lines; return the rebuild report.

    With ``require_valid`` a violated constraint raises
    :class:`~creditlake.plans.checks.ConstraintViolation` before anything is published;
    without it the tables are published as built and the violations are reported.
    """
    run = scratch_path(spark, "rebuild")

    # 1. load
    staged = _store(spark, application_files.load_application_files(application_lines), run, "staging")
    staging = staged.select(*[n for n, _ in APPLICATION_FIELDS])
    files = application_files.application_file_load_summary(application_lines).agg(
        F.count(F.lit(1)).alias("files_delivered"),
        F.count_if("loaded").alias("files_loaded"),
        F.sum("data_lines").alias("data_lines"),
        F.sum("rejected_lines").alias("rejected_lines"),
        F.sum("loaded_rows").alias("rows_loaded"))
    files = _store(spark, files, run, "file_load")

    # 2. profile
    profile = _store(spark, profiling.staging_profile(staging), run, "staging_profile")
    nulls = _store(spark, profiling.null_profile(staging), run, "null_profile")

    # 3. build
    customers = _store(spark, builders.build_customers(staging, seed), run, "customers")
    loans = _store(spark, builders.build_loans(staging, seed), run, "loans")
    defaults = _store(spark, builders.build_defaults(loans, seed), run, "defaults")

    # 4. validate
    gate = _store(spark, checks.constraint_summary(customers, loans, defaults), run, "constraints")
    if require_valid:
        checks.require_no_violations(gate)

    # 5. publish and define the view
    comments = publish.publish_tables(spark, customers, loans, defaults, database)
    view = publish.define_summary_view(spark, database)

    # 6. verification reports over the published tables
    p_customers = spark.table(f"{database}.customers")
    p_loans = spark.table(f"{database}.loans")
    p_defaults = spark.table(f"{database}.defaults")
    counts = checks.table_row_counts(staging, p_customers, p_loans, p_defaults)
    integrity = checks.integrity_report(p_loans, p_customers, p_defaults)
    view_rows = view.agg(F.count(F.lit(1)).alias("rows"))

    return union_all([
        _wide_row("file_load", files),
        _wide_row("staging_profile", profile),
        _rows("null_profile", nulls, F.col("column_name"), F.col("null_count"), F.col("null_pct")),
        _rows("constraints", gate, F.col("constraint_name"), F.col("violations")),
        _rows("row_counts", counts, F.col("table_name"), F.col("row_count"), F.col("description")),
        _rows("integrity", integrity, F.col("integrity_check"), F.col("issue_count")),
        _rows("summary_view", view_rows, F.lit(f"{database}.{builders.SUMMARY_VIEW}"), F.col("rows")),
        _rows("comments", comments, F.concat_ws(".", "table_name", "column_name"), F.lit(1.0), F.col("comment")),
    ])
