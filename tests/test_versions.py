"""Versions switch whole, survive failed publishes and leave earlier ones alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlake.plans import versions


def _ids(spark, table, year=None):
    return sorted(r[0] for r in versions.read_version(spark, "versioned", table, year).collect())


def test_a_failed_publish_leaves_the_current_version_whole(spark):
    versions.publish_version(spark, "versioned", 2020, {"a": spark.range(2), "b": spark.range(3)})
    versions.publish_version(spark, "versioned", 2021, {"a": spark.range(10, 12), "b": spark.range(0)}, after=2020)
    assert _ids(spark, "a") == [0, 1, 10, 11] and _ids(spark, "b") == [0, 1, 2]
    broken = spark.range(3).selectExpr("1 div (id - 1) as id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        versions.publish_version(spark, "versioned", 2022, {"a": spark.range(99), "b": broken}, after=2021)
    assert _ids(spark, "a") == [0, 1, 10, 11]
    versions.publish_version(spark, "versioned", 2020, {"a": spark.range(5, 6), "b": spark.range(1)})
    assert _ids(spark, "a", 2020) == [5] and _ids(spark, "a", 2021) == [0, 1, 10, 11]
    current = spark.table(f"versioned.{versions.VERSIONS}").where("is_current").collect()
    assert {(r["version_year"], r["table_name"]) for r in current} == {(2021, "a"), (2021, "b")}


def test_year_ends_are_published_in_one_pass_over_each_table(spark):
    """Made-up tables with rows without a date, a row that comes twice, and a first year without default records."""
    read = spark.sparkContext.accumulator(0)

    def table(rows, schema):
        def counted(row):
            read.add(1)
            return row
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema)

    customers = table([(1,), (None,)], "customer_id long")
    loans = table([(1, 10, "2020-05-01"), (2, 20, "2022-01-01"), (2, 20, "2022-01-01"), (3, None, "2023-12-31"), (4, 5, None)],
                  "loan_id long, loan_amnt int, day string").select("loan_id", F.col("loan_amnt").cast("decimal(12,2)"), F.col("day").cast("date").alias("origination_date"))
    defaults = table([(2, None, "2022-06-01"), (1, 7, "2024-01-01")], "loan_id long, balance int, at string").select(
        "loan_id", F.col("balance").cast("decimal(12,2)").alias("outstanding_balance"), F.col("at").cast("timestamp_ntz").alias("recorded_at"))
    totals = versions.publish_year_end_versions(spark, customers, loans, defaults, "year_ends")
    assert read.value == 2 + 5 + 2
    assert sorted(tuple(r) for r in totals.select("version_year", "table_name", "row_count", F.col("total_amount").cast("int"), "is_current").collect()) == [
        (2020, "customers", 2, None, False), (2020, "defaults", 0, None, False), (2020, "loans", 2, 15, False),
        (2022, "customers", 2, None, False), (2022, "defaults", 1, None, False), (2022, "loans", 4, 55, False),
        (2023, "customers", 2, None, False), (2023, "defaults", 1, None, False), (2023, "loans", 5, 55, False),
        (2024, "customers", 2, None, True), (2024, "defaults", 2, 7, True), (2024, "loans", 5, 55, True)]
    for year, ids in ((2020, [1, 4]), (2022, [1, 2, 2, 4]), (2024, [1, 2, 2, 3, 4])):
        stored = versions.read_version(spark, "year_ends", "loans", year)
        assert stored.columns == loans.columns and sorted(r.loan_id for r in stored.collect()) == ids
    assert versions.read_version(spark, "year_ends", "defaults", 2020).columns == defaults.columns
    assert versions.publish_year_end_versions(spark, customers, loans.limit(0), defaults.limit(0), "no_year_ends").count() == 0
