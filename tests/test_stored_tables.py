"""What jobs leave in the catalog: staging, quarantine, checks, repaired tables, indexes and descriptions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlake.operators.copies import with_occurrence
from creditlake.plans import builders, checks, jobs, layout, publish, repair
from creditlake.sources.tables import read_table, replace_table
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(df) -> list[str]:
    return sorted({r[0] for r in df.select("_metadata.file_path").distinct().collect()})


def test_staging_and_quarantine_are_replaced_on_rerun(spark):
    for job, table in ((jobs.load_application_files, "credit_risk_staging"), (jobs.application_line_rejects, "application_lines_quarantine")):
        first, second = _rows(job(spark, data_dir("odd"))), _rows(job(spark, data_dir("odd")))
        assert first and first == second == _rows(spark.table(f"{jobs.STAGING_DATABASE}.{table}"))


def test_builds_store_the_counts_of_their_checks(spark):
    root = data_dir("sf0.001")
    counts = {}
    for job, table in ((jobs.build_customers, "customers"), (jobs.build_loans, "loans"), (jobs.build_defaults, "defaults")):
        job(spark, root)
        counts |= dict(_rows(spark.table(f"{jobs.BUILD_DATABASE}.{table}_checks")))
    given = read_table(spark, root, "loan_applications")
    assert len(counts) == 9
    assert counts["customers_pkey"] == counts["loans_pkey"] == counts["loans_customer_id_fkey"] == 0
    assert counts["chk_income"] == given.where("person_income < 0").count()
    assert counts["chk_loan_status"] == given.where("loan_status not in (0, 1)").count()


def test_publish_stores_all_nine_counts_and_a_strict_one_keeps_the_earlier_tables(spark):
    root = data_dir("odd")
    tables = [read_table(spark, root, t) for t in ("borrowers", "loans", "default_events")]
    publish.publish_credit_tables(spark, *(t.limit(0) for t in tables), "strict_publish")
    with pytest.raises(checks.ConstraintViolation):
        publish.publish_credit_tables(spark, *tables, "strict_publish")
    assert spark.table("strict_publish.loans").count() == 0
    stored = _rows(spark.table(f"strict_publish.{publish.CONSTRAINT_REPORT}"))
    assert len(stored) == 9 and stored == _rows(checks.constraint_summary(*tables))


def test_summary_view_is_described(spark):
    jobs.loan_summary_view(spark, data_dir("sf0.001"))
    described = spark.sql(f"describe extended {jobs.SUMMARY_DATABASE}.{builders.SUMMARY_VIEW}").where("col_name = 'Comment'").first()
    assert described["data_type"] == builders.SUMMARY_COMMENT


def test_repairing_repaired_tables_publishes_every_row(spark):
    root = data_dir("odd")
    counts = {(t, o): n for t, o, n in _rows(jobs.repair_credit_tables(spark, root))}
    names = ("customers", "loans", "defaults")
    tables = [spark.table(f"{jobs.REPAIR_DATABASE}.{t}") for t in names]
    for name, source, kept in zip(names, ("borrowers", "loans", "default_events"), tables, strict=True):
        aside = spark.table(f"{jobs.REPAIR_DATABASE}.{name}_quarantine")
        assert {k[1]: n for k, n in counts.items() if k[0] == name and k[1] != "PUBLISHED"} == dict(_rows(aside.groupBy("outcome").count()))
        assert _rows(kept.unionByName(aside.drop("outcome"))) == _rows(read_table(spark, root, source))
    again = repair.repair_credit_tables(spark, *tables, "repaired_again")
    assert _rows(again) == sorted((t, "PUBLISHED", counts[t, "PUBLISHED"]) for t in names)


def test_rows_are_numbered_where_they_were_counted(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("v")).repartition(3)
    together = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(together)
    spark.conf.set(together, "false")
    try:
        counted_at = F.pmod(F.hash("id", "v"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
        moved = with_occurrence(rows).where(F.spark_partition_id() != counted_at).count()
    finally:
        spark.conf.set(together, before)
    assert moved == 0
    copies = spark.range(25).select(F.when(F.col("id") < 23, "many").otherwise("few").alias("v"))
    assert _rows(with_occurrence(copies, chunk=10)) == [("few", 1), ("few", 2), *sorted((("many", n) for n in range(1, 24)), key=repr)]


def test_repairs_cascade(spark):
    # Made up for the test: customer 2 breaks a rule, so loan 20 and then its default record lose their references.
    customers = spark.createDataFrame([(1, 10.0, 1.0), (2, -1.0, 1.0), (3, None, None), (3, 5.0, None)],
                                      "customer_id long, person_income double, person_emp_length double")
    loans = spark.createDataFrame([(10, 1, 1), (20, 2, 1), (30, None, 0), (40, 3, 1), (50, 1, 2), (None, 1, 0)],
                                  "loan_id long, customer_id long, loan_status int")
    defaults = spark.createDataFrame([(10, 1, "2024-01-01"), (10, 1, "2024-01-02"), (20, 2, "2024-01-01"), (20, None, "2024-01-05"), (30, None, "2024-01-01"),
                                      (30, 1, "2024-01-01")], "loan_id long, customer_id long, recorded_at string").withColumn("recorded_at", F.col("recorded_at").cast("timestamp_ntz"))
    judged = repair.judge_tables(customers, loans, defaults)
    assert [r[-1] for r in _rows(judged["customers"])] == ["PUBLISHED", "BROKEN_RULE", "CONFLICTING_KEY", "CONFLICTING_KEY"]
    assert {r[0]: r[-1] for r in _rows(judged["loans"])} == {10: "PUBLISHED", 20: "MISSING_REFERENCE", 30: "PUBLISHED", 40: "MISSING_REFERENCE",
                                                             50: "BROKEN_RULE", None: "CONFLICTING_KEY"}
    assert sorted((r[0], r[-1]) for r in _rows(judged["defaults"])) == [
        (10, "PUBLISHED"), (10, "SUPERSEDED"), (20, "MISSING_REFERENCE"), (20, "SUPERSEDED"), (30, "CONFLICTING_KEY"), (30, "CONFLICTING_KEY")]


def test_a_failed_write_keeps_the_earlier_table(spark):
    replace_table(spark.range(3), "kept_tables", "t")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table(spark.range(3).selectExpr("1 div (id - 1) as id"), "kept_tables", "t")
    assert _rows(spark.table("kept_tables.t")) == [(0,), (1,), (2,)]


def test_lookups_read_few_files(spark):
    loans = read_table(spark, data_dir("sf0.01"), "loans")
    layout.write_loan_index(loans, "lookup_index", rows_per_group=100)
    stored = spark.table(f"lookup_index.{layout.LOAN_INDEX}")
    customer = loans.where("customer_id > 1").agg(F.max("customer_id")).first()[0]
    for found, wanted in ((layout.look_up_loans(spark, "lookup_index", customer, None), loans.where(F.col("customer_id") == customer)),
                          (layout.look_up_loans(spark, "lookup_index", None, " venture"), loans.where("loan_intent = ' venture'"))):
        assert _rows(found.drop("lookup")) == _rows(wanted)
    plan = layout.look_up_loans(spark, "lookup_index", customer, "VENTURE")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(customer_part" in plan and "EqualTo(loan_intent,VENTURE)" in plan
    assert len(_files(stored.where("customer_part = 5"))) < len(_files(stored)) / 10


def test_filters_on_partition_columns_prune_directories(spark):
    loans = read_table(spark, data_dir("sf0.001"), "loans")
    layout.write_layout(loans, "pruned_layout", layout.LOANS_LAYOUT)
    read = layout.read_layout(spark, "pruned_layout", layout.LOANS_LAYOUT, loans.columns, {"loan_grade": "B", "loan_status": 1})
    assert _rows(read) == _rows(loans.where("loan_grade = 'B' and loan_status = 1"))
    assert "loan_grade_key" in read._jdf.queryExecution().executedPlan().toString().split("PartitionFilters:")[1].split("]")[0]
