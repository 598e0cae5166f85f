"""Streams repeat a batch after a crash without changing their tables; layouts keep texts exactly."""

from __future__ import annotations

import os
import shutil

from creditlake.plans import layout
from creditlake.streaming import applications, default_feed
from tests.conftest import data_dir


def _without_last_commit(checkpoint: str) -> str:
    """A copy of the checkpoint as a crash leaves it between a batch's output and its commit."""
    last = str(max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()))
    lost = {last, f".{last}.crc"}
    copy = f"{checkpoint}-crashed"
    shutil.copytree(checkpoint, copy, ignore=lambda folder, names: lost & set(names) if folder.endswith("commits") else ())
    return copy


def _landed(table: str, scratch_dir: str) -> str:
    """A folder that holds the table's file, as streams read folders."""
    os.mkdir(folder := f"{scratch_dir}/landing")
    shutil.copy(f"{data_dir('odd')}/{table}.parquet", folder)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_default_feed_repeats_an_uncommitted_batch(spark, scratch_dir):
    source, table, checkpoint = _landed("default_events", scratch_dir), f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    default_feed.upsert_default_stream(spark, source, table, checkpoint)
    before = _rows(default_feed.current_default_records(spark, table))
    default_feed.upsert_default_stream(spark, source, table, _without_last_commit(checkpoint))
    assert before and _rows(default_feed.current_default_records(spark, table)) == before


def test_profile_repeats_an_uncommitted_batch(spark, scratch_dir):
    source, table, checkpoint = _landed("application_lines", scratch_dir), f"{scratch_dir}/profile", f"{scratch_dir}/checkpoint"
    applications.stream_application_profile(spark, source, table, checkpoint)
    before = _rows(applications.current_profile(spark, table))
    applications.stream_application_profile(spark, source, table, _without_last_commit(checkpoint))
    assert len(before) == 1 and _rows(applications.current_profile(spark, table)) == before


def test_partition_columns_keep_empty_text_and_null(spark):
    # Made-up customers for the test.
    rows = [("", 1), (None, 2), ("West", 3), ("__HIVE_DEFAULT_PARTITION__", 4), ("a/b=c", 5)]
    customers = spark.createDataFrame(rows, "region string, person_age int").selectExpr("*", "1.0 person_income")
    spark.sql("create database if not exists layout_texts")
    layout.write_layout(customers, "layout_texts", layout.CUSTOMERS_LAYOUT)
    read = layout.read_layout(spark, "layout_texts", layout.CUSTOMERS_LAYOUT, ["region", "person_age"])
    assert _rows(read) == sorted(rows, key=repr)
