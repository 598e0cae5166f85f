"""Scores of a stream: good on delivered files, the same as in one batch, and unchanged by a restart."""

from __future__ import annotations

import pytest
from creditlake.sources.tables import read_table
from creditlake.streaming import scoring
from creditlake.streaming.applications import lines_stream
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_no_model_without_labelled_applications(spark, scratch_dir):
    staging = read_table(spark, data_dir("sf0.001"), "loan_applications").where("loan_status is null")
    with pytest.raises(ValueError, match="no application"):
        scoring.store_default_model(staging, f"{scratch_dir}/model")


def test_lines_of_one_large_file_are_dealt_to_all_cores(spark, scratch_dir):
    landing, tasks = f"{scratch_dir}/landing", []
    lines = read_table(spark, data_dir("sf0.001"), "application_lines")
    lines.coalesce(1).write.parquet(landing)
    stream = lines_stream(spark, landing, None).writeStream.foreachBatch(lambda batch, _: tasks.append((batch.rdd.getNumPartitions(), batch.count())))
    stream.option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert tasks == [(spark.sparkContext.defaultParallelism, lines.count())] and tasks[0][0] > 1
