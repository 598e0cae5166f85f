"""Default scores for applications as their files arrive, by a model learnt beforehand.

``store_default_model`` learns once from staged applications and stores the fitted model.
``score_application_stream`` loads it, applies the batch load's rules to every arriving file and
appends the scores of its rows. The stream never learns: a file's scores do not depend on what
arrived before it, nor on batch sizes, stops and restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlake.plans.model import fit_default_model, labelled, score_applications
from creditlake.sources.application_files import load_application_files
from creditlake.streaming.applications import lines_stream
from creditlake.streaming.batch_output import read_batches, write_batch

SCORES = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
                       T.StructField("loan_status", T.IntegerType()), T.StructField("default_probability", T.DoubleType())])


def store_default_model(staging: DataFrame, model_dir: str) -> None:
    """Learn the default model from the labelled rows of ``staging`` and store it in a new folder."""
    if labelled(staging).isEmpty():
        raise ValueError("no application with status 0 or 1 to learn from")
    fit_default_model(staging).write().save(model_dir)


def score_application_stream(spark: SparkSession, source_dir: str, model_dir: str, scores_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Score every application file landed in ``source_dir`` since the last run, then stop."""
    model = PipelineModel.load(model_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_applications(model, load_application_files(batch), ("file_id", "line_no")), scores_dir, batch_id)

    query = (lines_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(score)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def application_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    """All scores appended by :func:`score_application_stream`."""
    return read_batches(spark, scores_dir, SCORES)
