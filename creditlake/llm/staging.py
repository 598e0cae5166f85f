"""Intermediate tables on the shared folder, so that later steps survive a lost executor."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from creditlake.session import scratch_path

#: Spark's setting to remove a query's shuffle files when the query ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that staged() has written for the operator now running, if that one clears its steps.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once as Parquet under the session's checkpoint folder and read it back.

    Readers of the result never recompute df, and no executor holds the only copy. What was
    shuffled to compute it is therefore removed as soon as it is written, not kept until the end.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, purpose), spark.conf.get(DROP_SHUFFLES)
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, steps: list[str]) -> None:
    for step in steps:
        path = spark._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def clears_steps(purpose: str) -> Callable:
    """Decorate an operator, a function of a DataFrame first: its result is staged, and the steps that it staged before are removed."""

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            steps: list[str] = []
            outer = _steps.set(steps)
            try:
                result = operator(df, *args, **kwargs)
                _steps.reset(outer)
                outer = None
                return staged(result, purpose)
            finally:
                if outer is not None:
                    _steps.reset(outer)
                _remove(df.sparkSession, steps)

        return run

    return decorate
