"""Exactly-once output of micro-batches written by ``foreachBatch``.

Each micro-batch writes into its own folder ``<table>/batch=<stream id>-<n>``. After a
crash the stream repeats its last batch from the same source offsets; that batch replaces
its own folder, so nothing is lost or applied twice. A stream's id is kept in its
checkpoint: one with a new checkpoint numbers its batches from 0 again but has a new id,
and so adds to the table. Readers read the table folder as one Parquet table whose
``batch`` partition column they drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder of the table; called inside ``foreachBatch``."""
    stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("write_batch needs a running stream")
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={stream}-{batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All batches of a table written by :func:`write_batch`."""
    names = [f.name for f in schema.fields]
    if not _exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
    return spark.read.schema(with_batch).parquet(table_dir).select(*names)
