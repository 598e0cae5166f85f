"""Application files loaded continuously as they arrive.

``ingest_application_stream`` reads newly landed application lines as a stream. Every
file arrives whole within one landed Parquet file, so each micro-batch holds whole
files; ``foreachBatch`` applies the batch load's rules to it (a file with any invalid
line contributes nothing) and appends the accepted rows to the staging table and the
rejected files, whole, to a quarantine table, each micro-batch exactly once.

``stream_application_profile`` keeps the staging profile current. The stream
aggregates, per file, its data lines, invalid lines, age and amount ranges and summed
status in Spark's state store; every trigger then folds the files that loaded into the
one-row profile. A file's entry accumulates across batches, so the profile is right
whichever batch its lines came in. The state has one small row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.money import default_rate_pct
from creditlake.schemas import APPLICATION_LINES, STAGED_LINES
from creditlake.sources.application_files import load_application_files, parse_lines, rejected_file_lines
from creditlake.streaming.batch_output import read_batches, write_batch

REJECTS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])

PROFILE = T.StructType([
    T.StructField("total_records", T.LongType()), T.StructField("min_age", T.IntegerType()),
    T.StructField("max_age", T.IntegerType()), T.StructField("min_loan", T.DecimalType(12, 2)),
    T.StructField("max_loan", T.DecimalType(12, 2)), T.StructField("total_defaults", T.LongType()),
    T.StructField("default_rate_pct", T.DecimalType(7, 2)),
])


def lines_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Application lines as their files land in ``source_dir``, each delivered file whole.

    A micro-batch may be one large file, which one task reads; its lines are then dealt to all cores.
    """
    reader = spark.readStream.schema(APPLICATION_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).repartition(spark.sparkContext.defaultParallelism, "file_id", "line_no")


def ingest_application_stream(spark: SparkSession, source_dir: str, staging_dir: str, rejects_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Load every application file landed in ``source_dir`` since the last run, then stop."""
    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(load_application_files(batch), staging_dir, batch_id)
        write_batch(rejected_file_lines(batch), rejects_dir, batch_id)
        batch.unpersist()

    query = (lines_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def staged_rows(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The staging table appended by :func:`ingest_application_stream`."""
    return read_batches(spark, staging_dir, STAGED_LINES)


def rejected_files(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """All lines of the rejected files set aside by :func:`ingest_application_stream`."""
    return read_batches(spark, rejects_dir, REJECTS)


def _per_file(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines)
    data = F.col("is_data")
    return parsed.groupBy("file_id").agg(
        F.count_if(data).alias("rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min(F.when(data, F.col("person_age"))).alias("min_age"),
        F.max(F.when(data, F.col("person_age"))).alias("max_age"),
        F.min(F.when(data, F.col("loan_amnt"))).alias("min_loan"),
        F.max(F.when(data, F.col("loan_amnt"))).alias("max_loan"),
        F.sum(F.when(data, F.col("loan_status"))).cast("long").alias("defaults"))


def profile_of_files(per_file: DataFrame) -> DataFrame:
    """The staging profile of the files that loaded, from their per-file aggregates."""
    agg = per_file.where(F.col("rejected") == 0).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_records"),
        F.min("min_age").alias("min_age"), F.max("max_age").alias("max_age"),
        F.min("min_loan").alias("min_loan"), F.max("max_loan").alias("max_loan"),
        F.sum("defaults").cast("long").alias("total_defaults"))
    return agg.withColumn("default_rate_pct", default_rate_pct(F.col("total_defaults"), F.col("total_records")))


def stream_application_profile(spark: SparkSession, source_dir: str, profile_dir: str, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Update the staging profile with every file landed since the last run, then stop."""
    def publish(per_file: DataFrame, batch_id: int) -> None:
        write_batch(profile_of_files(per_file), profile_dir, batch_id)

    per_file = _per_file(lines_stream(spark, source_dir, max_files_per_trigger))
    query = (per_file.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def current_profile(spark: SparkSession, profile_dir: str) -> DataFrame:
    """The profile written by the most recent trigger: the last batch of the stream that wrote last."""
    snapshots = spark.read.schema(T.StructType([*PROFILE.fields, T.StructField("batch", T.StringType())])).parquet(profile_dir)
    stream, number = F.regexp_extract("batch", "^(.*)-", 1), F.regexp_extract("batch", r"(\d+)$", 1).cast("long")
    last_write = F.max(F.col("_metadata.file_modification_time")).over(Window.partitionBy(stream))
    latest = snapshots.select("*", last_write.alias("_written"), number.alias("_number"))
    return latest.orderBy(F.desc("_written"), F.desc("_number")).limit(1).select(*PROFILE.fieldNames())
