"""The default feed merged, as a stream, into current records per loan.

Records arrive in any order and any batch size. The stream keeps, per loan_id, the
greatest ``struct(recorded_at, ...)`` seen so far in Spark's state store: a late or
repeated record cannot raise the maximum, so it changes nothing; a newer one replaces
the loan's record. In update mode each micro-batch emits only the loans whose record
changed, and ``foreachBatch`` appends those changes to a change table exactly once.
The current table is the latest change per loan, the same reduction the batch job
applies to the whole feed, so stream and batch agree whatever the arrival order.

The state holds one record per loan (the table itself), partitioned by loan_id across
the state store's shuffle partitions; partial aggregation collapses repeats of a loan
within a batch before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators.latest import latest_per_key
from creditlake.schemas import DEFAULT_EVENTS
from creditlake.streaming.batch_output import read_batches, write_batch

KEY, TIME = "loan_id", "recorded_at"


def _latest_record(df: DataFrame) -> DataFrame:
    others = [c for c in df.columns if c not in (KEY, TIME)]
    rec = F.struct(F.col(TIME), *[F.col(c) for c in others])
    red = df.groupBy(KEY).agg(F.max(rec).alias("_rec"))
    return red.select(KEY, *[F.col(f"_rec.{c}").alias(c) for c in df.columns if c != KEY])


def upsert_default_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Merge every default-record file now in ``source_dir`` into the table, then stop.

    Run again (for example on a schedule) to pick up files that arrived since; the
    checkpoint makes each run resume exactly where the last one ended.
    """
    reader = spark.readStream.schema(DEFAULT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    latest = _latest_record(reader.parquet(source_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*DEFAULT_EVENTS.fieldNames()), table_dir, batch_id)

    query = (latest.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def current_default_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per loan: its record with the greatest recorded_at merged so far."""
    changes = read_batches(spark, table_dir, DEFAULT_EVENTS)
    return latest_per_key(changes, KEY, TIME)
