"""Clustered physical layouts of the published tables.

Partition directories and sorted files stand in for indexes: a filter on a partition
column prunes whole directories, and sorting within partitions gives Parquet row
groups narrow min/max ranges on the sort columns, so range filters on them skip row
groups. Rows are range-partitioned on (partition columns, sort columns) before the
write, so one hot partition value is spread over several tasks instead of landing in a
single writer, and each task writes a few sorted files.

Tables are written as tables of a database; a rerun replaces the earlier layout. Reading back selects the original column order, since catalog tables list
partition columns last.

Directory names cannot tell an empty text from NULL, so directories are named by a copy
of each partition column, ``<column>_key``, that holds the value after a ``v``; the column
itself stays in the files and comes back exactly. :func:`read_layout` filters on the copy too,
which prunes directories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.sources.tables import new_location


@dataclass(frozen=True)
class Layout:
    table: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...]


LOANS_LAYOUT = Layout("loans_clustered", ("loan_status", "loan_grade"), ("origination_date",))
CUSTOMERS_LAYOUT = Layout("customers_clustered", ("region",), ("person_income", "person_age"))
DEFAULTS_LAYOUT = Layout("defaults_clustered", ("recovery_status",), ("default_date",))


def write_layout(df: DataFrame, database: str, layout: Layout) -> None:
    keys = [*layout.partition_by, *layout.sort_by]
    copies = {f"{c}_key": F.concat(F.lit("v"), F.col(c).cast("string")) for c in layout.partition_by}
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(copies)
     .write.mode("overwrite").format("parquet").partitionBy(*copies)
     .option("path", new_location(df.sparkSession, database, layout.table))
     .saveAsTable(f"{database}.{layout.table}"))


def read_layout(spark: SparkSession, database: str, layout: Layout, columns: list[str],
                equal: dict[str, object] | None = None) -> DataFrame:
    """The table as stored, or its rows with these values in partition columns, read from their directories alone."""
    rows = spark.table(f"{database}.{layout.table}")
    for column, value in (equal or {}).items():
        text = F.lit(value).cast(rows.schema[column].dataType).cast("string")
        rows = rows.where((F.col(f"{column}_key") == F.concat(F.lit("v"), text)) & (F.col(column) == F.lit(value)))
    return rows.select(*columns)


LOAN_INDEX = "loans_indexed"
#: Directories that customers are dealt to, each holding about this part of the loans.
CUSTOMER_PARTS = 64


def _customer_part(customer_id: Column) -> Column:
    return F.coalesce(F.pmod(F.xxhash64(customer_id.cast("long")), F.lit(CUSTOMER_PARTS)), F.lit(0)).cast("int")


def write_loan_index(loans: DataFrame, database: str, rows_per_group: int = 1_000_000) -> None:
    """Store loans so that lookups by customer and by purpose skip most of them.

    A customer's loans lie in one of ``CUSTOMER_PARTS`` directories, and Bloom filters tell which
    row groups there may hold them. Each directory is sorted by purpose, so row groups know the
    few purposes they hold. Any text can be a purpose; none becomes a directory name. A customer
    with a large share of the loans is spread over several files.
    """
    keys = ["customer_part", "loan_intent", "customer_id", "loan_id"]
    (loans.withColumn("customer_part", _customer_part(F.col("customer_id")))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").format("parquet").partitionBy("customer_part")
     .option("parquet.bloom.filter.enabled#customer_id", "true").option("parquet.block.row.count.limit", rows_per_group)
     .option("path", new_location(loans.sparkSession, database, LOAN_INDEX)).saveAsTable(f"{database}.{LOAN_INDEX}"))


def look_up_loans(spark: SparkSession, database: str, customer_id: int | None, loan_intent: str | None) -> DataFrame:
    """The loans of this customer, then those of exactly this purpose, each with its ``lookup``; None finds nothing."""
    stored = spark.table(f"{database}.{LOAN_INDEX}")
    of_customer = stored.where((F.col("customer_part") == _customer_part(F.lit(customer_id))) & (F.col("customer_id") == F.lit(customer_id)))
    of_intent = stored.where(F.col("loan_intent") == F.lit(loan_intent))
    found = [df.drop("customer_part").select(F.lit(name).alias("lookup"), "*") for name, df in (("customer", of_customer), ("intent", of_intent))]
    return found[0].unionByName(found[1])


def write_clustered_tables(spark: SparkSession, loans: DataFrame, customers: DataFrame, defaults: DataFrame,
                           database: str) -> dict[str, DataFrame]:
    """Write the three layouts and return each table as read back from its layout."""
    out = {}
    for name, df, layout in (("loans", loans, LOANS_LAYOUT), ("customers", customers, CUSTOMERS_LAYOUT),
                             ("defaults", defaults, DEFAULTS_LAYOUT)):
        write_layout(df, database, layout)
        out[name] = read_layout(spark, database, layout, df.columns)
    return out
