"""Versions of several tables, published together.

A version is a list of stored parts for each of its tables. Publishing writes the rows that are
new since an earlier version as new parts and then replaces one catalog view, ``VERSIONS``, that
lists all versions. Readers find every table of a version through that view, so its tables become
current in one step: until then, and if a write fails, the earlier version stays current and
whole. Parts are never changed, so earlier versions stay readable, and rows that several versions
share are stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators.quality import union_all
from creditlake.sources.tables import new_location

VERSIONS = "published_versions"
Parts = dict[int, dict[str, list[str]]]
#: Spark's setting for how many files a task may write at once; those of further years are written after sorting.
OPEN_FILES, MOST_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 64
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def _versions(spark: SparkSession, database: str) -> Parts:
    if not spark.catalog.tableExists(f"{database}.{VERSIONS}"):
        return {}
    found: Parts = {}
    for row in spark.table(f"{database}.{VERSIONS}").collect():  # one row for each version and table
        found.setdefault(row["version_year"], {})[row["table_name"]] = list(row["parts"])
    return found


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_version(spark: SparkSession, database: str, year: int, added: dict[str, DataFrame | list[str]], after: int | None = None) -> None:
    """Publish the version of this year: what version ``after`` holds, if any, and the added rows of each table.

    Rows are given as a DataFrame, or as the folders of parts that are stored already. An earlier
    version of the same year is replaced; all others stay as they are.
    """
    versions = _versions(spark, database)
    parts = {}
    for table, rows in added.items():
        if isinstance(rows, DataFrame):
            path = new_location(spark, database, table)
            rows.write.parquet(path)
            rows = [path]
        parts[table] = [*(versions[after][table] if after is not None else []), *rows]
    versions[year] = parts
    rows = ", ".join(f"({y}, {_text(t)}, array({', '.join(map(_text, paths))}), {str(y == max(versions)).lower()})"
                     for y, tables in sorted(versions.items()) for t, paths in tables.items())
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{VERSIONS}` AS "
              f"SELECT * FROM VALUES {rows} AS v(version_year, table_name, parts, is_current)")


def read_version(spark: SparkSession, database: str, table: str, year: int | None = None) -> DataFrame:
    """A table as published in this year's version, by default the current one."""
    versions = _versions(spark, database)
    return spark.read.parquet(*versions[max(versions) if year is None else year][table])


def _stored_by_year(df: DataFrame, date: str, database: str, table: str) -> dict[int | None, str]:
    """Store df in one pass, a part for each year of its date; the parts' folders by year, None for rows without a date."""
    spark = df.sparkSession
    path, before = new_location(spark, database, table), spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, MOST_OPEN_FILES)
    try:
        df.withColumn("part_year", F.year(date)).write.partitionBy("part_year").parquet(path)
    finally:
        spark.conf.set(OPEN_FILES, before)
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root) if f.isDirectory()]
    years = {name: name.removeprefix("part_year=") for name in names if name.startswith("part_year=")}
    return {None if year == NO_YEAR else int(year): f"{path}/{name}" for name, year in years.items()}


def publish_year_end_versions(spark: SparkSession, customers: DataFrame, loans: DataFrame, defaults: DataFrame, database: str) -> DataFrame:
    """One version for each calendar year with a loan or a default record, holding what was granted and recorded by its end.

    Every version has all customers; loans without a date are in every version too. Returns, from the
    stored versions, the rows and total amount of each table.
    """
    dated = {"loans": (loans, _stored_by_year(loans, "origination_date", database, "loans")),
             "defaults": (defaults, _stored_by_year(defaults, "recorded_at", database, "defaults"))}
    before, published = None, sorted({year for _, parts in dated.values() for year in parts if year is not None})
    for year in published:
        first = before is None
        added = {"customers": customers if first else []}
        for table, (df, parts) in dated.items():
            new = [parts[y] for y in ((None, year) if first else (year,)) if y in parts]
            added[table] = new or (df.limit(0) if first else [])  # the first part says which columns there are
        publish_version(spark, database, year, added, before)
        before = year
    return version_totals(spark, database, published, {"loans": "loan_amnt", "defaults": "outstanding_balance"})


def version_totals(spark: SparkSession, database: str, years: list[int], amounts: dict[str, str]) -> DataFrame:
    """Rows and summed amount of each table in the stored versions of these years, the latest being the current one.

    Each stored part is read once, however many versions hold it.
    """
    if not years:
        return spark.createDataFrame([], "version_year int, table_name string, row_count long, total_amount decimal(22,2), is_current boolean")
    held = spark.table(f"{database}.{VERSIONS}").where(F.col("version_year").isin(years)).select("version_year", "table_name", F.explode("parts").alias("part"))
    parts = []
    for row in held.select("table_name", "part").distinct().collect():  # some for each year and table
        amount = F.sum(amounts[row["table_name"]]) if row["table_name"] in amounts else F.lit(None)
        parts.append(spark.read.parquet(row["part"]).agg(F.count(F.lit(1)).alias("rows"), amount.cast("decimal(22,2)").alias("amount"))
                     .select(F.lit(row["part"]).alias("part"), "rows", "amount"))
    totals = F.broadcast(held).join(union_all(parts), "part").groupBy("version_year", "table_name").agg(
        F.sum("rows").alias("row_count"), F.sum("amount").cast("decimal(22,2)").alias("total_amount"))
    return totals.withColumn("is_current", F.col("version_year") == max(years))
