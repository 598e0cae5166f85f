"""Profiles of the staged applications: ranges, missing values, copies, text lengths
and category spellings. Each profile is one aggregation pass over the table; the
per-column results are unpivoted from a single row rather than scanned once per
column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.money import default_rate_pct, ratio_pct
from creditlake.schemas import TEXT_LENGTHS

NULL_PROFILE_COLUMNS = ("person_age", "person_income", "person_emp_length", "loan_int_rate")
CATEGORY_COLUMNS = ("person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file")


def staging_profile(staging: DataFrame) -> DataFrame:
    """One row: rows, age and amount ranges, summed status and default rate."""
    agg = staging.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("person_age").alias("min_age"), F.max("person_age").alias("max_age"),
        F.min("loan_amnt").alias("min_loan"), F.max("loan_amnt").alias("max_loan"),
        F.sum("loan_status").cast("long").alias("total_defaults"))
    return agg.withColumn("default_rate_pct", default_rate_pct(F.col("total_defaults"), F.col("total_records")))


def _unpivot_one_row(row: DataFrame, names: list[str], value_cols: dict[str, list[str]]) -> DataFrame:
    """Turn a one-row aggregate with per-column fields into one row per column name."""
    structs = [F.struct(F.lit(n).alias("column_name"),
                        *[F.col(src[i]).alias(out) for out, src in value_cols.items()])
               for i, n in enumerate(names)]
    return row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_profile(staging: DataFrame, columns=NULL_PROFILE_COLUMNS) -> DataFrame:
    """Missing values per column, counted and as a percentage, from one scan."""
    cols = list(columns)
    agg = staging.agg(F.count(F.lit(1)).alias("_rows"),
                      *[(F.count(F.lit(1)) - F.count(c)).alias(f"_nulls_{c}") for c in cols])
    per = _unpivot_one_row(agg.select("*", *[F.col("_rows").alias(f"_rows_{c}") for c in cols]), cols,
                           {"null_count": [f"_nulls_{c}" for c in cols], "_rows": [f"_rows_{c}" for c in cols]})
    return per.select("column_name", F.col("null_count").cast("long"),
                      ratio_pct(F.col("null_count"), F.col("_rows"), 2, "decimal(5,2)").alias("null_pct"))


def duplicate_rows(staging: DataFrame) -> DataFrame:
    """Rows occurring two or more times, identical in every column, with their count."""
    cols = staging.columns
    return (staging.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def column_length_violations(staging: DataFrame, lengths: dict[str, int] = TEXT_LENGTHS) -> DataFrame:
    """Per text column: its declared length, values longer than it, and the longest value."""
    names = list(lengths)
    agg = staging.agg(*[F.count_if(F.length(c) > lengths[c]).alias(f"_v_{c}") for c in names],
                      *[F.max(F.length(c)).alias(f"_l_{c}") for c in names],
                      *[F.lit(lengths[c]).alias(f"_m_{c}") for c in names])
    per = _unpivot_one_row(agg, names, {"max_length": [f"_m_{c}" for c in names],
                                        "violations": [f"_v_{c}" for c in names],
                                        "longest": [f"_l_{c}" for c in names]})
    return per.select("column_name", F.col("max_length").cast("int"), F.col("violations").cast("long"),
                      F.col("longest").cast("int"))


def category_value_profile(staging: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Every stored spelling of each categorical column with its count and share."""
    cols = list(columns)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols])).alias("_p")
    counts = (staging.select(pairs).select("_p.*")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
    # each column's counts add up to the table's row count
    rows = F.sum("row_count").over(Window.partitionBy("column_name"))
    return (counts.withColumn("_rows", rows)
            .select("column_name", "value", "row_count",
                    ratio_pct(F.col("row_count"), F.col("_rows"), 2, "decimal(5,2)").alias("pct")))
