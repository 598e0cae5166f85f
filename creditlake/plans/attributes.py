"""How application attributes are distributed: which separate defaults, and whether deliveries drift.

Attributes are compared in bands. A number's band is its tenth among the values of a baseline,
a text's band the text itself in one spelling, and missing values are a band of their own. Rows
are counted per attribute and distinct value first; the place of a value among all others comes
from running totals over these counts, so no sort holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.operators.cumulative import running_totals
from creditlake.plans.model import CATEGORIES, LABEL, NUMBERS
from creditlake.sources.application_files import load_application_files

NUMBER = "decimal(14,4)"
MISSING = "NULL"
#: Shares below this count as this, so that empty bands keep logarithms finite.
LEAST_SHARE = 0.0001


def _counts(applications: DataFrame, by: list[str]) -> DataFrame:
    """Rows per by-columns, attribute and value, which is a number or a text."""
    spelling = lambda c: F.regexp_replace(F.upper(c), "^[\\s\\u00a0]+|[\\s\\u00a0]+$", "")
    nothing = {"number": F.lit(None).cast(NUMBER), "text": F.lit(None).cast("string")}
    values = [{"number": F.col(c).cast(NUMBER)} for c in NUMBERS] + [{"text": spelling(F.col(c))} for c in CATEGORIES]
    fields = [F.struct(F.lit(c).alias("attribute"), *(v.alias(n) for n, v in (nothing | value).items()))
              for c, value in zip((*NUMBERS, *CATEGORIES), values, strict=True)]
    return applications.select(*by, F.inline(F.array(*fields))).groupBy(*by, "attribute", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def _with_band(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """counts with `band`, a number's being its tenth among the numbers of the baseline's counts."""
    known = baseline.where("number is not null").select("attribute", "number", "n")
    wanted = counts.where("number is not null").select("attribute", "number", F.lit(0).cast("long").alias("n"))
    keyed = known.unionByName(wanted).groupBy("attribute", "number").agg(F.sum("n").alias("n"))
    below = running_totals(keyed, ["attribute"], "number", {"below": "n"}, inclusive=False)
    total = known.groupBy(F.col("attribute").alias("_a")).agg(F.sum("n").alias("total"))
    tenth = F.least(1 + F.floor(10 * F.coalesce("below", F.lit(0)) / F.col("total")), F.lit(10))
    bands = (below.join(total, F.col("attribute") == F.col("_a"), "left")
             .select(F.col("attribute").alias("_a"), F.col("number").alias("_v"), F.coalesce(tenth, F.lit(1)).cast("string").alias("tenth")))
    joined = counts.join(bands, (F.col("attribute") == F.col("_a")) & (F.col("number") == F.col("_v")), "left")
    return joined.withColumn("band", F.coalesce("tenth", "text", F.lit(MISSING))).drop("_a", "_v", "tenth")


def _share(part: Column, whole: Column) -> Column:
    return F.greatest(F.try_divide(part.cast("double"), whole), F.lit(LEAST_SHARE))


def scorecard_attribute_strength(staging: DataFrame) -> DataFrame:
    """Weight of evidence of each band and information value of each attribute, over repaid and defaulted applications."""
    counts = _counts(staging.where(F.col(LABEL).isin(0, 1)), [LABEL])
    banded = _with_band(counts, counts).groupBy("attribute", "band").agg(
        F.min("number").alias("from_value"), F.max("number").alias("to_value"), F.sum("n").alias("applications"),
        F.sum(F.col("n") * F.col(LABEL)).alias("defaults"))
    # A few bands for each attribute, but for texts as many as there are spellings.
    totals = banded.groupBy(F.col("attribute").alias("_a")).agg(F.sum("applications").alias("_n"), F.sum("defaults").alias("_d"))
    good = _share(F.col("applications") - F.col("defaults"), F.col("_n") - F.col("_d"))
    bad = _share(F.col("defaults"), F.col("_d"))
    both = (F.col("_d") > 0) & (F.col("_n") > F.col("_d"))
    weighed = (banded.join(totals, F.col("attribute") == F.col("_a")).withColumn("weight_of_evidence", F.when(both, F.ln(good / bad)))
               .withColumn("_part", (good - bad) * F.col("weight_of_evidence")))
    value = F.sum("_part").over(Window.partitionBy("attribute"))
    return weighed.select("attribute", "band", "from_value", "to_value", "applications", "defaults", "weight_of_evidence", value.alias("information_value"))


def application_drift(staging: DataFrame, lines: DataFrame) -> DataFrame:
    """Population stability index of each attribute and month of delivery against the staged applications.

    Months are those in which files arrived that loaded; later files change no earlier month.
    """
    month = F.trunc(F.min("received_at").cast("date"), "month").alias("month")
    loaded = load_application_files(lines).join(lines.groupBy("file_id").agg(month), "file_id")
    baseline, delivered = _counts(staging, []), _counts(loaded, ["month"])
    before = _with_band(baseline, baseline).groupBy("attribute", "band").agg(F.sum("n").alias("s"))
    after = _with_band(delivered, baseline).groupBy("month", "attribute", "band").agg(F.sum("n").alias("m"))
    sizes = after.groupBy("month", "attribute").agg(F.sum("m").alias("applications"))
    # Every band of the baseline counts in every month, whether or not the month has it.
    bands = sizes.select("month", "attribute").join(before, "attribute").unionByName(after.withColumn("s", F.lit(0).cast("long")).drop("m"))
    both = (bands.groupBy("month", "attribute", "band").agg(F.sum("s").alias("s")).join(after, ["month", "attribute", "band"], "left")
            .join(sizes, ["month", "attribute"]).join(before.groupBy("attribute").agg(F.sum("s").alias("staged")), "attribute", "left"))
    new, old = _share(F.coalesce("m", F.lit(0)), F.col("applications")), _share(F.col("s"), F.col("staged"))
    index = F.when(F.col("staged") > 0, (new - old) * F.ln(new / old))
    return both.groupBy("month", "attribute").agg(F.first("applications").alias("applications"), F.sum(index).alias("stability_index"))
