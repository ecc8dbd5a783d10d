"""Data-quality counts of the transaction files, before profiling.

Card numbers, category codes and the free-text columns arrive with stray
spaces and case variants ('ONLINE', 'Online ', 'online'), which the profile
deliberately keeps apart (values compare as exact strings). This report
says how much of each file that affects, so a data team can decide whether
to clean the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The text columns of a transaction file that carry keys or free text.
TEXT_COLUMNS = ["card_number", "mcc", "merchant_id", "channel", "country", "bank_name"]


def source_quality(sources: dict[str, DataFrame], columns=TEXT_COLUMNS) -> DataFrame:
    """Per file and text column: rows, null rows, rows with leading or trailing
    spaces, distinct values, and distinct values that are a case or space
    variant of another distinct value (equal after trimming and lower-casing).

    Values are first counted per (file, column, value) with map-side
    aggregation, so a value repeated in a third of all rows costs one row per
    task; everything after works on distinct values.
    """
    parts = None
    for source, df in sources.items():
        long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
            [], list(columns), "column_name", "value").withColumn("source", F.lit(source))
        parts = long if parts is None else parts.unionByName(long)
    values = parts.groupBy("source", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    normal = F.lower(F.trim(F.col("value")))
    groups = (values.filter(F.col("value").isNotNull())
              .groupBy("source", "column_name", normal.alias("normal"))
              .agg(F.count(F.lit(1)).alias("spellings"))
              .groupBy("source", "column_name")
              .agg(F.sum(F.when(F.col("spellings") > 1, F.col("spellings")).otherwise(0))
                   .alias("variant_values")))
    totals = values.groupBy("source", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("value") != F.trim(F.col("value")), F.col("n")).otherwise(0)).alias("padded_rows"),
        F.count("value").alias("distinct_values"))
    return (totals.join(groups, ["source", "column_name"], "left")
            .select("source", "column_name", F.col("rows").cast("long"),
                    F.col("null_rows").cast("long"), F.col("padded_rows").cast("long"),
                    F.col("distinct_values").cast("long"),
                    F.coalesce("variant_values", F.lit(0)).cast("long").alias("variant_values")))
