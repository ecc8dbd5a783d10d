"""Places of rows in the order of their key, whatever share of the rows one key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.sources.storage import fresh_path


def number_in_order(df: DataFrame, key: str, order: Sequence[str], name: str = "place") -> DataFrame:
    """Every row of df with its place (1, 2, ... without gaps) among the rows of its key.

    Rows go by the order columns, nulls first; rows that agree on all of them take
    neighbouring places. A null key is a key like any other.

    The rows are stored in ranges of (key, order), so a key with very many rows lies in
    several of them, even if all its rows are equal. Each range counts for itself, and the
    rows of a key that began in earlier ranges are added: at most one key goes on from one
    range to the next, so that table has no more rows than there are ranges.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, "ordered")
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(key, *order, "_tie")
    ranged.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (stored.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_earlier", F.sum("_n").over(before)).filter("_earlier > 0")
               .select(F.col(key).alias("_key"), F.col("_range").alias("_in"), "_earlier"))
    inside = F.row_number().over(Window.partitionBy("_range", key).orderBy(*order, "_tie"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_in"))
    return (stored.withColumn("_inside", inside).join(F.broadcast(earlier), same, "left")
            .withColumn(name, F.col("_inside") + F.coalesce("_earlier", F.lit(0)))
            .select(*df.columns, name))
