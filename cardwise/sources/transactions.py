"""Reading the two transaction files and checking what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.functions.columns import AMOUNT, CARD, LABEL, REQUIRED_COLUMNS

SOURCES = {"business": 1, "consumer": 0}


class MissingColumnError(ValueError):
    """A transaction file lacks a column the feature job needs."""


def _find_column(schema: T.StructType, name: str) -> T.StructField | None:
    for field in schema.fields:
        if field.name == name:
            return field
    return None


def require_columns(df: DataFrame, source_name: str, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Keep exactly the required columns, failing with the file and column named."""
    missing = [c for c in columns if _find_column(df.schema, c) is None]
    if missing:
        raise MissingColumnError(
            f"transaction file '{source_name}' lacks required column(s): {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def scan_transactions(spark: SparkSession, path: str, source_name: str | None = None) -> DataFrame:
    """Lazy Parquet scan of one transaction file, keeping the ten required columns.

    Only the columns a later query uses reach the reader: Catalyst prunes the
    rest from the Parquet ReadSchema.
    """
    return require_columns(spark.read.parquet(path), source_name or path)


def label_source(tx: DataFrame, label: int) -> DataFrame:
    """Add the constant class label of a file: 1 business, 0 consumer."""
    return tx.withColumn(LABEL, F.lit(label).cast("byte"))


def union_labeled(business: DataFrame, consumer: DataFrame) -> DataFrame:
    """Stack labeled business and consumer rows; repeated rows stay repeated."""
    return label_source(business, 1).unionByName(label_source(consumer, 0))


def labeled_transactions(business: DataFrame, consumer: DataFrame) -> DataFrame:
    """Both files as one labeled transaction set with the ten required columns."""
    return union_labeled(require_columns(business, "business"),
                         require_columns(consumer, "consumer"))


def source_schema_check(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per file and required column: is it there, and with what type.

    Reads only the Parquet footers (the schema), never the data.
    """
    rows = []
    for source, df in sources.items():
        for name in REQUIRED_COLUMNS:
            field = _find_column(df.schema, name)
            rows.append((source, name, field is not None,
                         field.dataType.simpleString() if field is not None else None))
    schema = "source string, column_name string, present boolean, data_type string"
    return spark.createDataFrame(rows, schema)


def assert_sources_complete(check: DataFrame) -> None:
    """Fail naming file and column when the schema check found a gap."""
    missing = check.filter(~F.col("present")).select("source", "column_name").collect()
    if missing:
        named = ", ".join(f"{r['source']}.{r['column_name']}" for r in missing)
        raise MissingColumnError(f"required transaction column(s) missing: {named}")


def source_totals(business: DataFrame, consumer: DataFrame) -> DataFrame:
    """Rows, cards, null cards and amounts per file, as a check on the load.

    One partial-aggregated pass per file; the distinct card count dedupes
    (file, card) pairs map-side before the shuffle, so a hot card costs one row
    per task.
    """
    def totals(df: DataFrame, source: str, label: int) -> DataFrame:
        amt = F.col(AMOUNT)
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct(CARD) + F.max(F.col(CARD).isNull().cast("long"))).alias("cards"),
            F.count_if(F.col(CARD).isNull()).alias("null_card_rows"),
            F.coalesce(F.sum(F.when(~F.isnan(amt), amt)), F.lit(0.0)).alias("amount_sum"),
            F.count_if(F.isnan(amt)).alias("nan_amount_rows"),
            F.count_if(amt.isNull()).alias("null_amount_rows"),
        ).select(F.lit(source).alias("source"), F.lit(label).cast("byte").alias(LABEL),
                 F.col("rows").cast("long"), F.coalesce(F.col("cards"), F.lit(0)).cast("long").alias("cards"),
                 F.col("null_card_rows").cast("long"), "amount_sum",
                 F.col("nan_amount_rows").cast("long"), F.col("null_amount_rows").cast("long"))

    return totals(business, "business", 1).unionByName(totals(consumer, "consumer", 0))
