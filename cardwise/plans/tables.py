"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators.features import normalize_keys
from cardwise.sources.storage import input_version
from cardwise.sources.transactions import labeled_transactions, scan_transactions

BUSINESS = "business_transactions"
CONSUMER = "consumer_transactions"
MODEL_NODES = "model_nodes"
MODEL_INFO = "model_info"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table (one Parquet file or folder) in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The business and consumer files, each checked for the ten required columns."""
    return (scan_transactions(spark, table_path(data_dir, BUSINESS), "business"),
            scan_transactions(spark, table_path(data_dir, CONSUMER), "consumer"))


def read_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both transaction files of a folder, checked, labeled and stacked, keys as strings."""
    business, consumer = read_sources(spark, data_dir)
    return normalize_keys(labeled_transactions(business, consumer))


def source_version(spark: SparkSession, data_dir: str) -> str:
    """Key of the folder's transaction files as they are now."""
    return input_version(spark, table_path(data_dir, BUSINESS), table_path(data_dir, CONSUMER))
