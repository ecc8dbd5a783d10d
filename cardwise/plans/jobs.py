"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in :mod:`cardwise.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.columns import CARD, LABEL, TS
from cardwise.operators import features as feat
from cardwise.operators.cleaning import clean_transactions
from cardwise.operators.monitoring import leakage_report
from cardwise.operators.quality import source_quality
from cardwise.plans.feature_job import read_features, write_features
from cardwise.plans.tables import BUSINESS, CONSUMER, read_labeled, read_sources, source_version, table_path
from cardwise.sources.storage import fresh_path, publish, published, store_bucketed
from cardwise.sources.transactions import (
    assert_sources_complete, labeled_transactions, source_schema_check, source_totals,
)


# Buckets of the stored card tables: a few hundred MB each with a billion cards.
CARD_BUCKETS = 256


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card profile table computed from the folder's transaction files."""
    return feat.card_features(read_labeled(spark, data_dir))


# --------------------------------------------------------------------------- sources

def labeled_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both files stacked with their label, every row kept."""
    business, consumer = read_sources(spark, data_dir)
    return labeled_transactions(business, consumer)


def source_schema_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and type of the ten required columns in each file."""
    sources = {"business": spark.read.parquet(table_path(data_dir, BUSINESS)),
               "consumer": spark.read.parquet(table_path(data_dir, CONSUMER))}
    return source_schema_check(spark, sources)


def source_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, card and amount totals of each file before profiling."""
    business, consumer = read_sources(spark, data_dir)
    return source_totals(business, consumer)


def source_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, padded values and case or space variants per file and text column."""
    business, consumer = read_sources(spark, data_dir)
    return source_quality({"business": business, "consumer": consumer})


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both files without repeats; clean rows and rows with a problem are stored apart.

    The clean rows become the folder's current "clean_transactions", in place of those of
    an earlier run, and the others its "set_aside_transactions".
    """
    business, consumer = read_sources(spark, data_dir)
    path = fresh_path(spark, "clean_transactions")
    rows = clean_transactions(labeled_transactions(business, consumer))
    rows.withColumn("clean", F.col("problem").isNull()).write.partitionBy("clean").parquet(path)
    publish(spark, "clean_transactions", data_dir, f"{path}/clean=true")
    publish(spark, "set_aside_transactions", data_dir, f"{path}/clean=false")
    return spark.read.parquet(path).select(*rows.columns)


# --------------------------------------------------------------------------- row level

def order_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its place in its card's order."""
    business, consumer = read_sources(spark, data_dir)
    return feat.order_transactions(labeled_transactions(business, consumer))


def time_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, ISO weekday and date of every transaction."""
    return feat.time_parts(read_labeled(spark, data_dir)).select(
        CARD, TS, LABEL, "hour", "weekday", "date")


def transaction_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign and online flags of every transaction."""
    return feat.transaction_flags(read_labeled(spark, data_dir)).select(
        CARD, TS, LABEL, "country", "channel", "is_foreign", "is_online")


def transaction_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since the card's previous transaction, for every transaction."""
    return feat.transaction_gaps(read_labeled(spark, data_dir))


# --------------------------------------------------------------------------- per card

def amount_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: row count, and sum, mean, NaN-skipping maximum and sample deviation of amounts."""
    return feat.amount_stats(read_labeled(spark, data_dir))


def distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: exact distinct merchants and categories, null counted as a value."""
    return feat.distinct_counts(read_labeled(spark, data_dir))


def approx_merchant_nunique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: a sketch estimate of distinct merchants, null counted as one."""
    return feat.approx_merchant_nunique(read_labeled(spark, data_dir))


def category_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: share of rows in the advertising category 7311."""
    return feat.category_share(read_labeled(spark, data_dir))


def night_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: share of rows stamped before 06:00 on the stored clock."""
    return feat.night_share(read_labeled(spark, data_dir))


def recurring_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: share of rows marked recurring."""
    return feat.recurring_share(read_labeled(spark, data_dir))


def mean_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: mean of the truncated whole-minute gaps between consecutive rows."""
    return feat.mean_gap(read_labeled(spark, data_dir))


def daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and calendar date: spend and row count."""
    return feat.daily_totals(read_labeled(spark, data_dir))


def daily_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: statistics of its daily totals."""
    return feat.daily_stats(feat.daily_totals(read_labeled(spark, data_dir)))


def card_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: the label of its earliest row."""
    return feat.card_label(read_labeled(spark, data_dir))


def label_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards found in both files, with their row counts and final label."""
    return feat.label_conflicts(read_labeled(spark, data_dir))


def join_card_stats_job(spark: SparkSession, data_dir: str, buckets: int = CARD_BUCKETS) -> DataFrame:
    """Card aggregates and daily statistics, each stored for itself, joined as stored."""
    tx = read_labeled(spark, data_dir)
    main = store_bucketed(feat.card_aggregates(tx), "card_aggregates", CARD, buckets)
    daily = store_bucketed(feat.daily_stats(feat.daily_totals(tx)), "daily_stats", CARD, buckets)
    return feat.join_card_stats(main, daily.hint("merge"))


def leakage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business and consumer cards behind every attribute value, to find label leaks."""
    return leakage_report(read_labeled(spark, data_dir))


def card_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct cards over both files, null counted as one."""
    return feat.card_count(read_labeled(spark, data_dir))


def card_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature stage: check both files, profile every card, store the
    table as the folder's current one, report the card count, and return the
    stored table."""
    raw = {"business": spark.read.parquet(table_path(data_dir, BUSINESS)),
           "consumer": spark.read.parquet(table_path(data_dir, CONSUMER))}
    assert_sources_complete(source_schema_check(spark, raw))
    version, path = source_version(spark, data_dir), fresh_path(spark, "feature_table")
    write_features(features_of(spark, data_dir), path)
    publish(spark, "feature_table", data_dir, path, version)
    return read_features(spark, path)


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table of the folder's files as they are now; where the
    feature stage has not run on them yet, it runs first."""
    path = published(spark, "feature_table", data_dir, source_version(spark, data_dir))
    return read_features(spark, path) if path else card_features_job(spark, data_dir)


def feature_table_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table and read it back."""
    path = fresh_path(spark, "feature_table_roundtrip")
    write_features(features_of(spark, data_dir), path)
    return read_features(spark, path)
