import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwise.functions.columns import FEATURE_TABLE_COLUMNS, REQUIRED_COLUMNS
from cardwise.operators import features as feat
from cardwise.operators.ordering import number_in_order
from cardwise.operators import features_sql
from cardwise.plans import jobs
from cardwise.sources.transactions import MissingColumnError, labeled_transactions
from conftest import duck
from helpers import assert_same_rows

TX_SCHEMA = ("card_number string, transaction_timestamp timestamp_ntz, transaction_amount_kzt double, "
             "mcc string, merchant_id string, channel string, country string, tokenized boolean, "
             "is_recurring boolean, bank_name string")


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def golden(spark):
    """Hand-made cards covering the boundary cases of the profile (invented rows)."""
    business = [
        ("BIZ1", ts("2024-01-01 05:59:30"), 100.0, "7311", "M1", "pos", "Kazakhstan", False, True, "B"),
        ("BIZ1", ts("2024-01-01 06:00:10"), 200.0, "7311", "M2", "pos", "Kazakhstan", False, False, "B"),
        ("BIZ1", ts("2024-01-02 06:02:00"), 600.0, "5411", "M1", "pos", "Kazakhstan", False, True, "B"),
    ]
    consumer = [
        ("CON1", ts("2024-01-07 12:00:00"), 50.0, "5411", "M3", "pos", "Kazakhstan", False, False, "C"),
        ("CON2", ts("2024-01-03 23:59:00"), None, None, None, None, None, None, None, None),
        ("CON2", ts("2024-01-04 00:01:00"), -30.0, "5812", "M4", "pos", "Kazakhstan", False, False, "C"),
        (None, ts("2024-01-05 10:00:00"), 10.0, "5411", "M3", "pos", "Kazakhstan", False, False, "C"),
    ]
    return spark.createDataFrame(business, TX_SCHEMA), spark.createDataFrame(consumer, TX_SCHEMA)


EXPECTED = {
    "BIZ1": [1, 3, 900, 300, 600, 264.575131, 2, 2, 0.666667, 0.333333, 0.666667, 720.5, 600, 450, 2,
             0.707107, 2, 0.666667, 450],
    "CON1": [0, 1, 50, 50, 50, 0, 1, 1, 0, 0, 0, 0, 50, 50, 1, 0, 1, 1, 50],
    "CON2": [0, 2, -30, -30, -30, 0, 2, 2, 0, 0.5, 0, 2, 0, -15, 1, 0, 2, 1, -15],
    None: [0, 1, 10, 10, 10, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0],
}


def test_golden_cards(spark):
    business, consumer = golden(spark)
    got = feat.card_features(labeled_transactions(business, consumer)).toPandas()
    assert list(got.columns) == FEATURE_TABLE_COLUMNS
    assert len(got) == 4
    for _, row in got.iterrows():
        card = row["card_number"]
        expected = EXPECTED[card]
        for col, value in zip(FEATURE_TABLE_COLUMNS[1:], expected):
            assert row[col] == pytest.approx(value, abs=1e-6), (card, col)


def test_types_of_profile(spark):
    business, consumer = golden(spark)
    types = dict(feat.card_features(labeled_transactions(business, consumer)).dtypes)
    assert types["target"] == "tinyint"
    assert types["tx_count"] == types["active_days"] == types["max_tx_per_day"] == "bigint"
    assert types["amount_sum"] == "double"


def test_gap_ignores_session_time_zone(spark):
    rows = [("A", ts("2024-03-10 01:30:00"), 1.0, "1", "m", "pos", "x", False, False, "b"),
            ("A", ts("2024-03-10 02:30:00"), 1.0, "1", "m", "pos", "x", False, False, "b")]
    tx = labeled_transactions(spark.createDataFrame(rows, TX_SCHEMA),
                              spark.createDataFrame([], TX_SCHEMA))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = feat.mean_gap(tx).first()["mean_time_diff_mins"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 60


def test_label_tie_and_null_time(spark):
    # invented rows: one card in both files at the same instant, one with a null time
    b = [("T", ts("2024-01-01 00:00:00"), 1.0, "1", "m", "pos", "x", False, False, "b"),
         ("N", ts("2024-01-02 00:00:00"), 1.0, "1", "m", "pos", "x", False, False, "b")]
    c = [("T", ts("2024-01-01 00:00:00"), 1.0, "1", "m", "pos", "x", False, False, "b"),
         ("N", None, 1.0, "1", "m", "pos", "x", False, False, "b")]
    tx = labeled_transactions(spark.createDataFrame(b, TX_SCHEMA), spark.createDataFrame(c, TX_SCHEMA))
    got = {r["card_number"]: r["target"] for r in feat.card_label(tx).collect()}
    assert got == {"T": 1, "N": 0}


def test_nan_amount(spark):
    rows = [("A", ts("2024-01-01 10:00:00"), float("nan"), "1", "m", "pos", "x", False, False, "b"),
            ("A", ts("2024-01-01 11:00:00"), 5.0, "1", "m", "pos", "x", False, False, "b")]
    tx = labeled_transactions(spark.createDataFrame(rows, TX_SCHEMA), spark.createDataFrame([], TX_SCHEMA))
    stats = feat.amount_stats(tx).first()
    assert stats["amount_max"] == 5.0
    assert stats["amount_sum"] != stats["amount_sum"]  # NaN
    profile = feat.card_features(tx).first()
    assert profile["amount_sum"] == 0 and profile["amount_max"] == 5.0 and profile["mean_daily_amount"] == 0


def test_missing_column_is_named(spark):
    bad = spark.createDataFrame([("A",)], "card_number string")
    good = spark.createDataFrame([], TX_SCHEMA)
    with pytest.raises(MissingColumnError, match="business.*transaction_timestamp"):
        labeled_transactions(bad, good)


QUERIES = [
    ("labeled_transactions", jobs.labeled_transactions_job, features_sql.LABELED_TRANSACTIONS_SQL),
    ("source_totals", jobs.source_totals_job, features_sql.SOURCE_TOTALS_SQL),
    ("source_quality", jobs.source_quality_job, features_sql.SOURCE_QUALITY_SQL),
    ("transaction_flags", jobs.transaction_flags_job, features_sql.TRANSACTION_FLAGS_SQL),
    ("transaction_gaps", jobs.transaction_gaps_job, features_sql.TRANSACTION_GAPS_SQL),
    ("amount_stats", jobs.amount_stats_job, features_sql.AMOUNT_STATS_SQL),
    ("distinct_counts", jobs.distinct_counts_job, features_sql.DISTINCT_COUNTS_SQL),
    ("category_share", jobs.category_share_job, features_sql.CATEGORY_SHARE_SQL),
    ("night_share", jobs.night_share_job, features_sql.NIGHT_SHARE_SQL),
    ("recurring_share", jobs.recurring_share_job, features_sql.RECURRING_SHARE_SQL),
    ("mean_gap", jobs.mean_gap_job, features_sql.MEAN_GAP_SQL),
    ("daily_stats", jobs.daily_stats_job, features_sql.DAILY_STATS_SQL),
    ("card_label", jobs.card_label_job, features_sql.CARD_LABEL_SQL),
    ("label_conflicts", jobs.label_conflicts_job, features_sql.LABEL_CONFLICTS_SQL),
    ("card_count", jobs.card_count_job, features_sql.CARD_COUNT_SQL),
    ("card_features", jobs.features_of, features_sql.CARD_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_matches_duckdb_statement_on_odd_tables(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    got = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same_rows(got, expected)


def test_daily_totals_and_time_parts_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duck(folder)
    got = jobs.daily_totals_job(spark, folder).toPandas()
    expected = con.execute(features_sql.DAILY_TOTALS_SQL).df()
    expected["date"] = pd.to_datetime(expected["date"]).dt.date
    assert_same_rows(got, expected)
    parts = jobs.time_parts_job(spark, folder).toPandas()
    expected = con.execute(features_sql.TIME_PARTS_SQL).df()
    expected["date"] = pd.to_datetime(expected["date"]).dt.date
    assert_same_rows(parts, expected)


def test_profile_does_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from cardwise.plans.tables import read_labeled
    tx = read_labeled(spark, folder)
    a = feat.card_features(tx).toPandas()
    b = feat.card_features(tx.repartition(7, "merchant_id")).toPandas()
    assert_same_rows(a, b)


def test_many_rows_at_one_time_are_written_by_many_tasks(spark):
    # invented rows: one card with 5,000 rows at one time, one before, one after and 30 without a time
    one = "timestamp_ntz'2024-01-01 10:00:00'"
    when = f"CASE WHEN id = 0 THEN {one} - interval 7 minutes WHEN id = 1 THEN {one} + interval 90 seconds WHEN id > 31 THEN {one} END"
    tx = spark.range(5_032).selectExpr("'a' AS card_number", f"{when} AS transaction_timestamp", "CAST(id % 2 AS TINYINT) AS target")
    gaps = feat.transaction_gaps(tx, same_time_rows=100).withColumn("task", F.spark_partition_id())
    with_aqe = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = gaps.toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_aqe)
    assert len(rows) == 5_032 and rows["time_diff_mins"].isna().sum() == 31
    assert sorted(rows["time_diff_mins"].dropna())[-3:] == [0, 1, 7]
    assert rows[rows["time_diff_mins"] == 0]["task"].nunique() > 4


def test_transaction_gaps_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from cardwise.plans.tables import read_labeled
    tx = read_labeled(spark, folder)
    got = feat.transaction_gaps(tx).toPandas()
    rows = tx.select("card_number", "transaction_timestamp").toPandas()
    expected_sum, expected_n = {}, {}
    for card, part in rows.groupby(rows["card_number"].fillna("\0null"), dropna=False):
        times = part["transaction_timestamp"].dropna().sort_values().tolist()
        gaps = [int((b - a).total_seconds() // 60) for a, b in zip(times, times[1:])]
        expected_sum[card], expected_n[card] = sum(gaps), len(gaps)
    got["key"] = got["card_number"].fillna("\0null")
    per = got.groupby("key")["time_diff_mins"].agg(["sum", "count"])
    assert len(got) == len(rows)
    for card in expected_sum:
        assert per.loc[card, "sum"] == expected_sum[card]
        assert per.loc[card, "count"] == expected_n[card]


def test_approx_merchants_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    from cardwise.plans.tables import read_labeled
    tx = read_labeled(spark, folder)
    exact = feat.distinct_counts(tx).select("card_number", "merchant_nunique")
    est = feat.approx_merchant_nunique(tx)
    both = exact.join(est, exact.card_number.eqNullSafe(est.card_number)).select(
        (F.abs(F.col("merchant_estimate") - F.col("merchant_nunique")) / F.col("merchant_nunique")).alias("e"))
    worst, mean = both.agg(F.max("e"), F.avg("e")).first()
    assert worst <= 0.10 and mean <= 0.03


def test_required_column_list():
    assert len(REQUIRED_COLUMNS) == 10


def test_composed_operators_equal_the_fused_profile(spark, data_root):
    from cardwise.plans.tables import read_labeled

    tx = feat.normalize_keys(read_labeled(spark, os.path.join(data_root, "odd")))
    main = (feat.card_label(tx)
            .join(feat.amount_stats(tx), "card_number", "full")
            .join(feat.distinct_counts(tx), "card_number", "full")
            .join(feat.category_share(tx), "card_number", "full")
            .join(feat.night_share(tx), "card_number", "full")
            .join(feat.recurring_share(tx), "card_number", "full")
            .join(feat.mean_gap(tx), "card_number", "full"))
    # the equi-joins above drop the null card; compare the named cards only
    main = main.filter(F.col("card_number").isNotNull())
    composed = feat.fill_missing(feat.ratio_features(
        feat.join_card_stats(main, feat.daily_stats(feat.daily_totals(tx)))))
    composed = composed.select(*[F.col(c).cast(t) for c, t in
                                 feat.card_features(tx).dtypes]).toPandas()
    fused = feat.card_features(tx).filter(F.col("card_number").isNotNull()).toPandas()
    assert_same_rows(composed[FEATURE_TABLE_COLUMNS], fused)


def test_places_follow_the_time_of_each_card(spark, data_root):
    from cardwise.plans import jobs

    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        got = jobs.order_transactions_job(spark, path)
        assert_same_rows(got.drop("place").toPandas(), jobs.labeled_transactions_job(spark, path).toPandas())
        times = {}
        for card, time, place in got.select("card_number", "transaction_timestamp", "place").collect():
            times.setdefault(card, {})[place] = (time is not None, time or dt.datetime.min)
        assert sum(len(t) for t in times.values()) == got.count()
        for t in times.values():
            assert sorted(t) == list(range(1, len(t) + 1)) and [t[i] for i in sorted(t)] == sorted(t.values())


def test_a_card_with_equal_times_lies_in_many_ranges(spark):
    rows = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, CAST(id AS STRING), 'busy') AS card", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS time", "id")
    got = number_in_order(rows, "card", ["time"])
    places = got.filter("card = 'busy'").agg(F.min("place"), F.max("place"), F.count_distinct("place")).first()
    assert tuple(places) == (1, 36_000, 36_000) and got.filter("card <> 'busy'").agg(F.max("place")).first()[0] == 1


def test_stored_card_tables_join_without_a_shuffle(spark, data_root):
    from cardwise.plans import jobs

    folder = os.path.join(data_root, "odd")
    joined = jobs.join_card_stats_job(spark, folder, buckets=4)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    got, features = joined.toPandas(), jobs.features_of(spark, folder)
    assert got.loc[got["card_number"].isna(), "max_daily_amount"].isna().all() and got["card_number"].isna().sum() == 1
    assert_same_rows(feat.fill_missing(joined).toPandas(), features.select(*joined.columns).toPandas())


def test_profile_invariants_on_odd_tables(spark, data_root):
    from cardwise.plans.tables import read_labeled

    f = feat.card_features(read_labeled(spark, os.path.join(data_root, "odd"))).toPandas()
    for share in ("mcc_7311_share", "night_tx_share", "recurring_share"):
        assert f[share].between(0, 1).all()
    assert (f["merchant_nunique"] <= f["tx_count"]).all() and (f["mcc_nunique"] <= f["tx_count"]).all()
    named = f[f["card_number"].notna()]
    assert (named["active_days"] <= named["tx_count"]).all()
    assert (named["max_tx_per_day"] <= named["tx_count"]).all()
    assert f["card_number"].is_unique and f["card_number"].isna().sum() <= 1
    assert f.drop(columns=["card_number"]).notna().all().all()


@pytest.mark.parametrize("minutes", [1, 60, 1440])
def test_gap_bucket_width_does_not_change_results(spark, data_root, minutes):
    from cardwise.plans.tables import read_labeled

    tx = read_labeled(spark, os.path.join(data_root, "odd"))
    a = feat.card_activity(tx, bucket_minutes=minutes).toPandas()
    b = feat.card_activity(tx).toPandas()
    assert_same_rows(a, b)


def test_bucket_merged_aggregates_equal_single_pass_aggregates(spark, data_root):
    from cardwise.plans.tables import read_labeled

    tx = read_labeled(spark, os.path.join(data_root, "odd"))
    columns = ["card_number", "target", "tx_count", "amount_sum", "amount_mean", "amount_max",
               "amount_std", "mcc_7311_share", "night_tx_share", "recurring_share"]
    single = feat.card_profile(tx).select(*columns).toPandas()
    merged = feat.card_rows_and_activity(tx).select(*columns).toPandas()
    assert_same_rows(merged, single)


def test_merchant_estimate_for_a_card_with_many_merchants(spark):
    # one invented card with 50,000 distinct merchants over 200,000 rows, plus nulls
    rows = (spark.range(200_000)
            .select(F.lit("BIG").alias("card_number"),
                    F.when(F.col("id") % 1000 == 0, F.lit(None))
                    .otherwise((F.col("id") % 50_000).cast("string")).alias("merchant_id")))
    est = feat.approx_merchant_nunique(rows).first()["merchant_estimate"]
    exact = feat.distinct_counts(rows.withColumn("mcc", F.lit("1"))).first()["merchant_nunique"]
    assert exact == 50_000 + 1 - 50  # ids that are multiples of 1000 all fall on the null
    assert abs(est - exact) / exact <= 0.03


def test_empty_merchant_id_counts_as_a_merchant(spark):
    rows = spark.createDataFrame([("1", ""), ("2", None), ("3", "m"), ("3", None)], "card_number string, merchant_id string")
    got = {r["card_number"]: r["merchant_estimate"] for r in feat.approx_merchant_nunique(rows).collect()}
    assert got == {"1": 1, "2": 1, "3": 2}


def test_stored_stages_of_two_folders_are_apart(spark):
    from cardwise.sources.storage import stage_path
    assert stage_path(spark, "model", "/a") != stage_path(spark, "model", "/b")
    assert stage_path(spark, "model", "/a") == stage_path(spark, "model", "/a/")
