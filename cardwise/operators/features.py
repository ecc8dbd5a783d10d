"""Per-transaction and per-card operators of the card profile.

Every per-card aggregate is partial-aggregate friendly (counts, sums, extrema,
moments, distinct counts), so a placeholder card holding a large share of all
rows is pre-aggregated map-side before any shuffle. The only work that needs
rows in time order (the gaps between consecutive transactions) is split into
(card, date, time slot) buckets: rows are ordered inside a bucket, and the gaps
across buckets come from a small table of one row per bucket. The bucket width
(BUCKET_MINUTES) bounds the rows one window task sorts for a very busy card. No task ever
holds all rows of one card.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.columns import (
    AMOUNT, CARD, FEATURE_TABLE_COLUMNS, HOME_COUNTRY, LABEL, NIGHT_END_HOUR, ONLINE_CHANNEL, TS,
    WATCHED_CATEGORIES, distinct_with_null, earliest_label, epoch_micros, iso_weekday,
    label_from_key, label_order_key, not_nan, share_of_rows, whole_minutes_between,
)
from cardwise.operators.ordering import number_in_order

DAILY_COLUMNS = ["max_daily_amount", "mean_daily_amount", "max_tx_per_day",
                 "daily_tx_count_std", "active_days"]
RATIO_COLUMNS = ["mcc_diversity_index", "spend_velocity_per_active_day"]


# --------------------------------------------------------------------------- row level

def normalize_keys(tx: DataFrame) -> DataFrame:
    """Card, category and merchant as opaque string labels (no trimming or case change)."""
    return tx.withColumns({c: F.col(c).cast("string") for c in (CARD, "mcc", "merchant_id")})


def order_transactions(tx: DataFrame) -> DataFrame:
    """Every row with its place (1, 2, ...) among its card's rows in time order, null times first."""
    return number_in_order(tx, CARD, [TS])


def time_parts(tx: DataFrame) -> DataFrame:
    """Hour 0-23, ISO weekday and calendar date of each row, on the stored clock."""
    ts = F.col(TS)
    return tx.withColumns({"hour": F.hour(ts).cast("int"), "weekday": iso_weekday(ts),
                           "date": F.to_date(ts)})


def transaction_flags(tx: DataFrame, home: str = HOME_COUNTRY,
                      online: str = ONLINE_CHANNEL) -> DataFrame:
    """Foreign and online flags: exact, case-sensitive comparisons; null stays null."""
    return tx.withColumns({"is_foreign": F.col("country") != F.lit(home),
                           "is_online": F.col("channel") == F.lit(online)})


# Width of the time buckets in which consecutive rows of a card are ordered.
# Narrower buckets bound the rows one window task sorts for a very busy card;
# wider ones make the per-bucket table smaller for ordinary cards.
BUCKET_MINUTES = 60
UNTIMED_SLOTS = 256
# Rows of one card and time that one task writes; more are spread over other tasks.
SAME_TIME_ROWS = 10_000


def _with_buckets(tx: DataFrame, bucket_minutes: int = BUCKET_MINUTES, spread: str = AMOUNT) -> DataFrame:
    """Add the (date, slot) time bucket and the zone-free instant of each row.

    Rows without a time have no gap and need no order, so another column, by default the
    amount, spreads them over negative slots instead of one bucket per card.
    """
    ts = F.col(TS)
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    untimed = -1 - F.pmod(F.xxhash64(spread), F.lit(UNTIMED_SLOTS))
    return tx.withColumns({"date": F.to_date(ts),
                           "slot": F.coalesce(F.floor(minute_of_day / bucket_minutes), untimed).cast("int"),
                           "us": epoch_micros(ts)})


def _gaps_within_buckets(bucketed: DataFrame, card: Sequence[str] = (CARD,)) -> DataFrame:
    """Whole-minute gap to the previous row of the same card and time bucket."""
    w = Window.partitionBy(*card, "date", "slot").orderBy("us")
    return bucketed.withColumn("gap", whole_minutes_between(F.lag("us").over(w), F.col("us")))


def _bucket_table(with_gaps: DataFrame, with_rows: bool = False) -> DataFrame:
    """One row per (card, date, slot) with its first and last instant and gap sums.

    With ``with_rows``, also the mergeable row aggregates of the bucket
    (amount count, NaN-skipping maximum, population variance, label key and
    the three flag counts). Grouped on the same keys as the window before it,
    so it reuses that window's shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("amount"),
            F.min("us").alias("first_us"), F.max("us").alias("last_us"),
            F.sum("gap").alias("gap_sum"), F.count("gap").alias("gap_n")]
    if with_rows:
        aggs += [F.count(AMOUNT).alias("amt_n"), F.max(not_nan(AMOUNT)).alias("amt_max"),
                 F.var_pop(AMOUNT).alias("amt_var"), F.min("_label_key").alias("label_key"),
                 F.count_if("_mcc_hit").alias("mcc_hits"), F.count_if("_night").alias("night_hits"),
                 F.count_if("_recurring").alias("recurring_hits")]
    return with_gaps.groupBy(CARD, "date", "slot").agg(*aggs)


def _gaps_across_buckets(buckets: DataFrame, card: Sequence[str] = (CARD,)) -> DataFrame:
    """Gap from the last row of the card's previous bucket to the bucket's first row.

    A window over a card's buckets: at most one row per active hour, so even a
    placeholder card holding millions of rows has only a few thousand here.
    The buckets without a time sort first and carry no instant, so the first timed
    bucket gets no gap.
    """
    w = Window.partitionBy(*card).orderBy("date", "slot")
    return buckets.withColumn(
        "cross_gap", whole_minutes_between(F.lag("last_us").over(w), F.col("first_us")))


def transaction_gaps(tx: DataFrame, bucket_minutes: int = BUCKET_MINUTES,
                     same_time_rows: int = SAME_TIME_ROWS) -> DataFrame:
    """Whole minutes since the same card's previous transaction, for every row.

    Null for a card's first timed row and for rows without a time; equal times
    give 0 except for the one row that carries the gap from the earlier time.

    Rows that agree in card, time and label are counted before the shuffle, and only
    these counts are put in order. What exceeds same_time_rows rows of one time needs no
    order and is written by many tasks.
    """
    times = tx.groupBy(CARD, TS, LABEL).agg(F.count(F.lit(1)).alias("n"))
    # a key without nulls serves the window, the grouping and the join alike
    key = ["_ck", "_cn"]
    keyed = times.filter(F.col(TS).isNotNull()).withColumns(
        {"_ck": F.coalesce(F.col(CARD), F.lit("")), "_cn": F.col(CARD).isNull()})
    rows = _gaps_within_buckets(_with_buckets(keyed, bucket_minutes, "n"), key)
    buckets = rows.groupBy(*key, "date", "slot").agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))
    prev = _gaps_across_buckets(buckets, key).select(*key, "date", "slot", F.col("cross_gap").alias("_bucket_gap"))
    ordered = rows.join(prev, [*key, "date", "slot"], "left").select(
        CARD, TS, LABEL, F.coalesce("gap", "_bucket_gap").alias("gap"),
        F.explode(F.sequence(F.lit(1), F.least("n", F.lit(same_time_rows)))).alias("i"))
    first = F.when(F.col("i") == 1, F.col("gap")).otherwise(0)

    written = F.when(F.col(TS).isNull(), 0).otherwise(same_time_rows)
    rest = times.withColumn("n", F.col("n") - written).filter("n > 0")
    parts = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / same_time_rows))))
    size = F.least(F.lit(same_time_rows), F.col("n") - F.col("part") * same_time_rows)
    spread = parts.repartition(CARD, TS, "part").select(CARD, TS, LABEL, F.explode(F.sequence(F.lit(1), size)).alias("i"))
    no_gap = F.when(F.col(TS).isNotNull(), 0)
    return ordered.select(CARD, TS, LABEL, first.cast("long").alias("time_diff_mins")).unionByName(
        spread.select(CARD, TS, LABEL, no_gap.cast("long").alias("time_diff_mins")))


# --------------------------------------------------------------------------- day level

def daily_totals(tx: DataFrame) -> DataFrame:
    """Spend and row count per card and calendar date; idle days have no row.

    The sum of only null amounts is 0, and a NaN amount makes the day NaN.
    """
    return (tx.groupBy(CARD, F.to_date(TS).alias("date"))
            .agg(F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("daily_amount"),
                 F.count(F.lit(1)).alias("daily_tx_count")))


def exact_count_stddev(count: str) -> Column:
    """Sample standard deviation of integer counts, computed exactly.

    The sums of counts and of their squares are exact integers whatever the
    order of aggregation, so n * sum(c^2) - sum(c)^2 is exact and the result
    is rounded once: equal count patterns always give the same value, on
    every partitioning. Null with fewer than two counts.
    """
    c = F.col(count).cast("decimal(38,0)")
    n = F.count(F.lit(1)).cast("decimal(38,0)")
    numerator = (n * F.sum(c * c) - F.sum(c) * F.sum(c)).cast("double")
    denominator = (n * (n - 1)).cast("double")
    return F.when(n >= 2, F.sqrt(numerator / denominator))


def _daily_stat_columns(amount: str = "daily_amount", count: str = "daily_tx_count") -> list[Column]:
    return [
        F.max(not_nan(amount)).alias("max_daily_amount"),
        F.avg(amount).alias("mean_daily_amount"),
        F.max(count).cast("long").alias("max_tx_per_day"),
        exact_count_stddev(count).alias("daily_tx_count_std"),
        F.count(F.lit(1)).alias("active_days"),
    ]


def daily_stats(daily: DataFrame) -> DataFrame:
    """Per card: largest and mean daily spend, busiest day, spread of daily counts,
    active days (the null-date row included). No filling."""
    return daily.groupBy(CARD).agg(*_daily_stat_columns())


# --------------------------------------------------------------------------- card level

def _amount_columns() -> list[Column]:
    amt = F.col(AMOUNT)
    return [
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("amount_sum"),
        F.avg(amt).alias("amount_mean"),
        F.max(not_nan(amt)).alias("amount_max"),
        F.stddev_samp(amt).alias("amount_std"),
    ]


def amount_stats(tx: DataFrame) -> DataFrame:
    """Count, sum, mean, NaN-skipping maximum and sample deviation of the amounts."""
    return tx.groupBy(CARD).agg(*_amount_columns())


def _distinct_columns() -> list[Column]:
    return [distinct_with_null("merchant_id").alias("merchant_nunique"),
            distinct_with_null("mcc").alias("mcc_nunique")]


def distinct_counts(tx: DataFrame) -> DataFrame:
    """Exact distinct merchants and categories per card, null counted as a value.

    Spark dedupes (card, merchant) and (card, category) pairs map-side and
    shuffles on those pairs, so a hot card is spread over many tasks.
    """
    return tx.groupBy(CARD).agg(*_distinct_columns())


def approx_merchant_nunique(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct merchants per card, null counted as one.

    A DataSketches HLL sketch per card: small cards keep an exact list of
    hashed merchants, larger ones a fixed array of 2^lg_config_k registers
    (relative error about 1.04 / 2^(lg_config_k / 2), under 1% for 14). The
    sketches merge map-side, so cost does not grow with a card's merchants.
    """
    est = (F.hll_sketch_estimate(F.hll_sketch_agg(
        F.when(F.col("merchant_id").isNotNull(), F.xxhash64("merchant_id")), lg_config_k))
           + F.max(F.col("merchant_id").isNull().cast("long")))
    return tx.groupBy(CARD).agg(est.cast("long").alias("merchant_estimate"))


def _category_share(codes: Sequence[str]) -> Column:
    return share_of_rows(F.col("mcc").isin(list(codes)))


def _night_share(end_hour: int) -> Column:
    return share_of_rows(F.hour(TS) < F.lit(end_hour))


def _recurring_share() -> Column:
    return share_of_rows(F.col("is_recurring").cast("boolean"))


def category_share(tx: DataFrame, codes: Sequence[str] = WATCHED_CATEGORIES) -> DataFrame:
    """Share of a card's rows whose category is exactly one of the codes."""
    return tx.groupBy(CARD).agg(_category_share(codes).alias("mcc_7311_share"))


def night_share(tx: DataFrame, end_hour: int = NIGHT_END_HOUR) -> DataFrame:
    """Share of a card's rows stamped before end_hour on the stored clock."""
    return tx.groupBy(CARD).agg(_night_share(end_hour).alias("night_tx_share"))


def recurring_share(tx: DataFrame) -> DataFrame:
    """Share of a card's rows marked recurring; null and false count as not."""
    return tx.groupBy(CARD).agg(_recurring_share().alias("recurring_share"))


def card_label(tx: DataFrame) -> DataFrame:
    """Label of each card's earliest row (null time first; business wins a tie)."""
    return tx.groupBy(CARD).agg(earliest_label().alias(LABEL))


def label_conflicts(tx: DataFrame) -> DataFrame:
    """Cards with rows in both files, their row counts and the label they get."""
    return (tx.groupBy(CARD)
            .agg(F.count_if(F.col(LABEL) == 1).cast("long").alias("business_rows"),
                 F.count_if(F.col(LABEL) == 0).cast("long").alias("consumer_rows"),
                 earliest_label().alias(LABEL))
            .filter((F.col("business_rows") > 0) & (F.col("consumer_rows") > 0)))


def card_activity(tx: DataFrame, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Daily statistics and the mean gap per card, from the time-bucket table.

    Shuffles the rows once on (card, date, slot) and the bucket table once on
    the card; the window across buckets, the day-level and the card-level
    aggregates all reuse that second partitioning.
    """
    return _activity(tx.select(CARD, TS, AMOUNT), bucket_minutes)


def _activity(rows: DataFrame, bucket_minutes: int, with_rows: bool = False) -> DataFrame:
    buckets = _gaps_across_buckets(_bucket_table(_gaps_within_buckets(
        _with_buckets(rows, bucket_minutes)), with_rows))
    day_aggs = [
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("daily_amount"),
        F.sum("n").alias("daily_tx_count"),
        (F.coalesce(F.sum("gap_sum"), F.lit(0)) + F.coalesce(F.sum("cross_gap"), F.lit(0)))
        .alias("gap_sum"),
        (F.sum("gap_n") + F.count("cross_gap")).alias("gap_n"),
    ]
    card_aggs = [*_daily_stat_columns(),
                 F.try_divide(F.sum("gap_sum").cast("double"), F.sum("gap_n")).alias("mean_time_diff_mins")]
    if with_rows:
        # Chan et al.'s parallel variance: each bucket's squared deviations about
        # the card mean are its own plus n_b (mean_b - mean)^2. The card totals
        # come from a window over the card, on the partitioning already in place.
        whole = Window.partitionBy(CARD)
        card_mean = F.try_divide(F.sum("amount").over(whole), F.sum("amt_n").over(whole))
        bucket_mean = F.try_divide(F.col("amount"), F.col("amt_n"))
        buckets = buckets.withColumn(
            "amt_dev", F.col("amt_var") * F.col("amt_n")
            + F.col("amt_n") * (bucket_mean - card_mean) * (bucket_mean - card_mean))
        day_aggs += [F.sum("amount").alias("raw_amount"), F.sum("amt_n").alias("amt_n"),
                     F.max("amt_max").alias("amt_max"), F.sum("amt_dev").alias("amt_dev"),
                     F.min("label_key").alias("label_key"), F.sum("mcc_hits").alias("mcc_hits"),
                     F.sum("night_hits").alias("night_hits"),
                     F.sum("recurring_hits").alias("recurring_hits")]
        tx_count = F.sum("daily_tx_count")
        amt_n = F.sum("amt_n")
        card_aggs += [
            label_from_key(F.min("label_key")).alias(LABEL),
            tx_count.cast("long").alias("tx_count"),
            F.coalesce(F.sum("raw_amount"), F.lit(0.0)).alias("amount_sum"),
            F.try_divide(F.sum("raw_amount"), amt_n).alias("amount_mean"),
            F.max("amt_max").alias("amount_max"),
            F.when(amt_n >= 2, F.sqrt(F.try_divide(F.sum("amt_dev"), amt_n - 1))).alias("amount_std"),
            (F.sum("mcc_hits") / tx_count).alias("mcc_7311_share"),
            (F.sum("night_hits") / tx_count).alias("night_tx_share"),
            (F.sum("recurring_hits") / tx_count).alias("recurring_share"),
        ]
    days = buckets.groupBy(CARD, "date").agg(*day_aggs)
    return days.groupBy(CARD).agg(*card_aggs)


def card_rows_and_activity(tx: DataFrame, codes: Sequence[str] = WATCHED_CATEGORIES,
                           end_hour: int = NIGHT_END_HOUR,
                           bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """The row-level card aggregates (label, amounts, shares) together with the
    daily statistics and the mean gap, from one shuffle of the rows.

    The per-row flags the shares need are computed before the shuffle, so
    only a few narrow columns travel; every row aggregate merges from
    (card, date, slot) buckets to days to cards.
    """
    rows = tx.select(CARD, TS, AMOUNT,
                     label_order_key().alias("_label_key"),
                     F.col("mcc").isin(list(codes)).alias("_mcc_hit"),
                     (F.hour(TS) < F.lit(end_hour)).alias("_night"),
                     F.col("is_recurring").cast("boolean").alias("_recurring"))
    return _activity(rows, bucket_minutes, with_rows=True)


def mean_gap(tx: DataFrame) -> DataFrame:
    """Mean of the truncated whole-minute gaps between a card's timed rows."""
    return card_activity(tx).select(CARD, "mean_time_diff_mins")


def card_profile(tx: DataFrame, codes: Sequence[str] = WATCHED_CATEGORIES,
                 end_hour: int = NIGHT_END_HOUR) -> DataFrame:
    """The row-level card aggregates that merge map-side: label, amounts and
    the three shares, in one grouped pass."""
    return tx.groupBy(CARD).agg(
        earliest_label().alias(LABEL),
        *_amount_columns(),
        _category_share(codes).alias("mcc_7311_share"),
        _night_share(end_hour).alias("night_tx_share"),
        _recurring_share().alias("recurring_share"),
    )


def stitch_by_card(*parts: DataFrame) -> DataFrame:
    """Put per-card tables side by side, null card included.

    Stacks the parts and regroups them on the card: unlike an equi-join, the
    grouping keeps the null card as one group of its own.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = [c for part in parts for c in part.columns if c != CARD]
    return stacked.groupBy(CARD).agg(*[F.max(c).alias(c) for c in dict.fromkeys(columns)])


def card_aggregates(tx: DataFrame) -> DataFrame:
    """Label, amounts, distinct counts, shares and mean gap of every card; no daily statistics, nothing filled."""
    return stitch_by_card(card_rows_and_activity(tx).drop(*DAILY_COLUMNS), distinct_counts(tx)).select(
        *[c for c in FEATURE_TABLE_COLUMNS if c not in DAILY_COLUMNS + RATIO_COLUMNS])


def join_card_stats(main: DataFrame, daily: DataFrame) -> DataFrame:
    """Card aggregates with their daily statistics: a one-to-one left equi-join
    on the card, where a null card matches nothing."""
    return main.join(daily, CARD, "left")


def ratio_features(features: DataFrame) -> DataFrame:
    """Category diversity and spend per active day; division never raises."""
    return features.withColumns({
        "mcc_diversity_index": F.try_divide(F.col("mcc_nunique").cast("double"), F.col("tx_count")),
        "spend_velocity_per_active_day": F.try_divide(F.col("amount_sum"), F.col("active_days")),
    })


def fill_missing(df: DataFrame, value: float = 0) -> DataFrame:
    """Null and NaN become the value in every numeric column; keys are left alone."""
    return df.na.fill(value)


def card_features(tx: DataFrame, codes: Sequence[str] = WATCHED_CATEGORIES,
                  end_hour: int = NIGHT_END_HOUR) -> DataFrame:
    """Labeled transactions to one profile row per card (20 columns).

    Two grouped branches, each skew-safe: the time-bucket branch (one shuffle
    of narrow rows by (card, date, slot), carrying every mergeable row
    aggregate along with the daily statistics and gaps) and the exact distinct
    counts (deduped on (card, value) pairs); they are stitched per card.
    Keeping the distinct counts apart stops Spark from carrying every other
    aggregate buffer through its distinct-count expansion. Like a left join of the daily statistics on a
    non-null key, the null card gets 0 in the daily columns and in the spend per
    active day.
    """
    stitched = stitch_by_card(card_rows_and_activity(tx, codes, end_hour), distinct_counts(tx))
    masked = ratio_features(stitched).withColumns({
        c: F.when(F.col(CARD).isNotNull(), F.col(c))
        for c in DAILY_COLUMNS + ["spend_velocity_per_active_day"]})
    typed = masked.select(
        CARD, F.col(LABEL).cast("byte").alias(LABEL),
        *[F.col(c).cast("long").alias(c) if c in ("tx_count", "merchant_nunique", "mcc_nunique",
                                                  "max_tx_per_day", "active_days")
          else F.col(c).cast("double").alias(c) for c in FEATURE_TABLE_COLUMNS[2:]])
    return fill_missing(typed)


def card_count(tx: DataFrame) -> DataFrame:
    """Number of distinct cards, null counted as one card when present."""
    n = F.count_distinct(CARD) + F.coalesce(F.max(F.col(CARD).isNull().cast("long")), F.lit(0))
    return tx.agg(n.cast("long").alias("n_cards"))
