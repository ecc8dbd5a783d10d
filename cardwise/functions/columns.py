"""Column names and scalar expressions shared by every card job.

All expressions here are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten transaction columns the feature job needs, in file order.
REQUIRED_COLUMNS = [
    "card_number", "transaction_timestamp", "transaction_amount_kzt",
    "mcc", "merchant_id", "channel", "country", "tokenized", "is_recurring", "bank_name",
]

CARD = "card_number"
TS = "transaction_timestamp"
AMOUNT = "transaction_amount_kzt"
LABEL = "target"

# The card profile: key, label and 18 numeric features, in output order.
FEATURE_TABLE_COLUMNS = [
    "card_number", "target", "tx_count", "amount_sum", "amount_mean", "amount_max",
    "amount_std", "merchant_nunique", "mcc_nunique", "mcc_7311_share", "night_tx_share",
    "recurring_share", "mean_time_diff_mins", "max_daily_amount", "mean_daily_amount",
    "max_tx_per_day", "daily_tx_count_std", "active_days", "mcc_diversity_index",
    "spend_velocity_per_active_day",
]

# The two shares held out of the model (a leak and a near-constant).
HELD_OUT_FEATURES = ["mcc_7311_share", "recurring_share"]

# The 16 model inputs in training order.
MODEL_INPUTS = [c for c in FEATURE_TABLE_COLUMNS[2:] if c not in HELD_OUT_FEATURES]

# Defaults of the feature job.
HOME_COUNTRY = "Kazakhstan"
ONLINE_CHANNEL = "online"
WATCHED_CATEGORIES = ("7311",)  # advertising services
NIGHT_END_HOUR = 6

MICROS_PER_MINUTE = 60_000_000


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the calendar fields, so the session time zone and its daylight
    saving jumps never enter the arithmetic.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)  # decimal(8,6): seconds with fraction
    return (days * 86_400_000_000
            + F.hour(c).cast("long") * 3_600_000_000
            + F.minute(c).cast("long") * MICROS_PER_MINUTE
            + (seconds * 1_000_000).cast("long"))


def whole_minutes_between(earlier_micros: Column, later_micros: Column) -> Column:
    """Whole minutes from one instant to a later one, truncated."""
    return F.floor((later_micros - earlier_micros) / F.lit(MICROS_PER_MINUTE)).cast("long")


def iso_weekday(ts: str | Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.weekday(c) + 1).cast("int")


def not_nan(x: str | Column) -> Column:
    """The value, with NaN turned into null so that min/max skip it."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(~F.isnan(c), c)


def share_of_rows(condition: Column) -> Column:
    """Rows where the condition is true, divided by all rows of the group."""
    return F.count_if(condition) / F.count(F.lit(1))


def distinct_with_null(x: str | Column) -> Column:
    """Exact number of distinct values, null counted as one more value."""
    c = F.col(x) if isinstance(x, str) else x
    return (F.count_distinct(c) + F.max(c.isNull().cast("long"))).cast("long")


# Stand-in instant for a null time: earlier than any real date, and small
# enough that doubling it cannot overflow a long.
_BEFORE_ANY_TIME = -(2 ** 60)


def label_order_key(ts: str = TS, label: str = LABEL) -> Column:
    """Per-row sortable long ``2 * instant + (1 - label)``: its minimum over a
    card's rows picks the earliest instant (a null time first) and, among
    equal instants, label 1."""
    instant = F.coalesce(epoch_micros(ts), F.lit(_BEFORE_ANY_TIME))
    return instant * 2 + (1 - F.col(label).cast("long"))


def label_from_key(min_key: Column) -> Column:
    """The label encoded in the minimum of label_order_key."""
    return (1 - F.pmod(min_key, F.lit(2))).cast("byte")


def earliest_label(ts: str = TS, label: str = LABEL) -> Column:
    """Label of the earliest row: null time first, business wins a tie.

    A fixed-width long key keeps the aggregate on the hash-based path.
    """
    return label_from_key(F.min(label_order_key(ts, label)))


def format_percent(p: str | Column) -> Column:
    """A probability shown as a percent with two decimals, for example 12.34%."""
    c = F.col(p) if isinstance(p, str) else p
    return F.format_string("%.2f%%", c * 100)
