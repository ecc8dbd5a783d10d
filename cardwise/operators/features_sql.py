"""Plain DuckDB SQL stating what the feature operators return.

Each constant is a complete query over the views ``business_transactions``
and ``consumer_transactions``. They are written the direct way (one window
over each card, plain joins) and serve as independent statements of the
results that the Spark operators compute with their skew-safe plans.
"""

_LABELED = """
WITH tx AS (
    SELECT card_number, transaction_timestamp, transaction_amount_kzt, mcc, merchant_id,
           channel, country, tokenized, is_recurring, bank_name, CAST(1 AS TINYINT) AS target
    FROM business_transactions
    UNION ALL
    SELECT card_number, transaction_timestamp, transaction_amount_kzt, mcc, merchant_id,
           channel, country, tokenized, is_recurring, bank_name, CAST(0 AS TINYINT) AS target
    FROM consumer_transactions
)"""

_CARD_CTES = _LABELED + """,
ranked AS (
    SELECT card_number, target,
           rank() OVER (PARTITION BY card_number ORDER BY transaction_timestamp ASC NULLS FIRST) AS r
    FROM tx
),
lab AS (SELECT card_number, CAST(max(target) AS TINYINT) AS target FROM ranked WHERE r = 1 GROUP BY card_number),
main AS (
    SELECT card_number,
           CAST(count(*) AS BIGINT) AS tx_count,
           coalesce(sum(transaction_amount_kzt), 0) AS amount_sum,
           avg(transaction_amount_kzt) AS amount_mean,
           max(transaction_amount_kzt) FILTER (WHERE NOT isnan(transaction_amount_kzt)) AS amount_max,
           stddev_samp(transaction_amount_kzt) AS amount_std,
           CAST(count(DISTINCT merchant_id) + max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS merchant_nunique,
           CAST(count(DISTINCT mcc) + max(CASE WHEN mcc IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS mcc_nunique,
           count(*) FILTER (WHERE mcc IN ('7311')) / count(*) AS mcc_7311_share,
           count(*) FILTER (WHERE hour(transaction_timestamp) < 6) / count(*) AS night_tx_share,
           count(*) FILTER (WHERE is_recurring) / count(*) AS recurring_share
    FROM tx GROUP BY card_number
),
gaps AS (
    SELECT card_number,
           date_sub('minute', lag(transaction_timestamp) OVER (
               PARTITION BY card_number ORDER BY transaction_timestamp), transaction_timestamp) AS gap
    FROM tx WHERE transaction_timestamp IS NOT NULL
),
gap_stats AS (SELECT card_number, avg(gap) AS mean_time_diff_mins FROM gaps GROUP BY card_number),
daily AS (
    SELECT card_number, CAST(transaction_timestamp AS DATE) AS date,
           coalesce(sum(transaction_amount_kzt), 0) AS daily_amount,
           CAST(count(*) AS BIGINT) AS daily_tx_count
    FROM tx GROUP BY card_number, CAST(transaction_timestamp AS DATE)
),
dstats AS (
    SELECT card_number,
           max(daily_amount) FILTER (WHERE NOT isnan(daily_amount)) AS max_daily_amount,
           avg(daily_amount) AS mean_daily_amount,
           CAST(max(daily_tx_count) AS BIGINT) AS max_tx_per_day,
           CASE WHEN count(*) >= 2 THEN sqrt(
               CAST(count(*) * sum(CAST(daily_tx_count AS HUGEINT) * daily_tx_count)
                    - sum(CAST(daily_tx_count AS HUGEINT)) * sum(CAST(daily_tx_count AS HUGEINT)) AS DOUBLE)
               / CAST(count(*) * (count(*) - 1) AS DOUBLE)) END AS daily_tx_count_std,
           CAST(count(*) AS BIGINT) AS active_days
    FROM daily GROUP BY card_number
)"""

LABELED_TRANSACTIONS_SQL = _LABELED + "\nSELECT * FROM tx"

TIME_PARTS_SQL = _LABELED + """
SELECT card_number, transaction_timestamp, target,
       CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
       CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday,
       CAST(transaction_timestamp AS DATE) AS date
FROM tx"""

TRANSACTION_FLAGS_SQL = _LABELED + """
SELECT card_number, transaction_timestamp, target, country, channel,
       country <> 'Kazakhstan' AS is_foreign, channel = 'online' AS is_online
FROM tx"""

SOURCE_TOTALS_SQL = """
WITH s AS (
    SELECT 'business' AS source, CAST(1 AS TINYINT) AS target, * FROM business_transactions
    UNION ALL
    SELECT 'consumer', CAST(0 AS TINYINT), * FROM consumer_transactions
)
SELECT source, target, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT card_number) + max(CASE WHEN card_number IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cards,
       CAST(count(*) FILTER (WHERE card_number IS NULL) AS BIGINT) AS null_card_rows,
       coalesce(sum(transaction_amount_kzt) FILTER (WHERE NOT isnan(transaction_amount_kzt)), 0) AS amount_sum,
       CAST(count(*) FILTER (WHERE isnan(transaction_amount_kzt)) AS BIGINT) AS nan_amount_rows,
       CAST(count(*) FILTER (WHERE transaction_amount_kzt IS NULL) AS BIGINT) AS null_amount_rows
FROM s GROUP BY source, target"""

AMOUNT_STATS_SQL = _CARD_CTES + """
SELECT card_number, tx_count, amount_sum, amount_mean, amount_max, amount_std FROM main"""

DISTINCT_COUNTS_SQL = _CARD_CTES + """
SELECT card_number, merchant_nunique, mcc_nunique FROM main"""

CATEGORY_SHARE_SQL = _CARD_CTES + "\nSELECT card_number, mcc_7311_share FROM main"

NIGHT_SHARE_SQL = _CARD_CTES + "\nSELECT card_number, night_tx_share FROM main"

RECURRING_SHARE_SQL = _CARD_CTES + "\nSELECT card_number, recurring_share FROM main"

CARD_LABEL_SQL = _CARD_CTES + "\nSELECT card_number, target FROM lab"

MEAN_GAP_SQL = _CARD_CTES + """
SELECT m.card_number, g.mean_time_diff_mins
FROM main m LEFT JOIN gap_stats g ON m.card_number IS NOT DISTINCT FROM g.card_number"""

DAILY_TOTALS_SQL = _CARD_CTES + "\nSELECT * FROM daily"

DAILY_STATS_SQL = _CARD_CTES + "\nSELECT * FROM dstats"

CARD_COUNT_SQL = _CARD_CTES + "\nSELECT CAST(count(*) AS BIGINT) AS n_cards FROM main"

LABEL_CONFLICTS_SQL = _CARD_CTES + """
SELECT t.card_number, CAST(count(*) FILTER (WHERE t.target = 1) AS BIGINT) AS business_rows,
       CAST(count(*) FILTER (WHERE t.target = 0) AS BIGINT) AS consumer_rows,
       any_value(l.target) AS target
FROM tx t JOIN lab l ON t.card_number IS NOT DISTINCT FROM l.card_number
GROUP BY t.card_number
HAVING count(*) FILTER (WHERE t.target = 1) > 0 AND count(*) FILTER (WHERE t.target = 0) > 0"""

_FEATURES_BODY = _CARD_CTES + """,
joined AS (
    SELECT m.*, l.target,
           CASE WHEN m.card_number IS NULL THEN NULL ELSE d.max_daily_amount END AS max_daily_amount,
           CASE WHEN m.card_number IS NULL THEN NULL ELSE d.mean_daily_amount END AS mean_daily_amount,
           CASE WHEN m.card_number IS NULL THEN NULL ELSE d.max_tx_per_day END AS max_tx_per_day,
           CASE WHEN m.card_number IS NULL THEN NULL ELSE d.daily_tx_count_std END AS daily_tx_count_std,
           CASE WHEN m.card_number IS NULL THEN NULL ELSE d.active_days END AS active_days,
           g.mean_time_diff_mins
    FROM main m
    JOIN lab l ON m.card_number IS NOT DISTINCT FROM l.card_number
    LEFT JOIN dstats d ON m.card_number IS NOT DISTINCT FROM d.card_number
    LEFT JOIN gap_stats g ON m.card_number IS NOT DISTINCT FROM g.card_number
),
features AS (
    SELECT card_number, target,
           coalesce(tx_count, 0) AS tx_count,
           coalesce(CASE WHEN isnan(amount_sum) THEN 0 ELSE amount_sum END, 0) AS amount_sum,
           coalesce(CASE WHEN isnan(amount_mean) THEN 0 ELSE amount_mean END, 0) AS amount_mean,
           coalesce(CASE WHEN isnan(amount_max) THEN 0 ELSE amount_max END, 0) AS amount_max,
           coalesce(CASE WHEN isnan(amount_std) THEN 0 ELSE amount_std END, 0) AS amount_std,
           coalesce(merchant_nunique, 0) AS merchant_nunique,
           coalesce(mcc_nunique, 0) AS mcc_nunique,
           coalesce(mcc_7311_share, 0) AS mcc_7311_share,
           coalesce(night_tx_share, 0) AS night_tx_share,
           coalesce(recurring_share, 0) AS recurring_share,
           coalesce(mean_time_diff_mins, 0) AS mean_time_diff_mins,
           coalesce(CASE WHEN isnan(max_daily_amount) THEN 0 ELSE max_daily_amount END, 0) AS max_daily_amount,
           coalesce(CASE WHEN isnan(mean_daily_amount) THEN 0 ELSE mean_daily_amount END, 0) AS mean_daily_amount,
           coalesce(max_tx_per_day, 0) AS max_tx_per_day,
           coalesce(daily_tx_count_std, 0) AS daily_tx_count_std,
           coalesce(active_days, 0) AS active_days,
           coalesce(mcc_nunique / tx_count, 0) AS mcc_diversity_index,
           coalesce(CASE WHEN isnan(amount_sum / active_days) THEN 0 ELSE amount_sum / active_days END, 0)
               AS spend_velocity_per_active_day
    FROM joined
)"""

CARD_FEATURES_SQL = _FEATURES_BODY + "\nSELECT * FROM features"

DESIGN_MATRIX_SQL = _FEATURES_BODY + """
SELECT card_number, target, tx_count, amount_sum, amount_mean, amount_max, amount_std,
       merchant_nunique, mcc_nunique, night_tx_share, mean_time_diff_mins, max_daily_amount,
       mean_daily_amount, max_tx_per_day, daily_tx_count_std, active_days, mcc_diversity_index,
       spend_velocity_per_active_day
FROM features"""

# Presence and type of the ten required columns in each file, in Spark's type names.
SOURCE_SCHEMA_CHECK_SQL = """
WITH required(column_name, pos) AS (
    VALUES ('card_number', 1), ('transaction_timestamp', 2), ('transaction_amount_kzt', 3), ('mcc', 4),
           ('merchant_id', 5), ('channel', 6), ('country', 7), ('tokenized', 8), ('is_recurring', 9),
           ('bank_name', 10)
),
found AS (
    SELECT 'business' AS source, column_name, column_type FROM (DESCRIBE business_transactions)
    UNION ALL
    SELECT 'consumer', column_name, column_type FROM (DESCRIBE consumer_transactions)
),
sources(source) AS (VALUES ('business'), ('consumer'))
SELECT s.source, r.column_name, f.column_name IS NOT NULL AS present,
       CASE f.column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'INTEGER' THEN 'int' ELSE lower(f.column_type) END AS data_type
FROM sources s CROSS JOIN required r
LEFT JOIN found f ON f.source = s.source AND f.column_name = r.column_name"""

# Per file and text column: rows, nulls, padded values, distinct values and
# distinct values that equal another one after trimming and lower-casing.
SOURCE_QUALITY_SQL = """
WITH long AS (
    SELECT 'business' AS source, column_name, value
    FROM (UNPIVOT (SELECT card_number, mcc, merchant_id, channel, country, bank_name FROM business_transactions)
          ON card_number, mcc, merchant_id, channel, country, bank_name
          INTO NAME column_name VALUE value) 
    UNION ALL
    SELECT 'consumer', column_name, value
    FROM (UNPIVOT (SELECT card_number, mcc, merchant_id, channel, country, bank_name FROM consumer_transactions)
          ON card_number, mcc, merchant_id, channel, country, bank_name
          INTO NAME column_name VALUE value)
),
counted AS (
    SELECT source, column_name, count(*) AS non_null, count(DISTINCT value) AS distinct_values,
           count(*) FILTER (WHERE value <> trim(value)) AS padded_rows
    FROM long GROUP BY source, column_name
),
spellings AS (
    SELECT source, column_name, lower(trim(value)) AS normal, count(DISTINCT value) AS k
    FROM long GROUP BY source, column_name, lower(trim(value))
),
variants AS (
    SELECT source, column_name, sum(CASE WHEN k > 1 THEN k ELSE 0 END) AS variant_values
    FROM spellings GROUP BY source, column_name
),
sizes AS (
    SELECT 'business' AS source, count(*) AS rows FROM business_transactions
    UNION ALL SELECT 'consumer', count(*) FROM consumer_transactions
),
names(column_name) AS (VALUES ('card_number'), ('mcc'), ('merchant_id'), ('channel'), ('country'), ('bank_name'))
SELECT z.source, n.column_name, CAST(z.rows AS BIGINT) AS rows,
       CAST(z.rows - coalesce(c.non_null, 0) AS BIGINT) AS null_rows,
       CAST(coalesce(c.padded_rows, 0) AS BIGINT) AS padded_rows,
       CAST(coalesce(c.distinct_values, 0) AS BIGINT) AS distinct_values,
       CAST(coalesce(v.variant_values, 0) AS BIGINT) AS variant_values
FROM sizes z CROSS JOIN names n
LEFT JOIN counted c ON c.source = z.source AND c.column_name = n.column_name
LEFT JOIN variants v ON v.source = z.source AND v.column_name = n.column_name"""

# Whole minutes since the card's previous timed row, for every row; null-time
# rows and each card's first timed row get null.
TRANSACTION_GAPS_SQL = _LABELED + """
SELECT card_number, transaction_timestamp, target,
       CASE WHEN transaction_timestamp IS NOT NULL THEN
           date_sub('minute', lag(transaction_timestamp) OVER (
               PARTITION BY card_number ORDER BY transaction_timestamp ASC NULLS FIRST),
               transaction_timestamp) END AS time_diff_mins
FROM tx"""
