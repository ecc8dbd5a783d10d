"""Plain DuckDB SQL stating what the saved-model jobs return.

The queries run over the views ``business_transactions``,
``consumer_transactions``, ``model_nodes`` and ``model_info``. Scoring walks
each card down every tree with a recursive query: one step per tree level,
going to left_child when the card's value is <= the threshold. A margin adds
the leaf values left to right in tree order, as the Spark jobs do, so cards
rounded to 6 decimals rank alike in both.
"""

from cardwise.functions.columns import MODEL_INPUTS
from cardwise.operators.features_sql import _FEATURES_BODY

_INPUT_LIST = ", ".join(MODEL_INPUTS)
_INPUTS_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_INPUTS)

_SCORED = _FEATURES_BODY.replace("WITH tx AS", "WITH RECURSIVE tx AS", 1) + f""",
f AS (SELECT row_number() OVER () AS cid, * FROM features),
wide AS (SELECT cid, {_INPUTS_AS_DOUBLE} FROM f),
long AS (UNPIVOT wide ON {_INPUT_LIST} INTO NAME feature VALUE value),
nodes AS (SELECT DISTINCT * FROM model_nodes),
walk AS (
    SELECT f.cid, t.tree, 0 AS node FROM f CROSS JOIN (SELECT DISTINCT tree FROM nodes) t
    UNION ALL
    SELECT w.cid, w.tree,
           CASE WHEN l.value <= n.threshold THEN n.left_child ELSE n.right_child END
    FROM walk w
    JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NOT NULL
    JOIN long l ON l.cid = w.cid AND l.feature = n.feature
),
leaf_sum AS (
    SELECT w.cid, list_reduce(list(coalesce(n.value, 0) ORDER BY w.tree), lambda a, b: a + b) AS s
    FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NULL
    GROUP BY w.cid
),
scored AS (
    SELECT f.card_number, f.target,
           (SELECT init_score FROM model_info) + coalesce(ls.s, 0) AS margin
    FROM f LEFT JOIN leaf_sum ls ON ls.cid = f.cid
)"""

SCORE_CARDS_SQL = _SCORED + """
SELECT card_number, target, margin, 1 / (1 + exp(-margin)) AS probability,
       printf('%.2f%%', 100 / (1 + exp(-margin))) AS probability_pct
FROM scored"""

CLASSIFY_CARDS_SQL = _SCORED + """,
prob AS (SELECT card_number, target, 1 / (1 + exp(-margin)) AS probability FROM scored)
SELECT card_number, target, probability,
       CAST(probability >= (SELECT best_threshold FROM model_info) AS TINYINT) AS predicted,
       CAST(probability >= (SELECT best_threshold FROM model_info) AS TINYINT) = target AS agrees
FROM prob"""

CONFUSION_MATRIX_SQL = _SCORED + """,
pred AS (SELECT target, 1 / (1 + exp(-margin)) >= (SELECT best_threshold FROM model_info) AS p FROM scored),
c AS (
    SELECT CAST(count(*) FILTER (WHERE p AND target = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE p AND target = 0) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE NOT p AND target = 0) AS BIGINT) AS tn,
           CAST(count(*) FILTER (WHERE NOT p AND target = 1) AS BIGINT) AS fn
    FROM pred
),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr"""

MODEL_AUC_SQL = _SCORED + """,
r AS (SELECT target, round(margin, 6) AS s FROM scored),
ranks AS (
    SELECT target, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS avg_rank
    FROM r
),
totals AS (SELECT count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg FROM r)
SELECT (sum(avg_rank) FILTER (WHERE target = 1) - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM ranks, totals GROUP BY n_pos, n_neg"""

SPLIT_IMPORTANCE_SQL = """
WITH names AS (SELECT unnest(feature_names) AS feature FROM model_info),
splits AS (SELECT DISTINCT tree, node, feature FROM model_nodes WHERE feature IS NOT NULL)
SELECT n.feature, CAST(count(s.node) AS BIGINT) AS importance
FROM names n LEFT JOIN splits s ON s.feature = n.feature
GROUP BY n.feature"""

TOP_FEATURES_SQL = """
WITH names AS (SELECT unnest(feature_names) AS feature FROM model_info),
splits AS (SELECT DISTINCT tree, node, feature FROM model_nodes WHERE feature IS NOT NULL),
imp AS (
    SELECT n.feature, CAST(count(s.node) AS BIGINT) AS importance
    FROM names n LEFT JOIN splits s ON s.feature = n.feature GROUP BY n.feature
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank, feature, importance
    FROM imp
)
SELECT rank, feature, importance FROM ranked WHERE rank <= 10"""

PR_CURVE_SQL = _SCORED + """,
r AS (SELECT target, round(margin, 6) AS s, 1 / (1 + exp(-margin)) AS prob FROM scored),
g AS (
    SELECT s, min(prob) AS threshold, count(*) FILTER (WHERE target = 1) AS pos,
           count(*) FILTER (WHERE target = 0) AS neg
    FROM r GROUP BY s
),
c AS (
    SELECT threshold, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
           sum(pos) OVER () AS all_pos
    FROM g
),
pr AS (SELECT threshold, tp / (tp + fp) AS precision, tp / all_pos AS recall FROM c)
SELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM pr"""

BEST_F1_THRESHOLD_SQL = PR_CURVE_SQL + "\nORDER BY f1 DESC, threshold ASC LIMIT 1"

_STAGED = _SCORED + """,
leaves AS (
    SELECT w.cid, w.tree, coalesce(n.value, 0) AS v
    FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NULL
),
tree_order AS (SELECT tree, row_number() OVER (ORDER BY tree) AS r FROM (SELECT DISTINCT tree FROM nodes)),
per_tree AS (
    SELECT f.cid, f.target, t.r, coalesce(l.v, 0) AS v
    FROM f CROSS JOIN tree_order t LEFT JOIN leaves l ON l.cid = f.cid AND l.tree = t.tree
),
acc(cid, target, r, s) AS (
    SELECT cid, target, r, v FROM per_tree WHERE r = 1
    UNION ALL
    SELECT a.cid, a.target, a.r + 1, a.s + p.v
    FROM acc a JOIN per_tree p ON p.cid = a.cid AND p.r = a.r + 1
),
cumulative AS (
    SELECT r AS round, target, round((SELECT init_score FROM model_info) + s, 6) AS s FROM acc
),
ranks AS (
    SELECT round, target,
           rank() OVER (PARTITION BY round ORDER BY s) + (count(*) OVER (PARTITION BY round, s) - 1) / 2.0 AS ar
    FROM cumulative
),
totals AS (
    SELECT round, count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg
    FROM cumulative GROUP BY round
),
staged AS (
    SELECT CAST(round AS INTEGER) AS round,
           (sum(ar) FILTER (WHERE target = 1) - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) AS auc
    FROM ranks JOIN totals USING (round) GROUP BY round, n_pos, n_neg
)"""

STAGED_AUC_SQL = _STAGED + "\nSELECT round, auc FROM staged"

EARLY_STOPPING_ROUND_SQL = _STAGED + """,
running AS (SELECT round, auc, max(auc) OVER (ORDER BY round ROWS UNBOUNDED PRECEDING) AS best FROM staged),
with_best AS (
    SELECT round, best,
           min(CASE WHEN auc = best THEN round END) OVER (PARTITION BY best) AS best_round
    FROM running
),
stop AS (SELECT coalesce(min(round) FILTER (WHERE round - best_round >= 50), max(round)) AS stopped FROM with_best)
SELECT CAST(best_round AS INTEGER) AS best_round, best AS best_auc, CAST(round AS INTEGER) AS stopped_round
FROM with_best, stop WHERE round = stopped"""

_PROFILE_FEATURES = ["tx_count", "amount_sum", "amount_mean", "amount_max", "amount_std",
                     "merchant_nunique", "mcc_nunique", "mcc_7311_share", "night_tx_share",
                     "recurring_share", "mean_time_diff_mins", "max_daily_amount", "mean_daily_amount",
                     "max_tx_per_day", "daily_tx_count_std", "active_days", "mcc_diversity_index",
                     "spend_velocity_per_active_day"]

FEATURE_AUC_SQL = _FEATURES_BODY + f""",
wide AS (SELECT target, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _PROFILE_FEATURES)} FROM features),
long AS (UNPIVOT wide ON {", ".join(_PROFILE_FEATURES)} INTO NAME feature VALUE value),
r AS (SELECT feature, target, round(value, 6) AS s FROM long),
ranks AS (
    SELECT feature, target,
           rank() OVER (PARTITION BY feature ORDER BY s)
           + (count(*) OVER (PARTITION BY feature, s) - 1) / 2.0 AS ar
    FROM r
),
totals AS (
    SELECT feature, count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg
    FROM r GROUP BY feature
)
SELECT feature, (sum(ar) FILTER (WHERE target = 1) - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) AS auc,
       feature IN ({", ".join(f"'{c}'" for c in MODEL_INPUTS)}) AS in_model
FROM ranks JOIN totals USING (feature) GROUP BY feature, n_pos, n_neg"""

MODEL_ROUNDTRIP_SQL = "SELECT DISTINCT tree, node, feature, threshold, left_child, right_child, value, cover FROM model_nodes"

# Best regularised first split per model input: L1 = L2 = 10, rate 0.03, 20 cards a side.
ROOT_SPLIT_SEARCH_SQL = _FEATURES_BODY + f""",
wide AS (SELECT target, {_INPUTS_AS_DOUBLE} FROM features),
long AS (UNPIVOT wide ON {_INPUT_LIST} INTO NAME feature VALUE value),
cnt AS (
    SELECT feature, value, count(*) FILTER (WHERE target = 1) AS pos, count(*) AS n
    FROM long GROUP BY feature, value
),
tot AS (SELECT feature, sum(pos) AS p_all, sum(n) AS n_all FROM cnt GROUP BY feature),
cum AS (
    SELECT c.feature, c.value,
           sum(c.pos) OVER (PARTITION BY c.feature ORDER BY c.value ROWS UNBOUNDED PRECEDING) AS lp,
           sum(c.n) OVER (PARTITION BY c.feature ORDER BY c.value ROWS UNBOUNDED PRECEDING) AS ln,
           t.p_all, t.n_all, t.p_all / t.n_all AS m
    FROM cnt c JOIN tot t USING (feature)
),
sums AS (
    SELECT feature, value, ln, n_all - ln AS rn,
           ln * m - lp AS gl, ln * m * (1 - m) AS hl,
           n_all * m - p_all AS ga, n_all * m * (1 - m) AS ha
    FROM cum
),
soft AS (
    SELECT *, sign(gl) * greatest(abs(gl) - 10, 0) AS tl,
              sign(ga - gl) * greatest(abs(ga - gl) - 10, 0) AS tr,
              sign(ga) * greatest(abs(ga) - 10, 0) AS ta
    FROM sums
),
cand AS (
    SELECT feature, value AS threshold,
           tl * tl / (hl + 10) + tr * tr / (ha - hl + 10) - ta * ta / (ha + 10) AS gain,
           CAST(ln AS BIGINT) AS left_count, CAST(rn AS BIGINT) AS right_count,
           -0.03 * tl / (hl + 10) AS left_value, -0.03 * tr / (ha - hl + 10) AS right_value
    FROM soft WHERE ln >= 20 AND rn >= 20
),
best AS (
    SELECT * FROM cand WHERE gain > 0
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold ASC) = 1
)
SELECT t.feature, b.threshold, b.gain, b.left_count, b.right_count, b.left_value, b.right_value
FROM tot t LEFT JOIN best b USING (feature)"""
