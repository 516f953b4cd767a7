"""Expected-result SQL (DuckDB dialect) for the preprocessing, training-input, metric and
analyst jobs."""

from payrisk.plans.features_sql import (ACCOUNT_AGGREGATES_BODY, DISTINCT_TRANSACTIONS,
                                        EVENT_TIME, MODES, PENDING_DISTINCT)

_HOLDOUT = "md5('42:' || CAST(TransactionId AS VARCHAR)) < '33333333'"
_E = "1e-6"

CLASSIFICATION_METRICS_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
t AS (SELECT FraudResult AS y, coalesce(CAST("Value" > 100000 AS INTEGER), 0) AS p FROM dt WHERE {_HOLDOUT}),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM t)
SELECT tp + fp + fn + tn AS n, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c
"""

CATEGORY_RISK_SUMMARY_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
tot AS (SELECT count(*) FILTER (WHERE FraudResult = 0) AS G, count(*) FILTER (WHERE FraudResult = 1) AS B FROM dt),
long AS (UNPIVOT (SELECT FraudResult, "Value" AS amt, CurrencyCode, ProductCategory, ChannelId FROM dt)
         ON CurrencyCode, ProductCategory, ChannelId INTO NAME "column" VALUE "value"),
g AS (SELECT "column", "value", count(*) AS transactions, count(*) FILTER (WHERE FraudResult = 1) AS frauds,
             count(*) FILTER (WHERE FraudResult = 0) AS goods, CAST(coalesce(sum(amt), 0) AS DOUBLE) AS value_sum
      FROM long GROUP BY 1, 2)
SELECT "column", "value", transactions, frauds,
       round_even(100.0 * frauds / transactions * 100, 0) / 100 AS fraud_pct,
       ln(((goods + {_E}) / (G + {_E})) / ((frauds + {_E}) / (B + {_E}))) AS woe, value_sum
FROM g, tot
"""

UNSEEN_CATEGORIES_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {PENDING_DISTINCT},
h AS (SELECT DISTINCT "column", "value" FROM (UNPIVOT (SELECT CurrencyCode, ProductCategory, ChannelId FROM dt)
      ON CurrencyCode, ProductCategory, ChannelId INTO NAME "column" VALUE "value")),
n AS (SELECT "column", "value", count(*) AS pending_rows FROM (
        UNPIVOT (SELECT CurrencyCode, ProductCategory, ChannelId FROM p)
        ON CurrencyCode, ProductCategory, ChannelId INTO NAME "column" VALUE "value") GROUP BY 1, 2)
SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM h WHERE h."column" = n."column" AND h."value" = n."value")
"""

_DUMMY_LEVELS = """
lv AS (SELECT feature, level FROM (
  SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level COLLATE "binary") AS r
  FROM (SELECT DISTINCT feature, level FROM (
    UNPIVOT (SELECT CurrencyCode, ProductCategory FROM dt) ON CurrencyCode, ProductCategory
    INTO NAME feature VALUE level))) WHERE r > 1)"""

TRAINING_MATRIX_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {_DUMMY_LEVELS},
num AS (SELECT TransactionId, FraudResult, f AS feature, v AS "value" FROM (
  UNPIVOT (SELECT TransactionId, FraudResult, coalesce(CAST(CountryCode AS DOUBLE), 0) AS CountryCode,
                  coalesce(Amount, 0) AS Amount, coalesce("Value", 0) AS "Value",
                  coalesce(CAST(PricingStrategy AS DOUBLE), 0) AS PricingStrategy FROM dt)
  ON CountryCode, Amount, "Value", PricingStrategy INTO NAME f VALUE v))
SELECT * FROM num
UNION ALL
SELECT dt.TransactionId, dt.FraudResult, lv.feature || '_' || lv.level AS feature,
       CAST(coalesce(CASE lv.feature WHEN 'CurrencyCode' THEN dt.CurrencyCode ELSE dt.ProductCategory END
                     = lv.level, false) AS DOUBLE) AS "value"
FROM dt CROSS JOIN lv
"""


def _scaled(cols: list[str], src: str) -> str:
    stats = ", ".join(f'avg("{c}") AS "m_{c}", stddev_pop("{c}") AS "s_{c}"' for c in cols)
    return f"s AS (SELECT {stats} FROM {src})"


def _scale_expr(c: str) -> str:
    return f'("{c}" - "m_{c}") / CASE WHEN "s_{c}" = 0 THEN 1 ELSE "s_{c}" END'


def _filled(cols: list[str], src: str, extra: str) -> str:
    meds = ", ".join(f'median("{c}") AS "med_{c}"' for c in cols)
    fills = ", ".join(f'CAST(coalesce("{c}", "med_{c}") AS DOUBLE) AS "{c}"' for c in cols)
    return (f"med AS (SELECT {meds} FROM {src}),\n"
            f"f AS (SELECT TransactionId, FraudResult, {extra}, {fills} FROM {src}, med)")


_MODE_FILL = """
m AS (SELECT f.* REPLACE (
        coalesce(CurrencyCode, (SELECT mode FROM modes WHERE feature = 'CurrencyCode')) AS CurrencyCode,
        coalesce(ProductCategory, (SELECT mode FROM modes WHERE feature = 'ProductCategory')) AS ProductCategory,
        coalesce(ChannelId, (SELECT mode FROM modes WHERE feature = 'ChannelId')) AS ChannelId) FROM f),
tot AS (SELECT count(*) FILTER (WHERE FraudResult = 0) AS G, count(*) FILTER (WHERE FraudResult = 1) AS B FROM m),
wg AS (SELECT feature, category,
              ln(((good + 1e-6) / (G + 1e-6)) / ((bad + 1e-6) / (B + 1e-6))) AS woe FROM (
         SELECT feature, category, count(*) FILTER (WHERE FraudResult = 0) AS good,
                count(*) FILTER (WHERE FraudResult = 1) AS bad FROM (
           UNPIVOT (SELECT FraudResult, ProductCategory, ChannelId FROM m) ON ProductCategory, ChannelId
           INTO NAME feature VALUE category) GROUP BY ALL), tot),
lv AS (SELECT DISTINCT CurrencyCode AS level FROM m WHERE CurrencyCode IS NOT NULL)"""


def _woe_lookup(c: str) -> str:
    return (f"coalesce((SELECT woe FROM wg WHERE feature = '{c}' AND category = m.{c}), "
            f"ln((G + 1e-6) / (B + 1e-6)))")


_CP_NUM = ["Amount", "Value", "CountryCode", "PricingStrategy"]

COLUMN_PREPROCESSOR_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {MODES},
{_filled(_CP_NUM, 'dt', 'CurrencyCode, ProductCategory, ChannelId')},
{_MODE_FILL},
{_scaled(_CP_NUM, 'm')}
""" + "\nUNION ALL\n".join(
    [f"SELECT TransactionId, FraudResult, '{c}' AS feature, {_scale_expr(c)} AS \"value\" FROM m, s"
     for c in _CP_NUM] +
    ["SELECT TransactionId, FraudResult, 'CurrencyCode_' || level AS feature, "
     "CAST(coalesce(CurrencyCode = level, false) AS DOUBLE) AS \"value\" FROM m CROSS JOIN lv"] +
    [f"SELECT TransactionId, FraudResult, '{c}' AS feature, {_woe_lookup(c)} AS \"value\" FROM m, tot"
     for c in ["ProductCategory", "ChannelId"]])

_CAL = ["transaction_hour", "transaction_day_of_week", "transaction_day_of_month", "transaction_month",
        "transaction_year"]
_AGG = ["Amount_sum_accountid", "Amount_mean_accountid", "Amount_std_accountid", "Value_sum_accountid",
        "Value_mean_accountid", "Value_std_accountid", "transaction_count_accountid"]
_PP_NUM = _CP_NUM + _CAL + _AGG

MODEL_READY_BASE = f"""
{DISTINCT_TRANSACTIONS},
parsed AS (SELECT *, {EVENT_TIME} AS ts FROM dt),
v AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
a AS ({ACCOUNT_AGGREGATES_BODY.format(src='v')}),
base AS (
  SELECT v.TransactionId, v.FraudResult, v.CustomerId, v.CurrencyCode, v.ProductCategory, v.ChannelId,
         v.Amount, v."Value", v.CountryCode, v.PricingStrategy,
         hour(timezone('UTC', ts)) AS transaction_hour, isodow(timezone('UTC', ts)) - 1 AS transaction_day_of_week,
         day(timezone('UTC', ts)) AS transaction_day_of_month, month(timezone('UTC', ts)) AS transaction_month,
         year(timezone('UTC', ts)) AS transaction_year, a.* EXCLUDE (AccountId)
  FROM v LEFT JOIN a ON v.AccountId = a.AccountId)"""


PREPROCESS_LONG_SQL = f"""
WITH {MODEL_READY_BASE},
{MODES.replace('FROM dt', 'FROM base')},
{_filled(_PP_NUM, 'base', 'CustomerId, CurrencyCode, ProductCategory, ChannelId')},
{_MODE_FILL},
{_scaled(_PP_NUM, 'm')}
""" + "\nUNION ALL\n".join(
    [f"SELECT TransactionId, FraudResult, '{c}' AS feature, {_scale_expr(c)} AS \"value\" FROM m, s"
     for c in _PP_NUM] +
    ["SELECT TransactionId, FraudResult, 'CurrencyCode_' || level AS feature, "
     "CAST(coalesce(CurrencyCode = level, false) AS DOUBLE) AS \"value\" FROM m CROSS JOIN lv"] +
    [f"SELECT TransactionId, FraudResult, '{c}' AS feature, {_woe_lookup(c)} AS \"value\" FROM m, tot"
     for c in ["ProductCategory", "ChannelId"]])
"""Model-ready features in long form (TransactionId, FraudResult, feature, value)."""

UPSERT_ACCOUNT_AGGREGATES_SQL = f"""
WITH dt AS (
  SELECT * EXCLUDE (Amount, "Value"),
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         CASE WHEN isnan("Value") THEN NULL ELSE "Value" END AS "Value"
  FROM (SELECT TransactionId, AccountId, Amount, "Value" FROM transactions
        UNION ALL SELECT TransactionId, AccountId, Amount, "Value" FROM pending_transactions)
  QUALIFY row_number() OVER (PARTITION BY TransactionId) = 1)
{ACCOUNT_AGGREGATES_BODY.format(src='dt')}
"""

STREAM_CATEGORY_FRAUD_RATES_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
long AS (UNPIVOT (SELECT FraudResult, CurrencyCode, ProductCategory, ChannelId FROM dt)
         ON CurrencyCode, ProductCategory, ChannelId INTO NAME "column" VALUE "value")
SELECT "column", "value", count(*) AS transactions, count(*) FILTER (WHERE FraudResult = 1) AS frauds,
       count(*) FILTER (WHERE FraudResult = 1) / count(*) AS fraud_rate
FROM long GROUP BY 1, 2
"""
