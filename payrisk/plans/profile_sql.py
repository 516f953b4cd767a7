"""Expected-result SQL (DuckDB dialect) stating what the profiling jobs return."""

from payrisk.plans.features_sql import DISTINCT_TRANSACTIONS

_NUMS = ["Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult"]
_CATS = ["CurrencyCode", "ProductCategory", "ChannelId"]
_ALL = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
        "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
        "TransactionStartTime", "PricingStrategy", "FraudResult"]
_TYPES = {"CurrencyCode": "string", "ProductCategory": "string", "ChannelId": "string",
          "TransactionStartTime": "string", "Amount": "double", "Value": "double", "FraudResult": "int"}

OVERVIEW_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", '{_TYPES.get(c, 'bigint')}' AS data_type, count("{c}") AS non_null,
       count(*) AS "rows", (SELECT count(*) FROM transactions) AS raw_rows FROM dt""" for c in _ALL)

NUMERIC_SUMMARY_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS "count", avg("{c}") AS mean, stddev_samp("{c}") AS std,
       CAST(min("{c}") AS DOUBLE) AS "min", quantile_cont("{c}", 0.25) AS q25,
       quantile_cont("{c}", 0.5) AS q50, quantile_cont("{c}", 0.75) AS q75,
       CAST(max("{c}") AS DOUBLE) AS "max" FROM dt""" for c in _NUMS)

VALUE_COUNTS_BODY = """
vc AS (SELECT feature AS "column", category AS "value", count(*) AS "count" FROM (
  UNPIVOT (SELECT CurrencyCode, ProductCategory, ChannelId FROM dt)
  ON CurrencyCode, ProductCategory, ChannelId INTO NAME feature VALUE category)
  GROUP BY feature, category)"""

VALUE_COUNTS_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {VALUE_COUNTS_BODY}
SELECT * FROM vc
"""

CATEGORICAL_SUMMARY_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {VALUE_COUNTS_BODY}
SELECT "column", CAST(sum("count") AS BIGINT) AS "count", count(*) AS "unique",
       arg_min("value", (-"count", "value")) AS top, max("count") AS freq
FROM vc GROUP BY "column"
"""

MISSING_REPORT_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, m AS (
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL) AS missing,
       round_even(100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*) * 100, 0) / 100 AS missing_pct
    FROM dt""" for c in _ALL) + """)
SELECT * FROM m WHERE missing > 0
"""

HISTOGRAM_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
long AS (UNPIVOT (SELECT Amount, "Value" FROM dt) ON Amount, "Value" INTO NAME "column" VALUE v),
r AS (SELECT "column", CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM long GROUP BY 1),
b AS (SELECT long."column", least(CAST(floor((v - lo) * (30 / (hi - lo))) AS BIGINT) + 1, 30) AS bin
      FROM long JOIN r USING ("column")),
c AS (SELECT "column", bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT "column", CAST(i AS INTEGER) AS bin, lo, hi FROM r, range(1, 31) t(i))
SELECT grid."column", grid.bin, lo + (grid.bin - 1) * ((hi - lo) / 30) AS lo,
       CASE WHEN grid.bin = 30 THEN hi ELSE lo + grid.bin * ((hi - lo) / 30) END AS hi,
       coalesce(n, 0) AS "count"
FROM grid LEFT JOIN c ON grid."column" = c."column" AND grid.bin = c.bin
"""

_KDE = """
long AS (SELECT {g} "column", v FROM (UNPIVOT (SELECT {g} Amount, "Value" FROM dt {where})
         ON Amount, "Value" INTO NAME "column" VALUE v)),
st AS (SELECT {g} "column", count(v) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi
       FROM long GROUP BY ALL HAVING count(v) >= 2 AND stddev_samp(v) > 0),
p AS (SELECT *, s * pow(n, -0.2) AS h FROM st),
grid AS (SELECT p.*, CAST(i AS INTEGER) AS point,
                (lo - {ext} * h) + i * ((hi + {ext} * h) - (lo - {ext} * h)) / 199 AS x
         FROM p, range(0, 200) t(i))
SELECT {gsel} "column", point, x, ks / (n * h * sqrt(2 * pi())) AS density FROM (
  SELECT {graw} grid."column", grid.point, grid.x, grid.n, grid.h,
         sum(exp(-0.5 * pow((grid.x - long.v) / grid.h, 2))) AS ks
  FROM grid JOIN long ON grid."column" = long."column" {gjoin}
  GROUP BY ALL)
"""

DENSITY_SQL = f"WITH {DISTINCT_TRANSACTIONS}, " + _KDE.format(g="", where="", ext=0, gsel="", graw="", gjoin="")

DENSITY_BY_TARGET_SQL = f"WITH {DISTINCT_TRANSACTIONS}, " + _KDE.format(
    g="FraudResult,", where="WHERE FraudResult IN (0, 1)", ext=3,
    gsel="CAST(FraudResult AS INTEGER) AS class,", graw="grid.FraudResult,", gjoin="AND grid.FraudResult = long.FraudResult")

QUARTILES_BY_TARGET_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
long AS (UNPIVOT (SELECT FraudResult, Amount, "Value", CAST(CountryCode AS DOUBLE) AS CountryCode,
                  CAST(PricingStrategy AS DOUBLE) AS PricingStrategy FROM dt)
         ON Amount, "Value", CountryCode, PricingStrategy INTO NAME "column" VALUE v)
SELECT "column", 'all' AS target_group, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75 FROM long GROUP BY 1
UNION ALL
SELECT "column", CAST(FraudResult AS VARCHAR), quantile_cont(v, 0.25), quantile_cont(v, 0.5),
       quantile_cont(v, 0.75) FROM long WHERE FraudResult IN (0, 1) GROUP BY 1, 2
"""

CORRELATION_MATRIX_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN regr_count("{b}", "{a}") >= 2 AND regr_sxx("{b}", "{a}") * regr_syy("{b}", "{a}") > 0
            THEN {'1.0' if a == b else f'regr_sxy("{b}", "{a}") / sqrt(regr_sxx("{b}", "{a}") * regr_syy("{b}", "{a}"))'}
       END AS corr FROM dt""" for a in _NUMS for b in _NUMS)

TARGET_DISTRIBUTION_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}
SELECT CAST(k AS INTEGER) AS class, (SELECT count(*) FROM dt WHERE FraudResult = k) AS "count",
       round_even(coalesce((SELECT count(*) FROM dt WHERE FraudResult = k) / nullif((SELECT count(*) FROM dt), 0), 0)
                  * 10000, 0) / 10000 * 100 AS pct
FROM range(0, 2) t(k)
"""

TARGET_CROSSTAB_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
long AS (UNPIVOT (SELECT FraudResult, CurrencyCode, ProductCategory, ChannelId FROM dt)
         ON CurrencyCode, ProductCategory, ChannelId INTO NAME "column" VALUE "value")
SELECT "column", "value",
       round_even(100.0 * count(*) FILTER (WHERE FraudResult = 0) / count(*) * 100, 0) / 100 AS pct_0,
       round_even(100.0 * count(*) FILTER (WHERE FraudResult = 1) / count(*) * 100, 0) / 100 AS pct_1
FROM long GROUP BY 1, 2
"""

_TOP_LONG = f"""
{DISTINCT_TRANSACTIONS},
long AS (UNPIVOT (SELECT FraudResult, CurrencyCode, ProductCategory, ChannelId,
                         CAST(ProductId AS VARCHAR) AS ProductId, CAST(AccountId AS VARCHAR) AS AccountId,
                         CAST(CustomerId AS VARCHAR) AS CustomerId FROM dt)
         ON CurrencyCode, ProductCategory, ChannelId, ProductId, AccountId, CustomerId
         INTO NAME "column" VALUE "value"),
g AS (SELECT "column", "value", count(*) AS "count",
             round_even(100.0 * count(*) FILTER (WHERE FraudResult = 1) / count(*) * 100, 0) / 100 AS pct_1
      FROM long GROUP BY 1, 2),
gated AS (SELECT * FROM g WHERE "column" IN (SELECT "column" FROM g GROUP BY 1 HAVING count(*) > 20))"""

TOP_CATEGORIES_SQL = f"""
WITH {_TOP_LONG}
SELECT "column", CAST(rank AS INTEGER) AS rank, "value", "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY "count" DESC, "value" COLLATE "binary") AS rank
  FROM gated) WHERE rank <= 10
"""

TOP_TARGET_RATES_SQL = f"""
WITH {_TOP_LONG}
SELECT "column", CAST(rank AS INTEGER) AS rank, "value", pct_1, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY pct_1 DESC, "value" COLLATE "binary") AS rank
  FROM gated) WHERE rank <= 10
"""

OUTLIER_TRANSACTIONS_SQL = """
WITH d AS (
  SELECT DISTINCT TransactionId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         CASE WHEN isnan("Value") THEN NULL ELSE "Value" END AS "Value"
  FROM transactions
), l AS (
  SELECT TransactionId, 'Amount' AS "column", Amount AS "value" FROM d
  UNION ALL SELECT TransactionId, 'Value', "Value" FROM d
), q AS (
  SELECT "column", quantile_cont("value", 0.25) AS a, quantile_cont("value", 0.75) AS b FROM l GROUP BY 1
)
SELECT TransactionId, l."column", "value", a - 1.5 * (b - a) AS "lower", b + 1.5 * (b - a) AS "upper"
FROM l JOIN q ON l."column" = q."column"
WHERE "value" < a - 1.5 * (b - a) OR "value" > b + 1.5 * (b - a)
"""

PREVIEW_SQL = """
SELECT DISTINCT * FROM transactions
WHERE TransactionId IN (SELECT DISTINCT TransactionId FROM transactions ORDER BY 1 LIMIT 5)
"""
