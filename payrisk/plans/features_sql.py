"""Expected-result SQL (DuckDB dialect) stating what the feature jobs return.

Each constant runs over views named after the workload's tables.  The shared
fragments below deduplicate transactions, null NaN amounts and parse the event time.
"""

DISTINCT_TRANSACTIONS = """
dt AS (
  SELECT * EXCLUDE (Amount, Value),
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         CASE WHEN isnan("Value") THEN NULL ELSE "Value" END AS "Value"
  FROM transactions
  QUALIFY row_number() OVER (PARTITION BY TransactionId) = 1
)"""

EVENT_TIME = r"""CASE WHEN regexp_full_match(TransactionStartTime,
    '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
  THEN try_cast(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$')
                     THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ)
  END"""

VALID_EVENTS = f"""
{DISTINCT_TRANSACTIONS},
parsed AS (SELECT *, {EVENT_TIME} AS ts FROM dt),
v AS (SELECT * FROM parsed WHERE ts IS NOT NULL)"""

REJECTED_TRANSACTIONS_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
parsed AS (SELECT *, {EVENT_TIME} AS ts FROM dt),
r AS (
  SELECT TransactionId, TransactionStartTime AS raw_time,
         list_filter([CASE WHEN ts IS NULL THEN 'bad_time' END,
                      CASE WHEN FraudResult IS NULL OR FraudResult NOT IN (0, 1) THEN 'bad_target' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM parsed)
SELECT * FROM r WHERE len(reasons) > 0
"""

LOAD_TRANSACTIONS_SQL = f"""
WITH {VALID_EVENTS}
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode,
       ProviderId, ProductId, ProductCategory, ChannelId, Amount, "Value",
       ts AS TransactionStartTime, PricingStrategy, FraudResult
FROM v WHERE FraudResult IN (0, 1)
"""

DATETIME_FEATURES_SQL = f"""
WITH {VALID_EVENTS}
SELECT TransactionId,
       CAST(hour(timezone('UTC', ts)) AS INTEGER) AS transaction_hour,
       CAST(isodow(timezone('UTC', ts)) - 1 AS INTEGER) AS transaction_day_of_week,
       CAST(day(timezone('UTC', ts)) AS INTEGER) AS transaction_day_of_month,
       CAST(month(timezone('UTC', ts)) AS INTEGER) AS transaction_month,
       CAST(year(timezone('UTC', ts)) AS INTEGER) AS transaction_year
FROM v
"""

ACCOUNT_AGGREGATES_BODY = """
  SELECT AccountId,
         CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS Amount_sum_accountid,
         avg(Amount) AS Amount_mean_accountid,
         coalesce(stddev_samp(Amount), 0) AS Amount_std_accountid,
         CAST(coalesce(sum("Value"), 0) AS DOUBLE) AS Value_sum_accountid,
         avg("Value") AS Value_mean_accountid,
         coalesce(stddev_samp("Value"), 0) AS Value_std_accountid,
         count(Amount) AS transaction_count_accountid
  FROM {src} WHERE AccountId IS NOT NULL GROUP BY AccountId"""

ACCOUNT_AGGREGATES_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}
{ACCOUNT_AGGREGATES_BODY.format(src='dt')}
"""

ACCOUNT_FEATURES_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
a AS ({ACCOUNT_AGGREGATES_BODY.format(src='dt')})
SELECT dt.TransactionId, dt.AccountId, a.* EXCLUDE (AccountId)
FROM dt LEFT JOIN a ON dt.AccountId = a.AccountId
"""

DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT CustomerId FROM transactions"

RFM_BODY = """
snap AS (SELECT max(ts) + INTERVAL 24 HOUR AS s FROM v),
rfm AS (
  SELECT CustomerId,
         CAST((epoch_us((SELECT s FROM snap)) - epoch_us(max(ts))) // 86400000000 AS BIGINT) AS Recency,
         count(TransactionId) AS Frequency,
         CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS Monetary
  FROM v WHERE CustomerId IS NOT NULL GROUP BY CustomerId)"""

RFM_SQL = f"""
WITH {VALID_EVENTS}, {RFM_BODY}
SELECT * FROM rfm
"""

WOE_FIT = """
long AS (
  UNPIVOT (SELECT FraudResult, CurrencyCode, ProductCategory, ChannelId FROM dt)
  ON CurrencyCode, ProductCategory, ChannelId INTO NAME feature VALUE category),
tot AS (SELECT count(*) FILTER (WHERE FraudResult = 0) AS G,
               count(*) FILTER (WHERE FraudResult = 1) AS B FROM dt),
g AS (SELECT feature, category, count(*) AS total_count,
             count(*) FILTER (WHERE FraudResult = 0) AS good_count,
             count(*) FILTER (WHERE FraudResult = 1) AS bad_count
      FROM long GROUP BY feature, category),
w AS (SELECT feature, category, total_count, good_count, bad_count,
             ln(((good_count + 1e-6) / (G + 1e-6)) / ((bad_count + 1e-6) / (B + 1e-6))) AS woe,
             ln((G + 1e-6) / (B + 1e-6)) AS fallback_woe
      FROM g, tot)"""

WOE_TABLE_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {WOE_FIT}
SELECT * FROM w
"""

PENDING_DISTINCT = """
p AS (SELECT * FROM pending_transactions QUALIFY row_number() OVER (PARTITION BY TransactionId) = 1)"""

WOE_ENCODE_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {WOE_FIT}, {PENDING_DISTINCT},
fb AS (SELECT ln((G + 1e-6) / (B + 1e-6)) AS f FROM tot)
SELECT p.TransactionId,
  coalesce((SELECT woe FROM w WHERE feature = 'CurrencyCode' AND category = p.CurrencyCode),
           (SELECT f FROM fb)) AS CurrencyCode,
  coalesce((SELECT woe FROM w WHERE feature = 'ProductCategory' AND category = p.ProductCategory),
           (SELECT f FROM fb)) AS ProductCategory,
  coalesce((SELECT woe FROM w WHERE feature = 'ChannelId' AND category = p.ChannelId),
           (SELECT f FROM fb)) AS ChannelId
FROM p
"""

IMPUTE_MEDIAN_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
m AS (SELECT median(Amount) AS a, median("Value") AS v, median(CountryCode) AS c,
             median(PricingStrategy) AS p FROM dt)
SELECT TransactionId, coalesce(Amount, a) AS Amount, coalesce("Value", v) AS "Value",
       CAST(coalesce(CountryCode, c) AS DOUBLE) AS CountryCode,
       CAST(coalesce(PricingStrategy, p) AS DOUBLE) AS PricingStrategy
FROM dt, m
"""

STANDARD_SCALE_SQL = f"""
WITH f AS ({IMPUTE_MEDIAN_SQL.strip()}),
s AS (SELECT avg(Amount) AS ma, stddev_pop(Amount) AS sa, avg("Value") AS mv, stddev_pop("Value") AS sv,
             avg(CountryCode) AS mc, stddev_pop(CountryCode) AS sc,
             avg(PricingStrategy) AS mp, stddev_pop(PricingStrategy) AS sp FROM f)
SELECT TransactionId,
       (Amount - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS Amount,
       ("Value" - mv) / CASE WHEN sv = 0 THEN 1 ELSE sv END AS "Value",
       (CountryCode - mc) / CASE WHEN sc = 0 THEN 1 ELSE sc END AS CountryCode,
       (PricingStrategy - mp) / CASE WHEN sp = 0 THEN 1 ELSE sp END AS PricingStrategy
FROM f, s
"""

MODES = """
modes AS (
  SELECT feature, arg_min(category, (-n, category)) AS mode FROM (
    SELECT feature, category, count(*) AS n FROM (
      UNPIVOT (SELECT CurrencyCode, ProductCategory, ChannelId FROM dt)
      ON CurrencyCode, ProductCategory, ChannelId INTO NAME feature VALUE category)
    GROUP BY feature, category) GROUP BY feature)"""

IMPUTE_MODE_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {MODES}
SELECT TransactionId,
  coalesce(CurrencyCode, (SELECT mode FROM modes WHERE feature = 'CurrencyCode')) AS CurrencyCode,
  coalesce(ProductCategory, (SELECT mode FROM modes WHERE feature = 'ProductCategory')) AS ProductCategory,
  coalesce(ChannelId, (SELECT mode FROM modes WHERE feature = 'ChannelId')) AS ChannelId
FROM dt
"""

ONE_HOT_SQL = f"""
WITH {DISTINCT_TRANSACTIONS}, {PENDING_DISTINCT},
lv AS (SELECT DISTINCT feature, level FROM (
  UNPIVOT (SELECT CurrencyCode, ChannelId FROM dt) ON CurrencyCode, ChannelId
  INTO NAME feature VALUE level))
SELECT p.TransactionId, lv.feature, lv.level,
       CAST(coalesce(CASE lv.feature WHEN 'CurrencyCode' THEN p.CurrencyCode ELSE p.ChannelId END
                     = lv.level, false) AS INTEGER) AS indicator
FROM p CROSS JOIN lv
"""

DUMMY_ENCODE_SQL = f"""
WITH {DISTINCT_TRANSACTIONS},
lv AS (SELECT feature, level FROM (
  SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level COLLATE "binary") AS r
  FROM (SELECT DISTINCT feature, level FROM (
    UNPIVOT (SELECT CurrencyCode, ProductCategory FROM dt) ON CurrencyCode, ProductCategory
    INTO NAME feature VALUE level))) WHERE r > 1)
SELECT dt.TransactionId, lv.feature, lv.level,
       CAST(coalesce(CASE lv.feature WHEN 'CurrencyCode' THEN dt.CurrencyCode ELSE dt.ProductCategory END
                     = lv.level, false) AS INTEGER) AS indicator
FROM dt CROSS JOIN lv
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT TransactionId,
       md5('42:' || CAST(TransactionId AS VARCHAR)) < '33333333' AS is_test
FROM transactions
"""
