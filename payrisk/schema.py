"""Declared schemas and column-name constants of the transaction workload."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION_ID = "TransactionId"
ACCOUNT_ID = "AccountId"
CUSTOMER_ID = "CustomerId"
EVENT_TIME = "TransactionStartTime"
TARGET = "FraudResult"

# Raw transaction columns in delivery order.
TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("TransactionId", T.LongType()),
    ("BatchId", T.LongType()),
    ("AccountId", T.LongType()),
    ("SubscriptionId", T.LongType()),
    ("CustomerId", T.LongType()),
    ("CurrencyCode", T.StringType()),
    ("CountryCode", T.LongType()),
    ("ProviderId", T.LongType()),
    ("ProductId", T.LongType()),
    ("ProductCategory", T.StringType()),
    ("ChannelId", T.StringType()),
    ("Amount", T.DoubleType()),
    ("Value", T.DoubleType()),
    ("TransactionStartTime", T.StringType()),
    ("PricingStrategy", T.LongType()),
    ("FraudResult", T.IntegerType()),
]

RAW_TRANSACTIONS = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])
RAW_PENDING = T.StructType([f for f in RAW_TRANSACTIONS.fields if f.name != TARGET])

CUSTOMER_ROSTER = T.StructType([
    T.StructField("CustomerId", T.LongType(), True),
    T.StructField("registered_at", T.TimestampType(), True),
    T.StructField("segment", T.StringType(), True),
    T.StructField("home_currency", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), True),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "transactions": RAW_TRANSACTIONS,
    "pending_transactions": RAW_PENDING,
    "customer_roster": CUSTOMER_ROSTER,
    "score_requests": SCORE_REQUESTS,
}

# Column roles used by profiling.
ID_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
              "ProviderId", "ProductId"]
NUMERIC_COLUMNS = ["Amount", "Value", "CountryCode", "PricingStrategy"]
CATEGORICAL_COLUMNS = ["CurrencyCode", "ProductCategory", "ChannelId"]
AMOUNT_COLUMNS = ["Amount", "Value"]
# Candidate columns for the top-k reports; only those above the cardinality gate are shown.
TOP_K_CANDIDATES = ["CurrencyCode", "ProductCategory", "ChannelId", "ProductId", "AccountId",
                    "CustomerId"]

CALENDAR_COLUMNS = ["transaction_hour", "transaction_day_of_week", "transaction_day_of_month",
                    "transaction_month", "transaction_year"]
AGGREGATE_COLUMNS = ["Amount_sum_accountid", "Amount_mean_accountid", "Amount_std_accountid",
                     "Value_sum_accountid", "Value_mean_accountid", "Value_std_accountid",
                     "transaction_count_accountid"]
# The sixteen numeric model features, in output order.
MODEL_NUMERIC_FEATURES = NUMERIC_COLUMNS + CALENDAR_COLUMNS + AGGREGATE_COLUMNS
ONE_HOT_COLUMNS = ["CurrencyCode"]
WOE_COLUMNS = ["ProductCategory", "ChannelId"]
# Categorical columns that the training matrix turns into dummies.
DUMMY_COLUMNS = ["CurrencyCode", "ProductCategory"]
TRAINING_NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy"]
