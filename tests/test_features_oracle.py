"""Feature jobs against their expected-result SQL over the sf0.01 tables."""

import pytest

from payrisk.plans import features as jobs
from payrisk.plans import features_sql as sql
from tests.helpers import assert_same, duck, sf_dir

CASES = [
    ("rejected_transactions", jobs.rejected_transactions_job, sql.REJECTED_TRANSACTIONS_SQL, ["TransactionId"]),
    ("load_transactions", jobs.load_transactions_job, sql.LOAD_TRANSACTIONS_SQL, ["TransactionId"]),
    ("datetime_features", jobs.datetime_features_job, sql.DATETIME_FEATURES_SQL, ["TransactionId"]),
    ("account_aggregates", jobs.account_aggregates_job, sql.ACCOUNT_AGGREGATES_SQL, ["AccountId"]),
    ("account_features", jobs.account_features_job, sql.ACCOUNT_FEATURES_SQL, ["TransactionId"]),
    ("distinct_customers", jobs.distinct_customers_job, sql.DISTINCT_CUSTOMERS_SQL, None),
    ("rfm", jobs.rfm_job, sql.RFM_SQL, ["CustomerId"]),
    ("woe_table", jobs.woe_table_job, sql.WOE_TABLE_SQL, ["feature", "category"]),
    ("woe_encode", jobs.woe_encode_job, sql.WOE_ENCODE_SQL, ["TransactionId"]),
    ("impute_median", jobs.impute_median_job, sql.IMPUTE_MEDIAN_SQL, ["TransactionId"]),
    ("standard_scale", jobs.standard_scale_job, sql.STANDARD_SCALE_SQL, ["TransactionId"]),
    ("impute_mode", jobs.impute_mode_job, sql.IMPUTE_MODE_SQL, ["TransactionId"]),
    ("one_hot", jobs.one_hot_job, sql.ONE_HOT_SQL, ["TransactionId", "feature", "level"]),
    ("dummy_encode", jobs.dummy_encode_job, sql.DUMMY_ENCODE_SQL, ["TransactionId", "feature", "level"]),
    ("train_test_split", jobs.train_test_split_job, sql.TRAIN_TEST_SPLIT_SQL, ["TransactionId"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf, name, job, query, key):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), query, key)
