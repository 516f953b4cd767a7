"""Profiling jobs against their expected-result SQL."""

import pytest

from payrisk.plans import profile as jobs
from payrisk.plans import profile_sql as sql
from tests.helpers import assert_same, duck, sf_dir

CASES = [
    ("preview", jobs.preview_job, sql.PREVIEW_SQL, ["TransactionId"]),
    ("outlier_transactions", jobs.outlier_transactions_job, sql.OUTLIER_TRANSACTIONS_SQL, ["TransactionId", "column"]),
    ("overview", jobs.overview_job, sql.OVERVIEW_SQL, ["column"]),
    ("numeric_summary", jobs.numeric_summary_job, sql.NUMERIC_SUMMARY_SQL, ["column"]),
    ("categorical_summary", jobs.categorical_summary_job, sql.CATEGORICAL_SUMMARY_SQL, ["column"]),
    ("missing_report", jobs.missing_report_job, sql.MISSING_REPORT_SQL, ["column"]),
    ("histogram", jobs.histogram_job, sql.HISTOGRAM_SQL, ["column", "bin"]),
    ("density", jobs.density_job, sql.DENSITY_SQL, ["column", "point"]),
    ("density_by_target", jobs.density_by_target_job, sql.DENSITY_BY_TARGET_SQL, ["column", "class", "point"]),
    ("quartiles_by_target", jobs.quartiles_by_target_job, sql.QUARTILES_BY_TARGET_SQL, ["column", "target_group"]),
    ("value_counts", jobs.value_counts_job, sql.VALUE_COUNTS_SQL, ["column", "value"]),
    ("correlation_matrix", jobs.correlation_matrix_job, sql.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    ("target_distribution", jobs.target_distribution_job, sql.TARGET_DISTRIBUTION_SQL, ["class"]),
    ("target_crosstab", jobs.target_crosstab_job, sql.TARGET_CROSSTAB_SQL, ["column", "value"]),
    ("top_categories", jobs.top_categories_job, sql.TOP_CATEGORIES_SQL, ["column", "rank"]),
    ("top_target_rates", jobs.top_target_rates_job, sql.TOP_TARGET_RATES_SQL, ["column", "rank"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf, name, job, query, key):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck(folder), query, key)
