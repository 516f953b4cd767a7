"""Results do not depend on the session time zone."""

from payrisk.plans import features as jobs
from payrisk.plans import features_sql as sql
from tests.helpers import assert_same, duck, sf_dir


def test_calendar_parts_and_rfm_in_another_session_zone(spark):
    folder = sf_dir("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(jobs.datetime_features_job(spark, folder), duck(folder), sql.DATETIME_FEATURES_SQL)
        assert_same(jobs.rfm_job(spark, folder), duck(folder), sql.RFM_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
