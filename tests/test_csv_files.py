"""CSV files written here by hand (made up): quotes, line breaks, column order and broken records."""

import math

from pyspark.sql import types as T

from payrisk.plans.features import load_csv_transactions
from payrisk.schema import RAW_TRANSACTIONS
from payrisk.session import compiled_in_parts
from tests.builders import raw_frame, raw_rows

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def test_loads_like_the_table(spark, tmp_path):
    from payrisk.operators.cleaning import load_transactions
    rows = raw_rows(80) + raw_rows(10)
    table = raw_frame(spark, rows)
    for part, names in ((table.where("TransactionId % 2 = 0"), table.columns), (table.where("TransactionId % 2 = 1"), table.columns[::-1])):
        part.select(*names).write.mode("append").option("header", True).option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "csv"))
    load_transactions(spark, table, str(tmp_path / "clean"), str(tmp_path / "rejected"))
    loaded, expected = load_csv_transactions(spark, str(tmp_path / "csv")), spark.read.parquet(str(tmp_path / "clean"))
    assert loaded.dtypes == expected.dtypes and expected.count() > 0
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    assert loaded.columns == RAW_TRANSACTIONS.fieldNames()


def test_the_limit_of_generated_methods_is_lowered_for_a_block_only(spark):
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    try:
        with compiled_in_parts(spark):
            assert int(spark.conf.get(setting)) == 8000
            raise KeyError
    except KeyError:
        assert spark.conf.get(setting) == before
