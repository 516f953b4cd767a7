"""Streams read tables that are folders of part files as well as single files."""

from payrisk.schema import RAW_TRANSACTIONS
from payrisk.sources.tables import stream_table
from tests.builders import raw_frame, raw_rows


def test_stream_reads_a_folder_of_part_files(spark, tmp_path):
    raw_frame(spark, raw_rows(60)).repartition(3).write.parquet(str(tmp_path / "transactions.parquet"))
    stream = stream_table(spark, str(tmp_path), "transactions", schema=RAW_TRANSACTIONS)
    query = (stream.writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "progress")).start())
    query.awaitTermination(60)
    assert spark.table("folder_rows").count() == 60
