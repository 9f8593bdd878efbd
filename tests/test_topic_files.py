"""Streams read a table whole, whether it is one file or a folder."""

from listingflow.functions.payloads import is_json_value
from listingflow.schema import FEED_SCHEMA
from listingflow.sources.topic import stream_table


def _rows(spark, folder, name):
    query = (stream_table(spark, str(folder), "feed_messages.parquet", FEED_SCHEMA).writeStream.format("memory")
             .queryName(name).option("checkpointLocation", f"{folder}-{name}").trigger(availableNow=True).start())
    query.awaitTermination()
    return sorted((r["partition"], r["offset"]) for r in spark.table(name).collect())


def test_stream_reads_a_folder_of_part_files(spark, base, tmp_path):
    spark.read.parquet(f"{base}/feed_messages.parquet").repartition(5).write.parquet(str(tmp_path / "t/feed_messages.parquet"))
    spark.range(3).write.parquet(str(tmp_path / "t/other.parquet"))
    one = spark.read.parquet(f"{base}/feed_messages.parquet").select("partition", "offset").collect()
    assert _rows(spark, tmp_path / "t", "parts") == sorted(map(tuple, one))


def test_one_json_value(spark):
    cases = {'{"a":1}': True, '{"a":1,"a":2}': True, '{"a":1}] junk': False, "1 2": False, "[]": True, "": False, "null": True}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_json_value(df["t"])).collect()} == cases
