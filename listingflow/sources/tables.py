"""Batch reads of the feed's tables from a folder of `<name>.parquet` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores
    over all of them (round robin), so parsing a small export of payloads
    is not confined to a couple of tasks. A large table already has more
    splits than cores and is left as it is, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def feed_messages(spark: SparkSession, base: str) -> DataFrame:
    """The topic as a table: topic, partition, offset, broker_ts, key, value."""
    return spread(read_table(spark, base, "feed_messages"))


def listing_source(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_source")


def archive_lines(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "archive_lines"))


def group_offsets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "group_offsets")


def cities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cities")
