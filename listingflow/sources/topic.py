"""The listing topic as a stream.

`read_topic` subscribes to a Kafka topic (the connector jar must be on the
classpath). `read_feed_files` streams the same envelope from parquet exports
of the topic in a folder, which is how the jobs run without a broker.
Both yield topic, partition, offset, broker_ts, key and value.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listingflow.schema import FEED_SCHEMA


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to `topic` from `starting_offsets` (a name or per-partition
    JSON) and keep running when offsets were lost to retention."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), "key", "value"
    )


def starting_offsets(positions: DataFrame) -> str:
    """`positions` (topic, partition, start_offset; one row per partition) as
    the per-partition JSON that `read_topic` starts from."""
    offsets: dict[str, dict[str, int]] = {}
    for row in positions.select("topic", "partition", "start_offset").collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = row["start_offset"]
    return json.dumps(offsets)


def from_offsets(feed: DataFrame, offsets: str) -> DataFrame:
    """The messages of `feed`, a table or a stream, from per-partition
    `offsets` on (JSON, as `starting_offsets` gives it). Partitions that it
    does not name are read whole."""
    starts = {f"{partition}:{topic}": first for topic, some in json.loads(offsets).items() for partition, first in some.items()}
    if not starts:
        return feed
    known = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])
    place = F.concat(F.col("partition").cast("string"), F.lit(":"), F.col("topic"))
    return feed.where(F.col("offset") >= F.coalesce(F.try_element_at(known, place), F.col("offset")))


def read_feed_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "feed_messages*.parquet",
    max_files_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream topic messages from the parquet tables in `folder` whose names
    match `pattern`, oldest file first, each file read once, from
    `starting_offsets` on as `read_topic` takes them."""
    feed = stream_table(spark, folder, pattern, FEED_SCHEMA, max_files_per_trigger)
    return feed if starting_offsets == "earliest" else from_offsets(feed, starting_offsets)


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet table `name` in `folder`, whether it is one file or
    a folder of part files. The path is a pattern, which is matched against
    both, while a filter on file names would pass over part files."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}")
