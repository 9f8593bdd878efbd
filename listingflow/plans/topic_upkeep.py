"""Jobs that write to the topic: publish what changed at the source, give
messages a key, and refill a lost topic from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.payloads import decode_struct, encode_struct
from listingflow.operators.archive import split_lines
from listingflow.operators.decode import decode_feed
from listingflow.operators.listings_table import payload_columns
from listingflow.operators.materialize import shared
from listingflow.operators.positions import with_positions
from listingflow.sources import tables
from listingflow.streaming.runtime import new_run_dir
from listingflow.streaming.sinks import folder_exists, write_in_order, write_topic


def source_changes(source: DataFrame, payloads: DataFrame) -> DataFrame:
    """Listings of the typed table `source` that the topic's `payloads`
    (value) lack or show in an older state: zpid, source_time, topic_time, the
    reason, and the newest version as a message. Times count in milliseconds,
    as messages carry them. Rows without an event time are left out."""
    published = decode_feed(payloads, ["timestamp", "zpid"], keep=[]).where("zpid is not null").groupBy("zpid").agg(
        F.max("timestamp").alias("topic_time"))
    newest = source.where("event_time is not null").groupBy("zpid").agg(
        F.max(F.struct("event_time", F.struct(*source.columns).alias("row"))).alias("newest"))
    source_time = F.timestamp_millis(F.unix_millis("newest.event_time"))
    changed = newest.join(published, "zpid", "left").withColumn("source_time", source_time).where(
        "topic_time is null or topic_time < source_time").select("newest.row.*", "source_time", "topic_time")
    reason = F.when(F.col("topic_time").isNull(), "missing").otherwise("outdated")
    return changed.select("zpid", "source_time", "topic_time", reason.alias("reason"),
                          encode_struct(payload_columns(changed)).alias("value"))


def publish_changes(source: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Append the changes of `source` to the topic folder `path`, unkeyed, and
    return them. What earlier runs put there counts as published, so a
    repeated run adds nothing."""
    payloads = feed.select("value")
    if folder_exists(feed.sparkSession, path):
        payloads = payloads.unionByName(feed.sparkSession.read.schema("value binary").parquet(path))
    changes = shared(source_changes(source, payloads))
    write_topic(changes.selectExpr("cast(null as binary) as key", "value"), path=path)
    return changes


def publish_source_changes(spark: SparkSession, base: str) -> DataFrame:
    """Publish the newest version of every listing that the topic lacks or
    shows in an older state; returns what was published and why."""
    path = f"{new_run_dir(spark, 'publish-source-changes')}/topic"
    return publish_changes(tables.listing_source(spark, base), tables.feed_messages(spark, base), path)


def keyed_by_listing(feed: DataFrame) -> DataFrame:
    """`feed` as a topic keyed by listing, with as many partitions: each
    message with its new partition, offset and key, and its old place as
    source_partition and source_offset.

    The key is the payload's zpid; a message without one keeps its key. Equal
    keys share a partition, in order of arrival; messages without a key are
    spread over all."""
    sizes = feed.select("topic", "partition").distinct().groupBy("topic").agg(F.count("*").alias("partitions"))
    decoded = decode_feed(feed, ["zpid"], keep=["topic", "partition", "offset", "broker_ts", "key", "value"])
    keyed = decoded.select(
        "topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "broker_ts",
        F.coalesce(F.encode("zpid", "UTF-8"), "key").alias("key"), "value")
    spot = F.when(F.col("key").isNull(), F.xxhash64("source_partition", "source_offset")).otherwise(F.xxhash64("key"))
    # One row for each topic.
    placed = keyed.join(F.broadcast(sizes), "topic").withColumn("partition", F.pmod(spot, "partitions").cast("int")).drop("partitions")
    return with_positions(placed, ["topic", "partition"], ["broker_ts", "source_partition", "source_offset"], "offset")


def rekey_topic(spark: SparkSession, base: str) -> DataFrame:
    """Copy the topic into one keyed by listing, so that a listing's messages
    stand in one partition and compaction keeps its newest."""
    path = f"{new_run_dir(spark, 'rekey-topic')}/topic"
    write_in_order(keyed_by_listing(tables.feed_messages(spark, base)), path=path)
    return spark.read.parquet(path).select("topic", "source_partition", "source_offset", "partition", "offset", "key", "value")


def first_uploads(lines: DataFrame) -> DataFrame:
    """The lines of each batch's first file: of files (path) that hold the
    same lines in the same order (line_no), the one with the least path.
    Files are compared by their number of lines and 128 bits of hashes."""
    hashed = lines.select("path", "line_no", *[F.xxhash64(F.lit(seed), "line").alias(f"h{seed}") for seed in (0, 1)])
    placed = with_positions(hashed, ["path"], ["line_no"], "place")
    files = placed.groupBy("path").agg(
        F.count("*").alias("lines"), *[F.bit_xor(F.xxhash64("place", h)).alias(h) for h in ("h0", "h1")])
    return lines.join(files.groupBy("lines", "h0", "h1").agg(F.min("path").alias("path")), "path", "left_semi")


def archived_messages(lines: DataFrame, partitions: int) -> tuple[DataFrame, DataFrame]:
    """(messages, rejects) of an archive's `lines`: every complete line of
    each batch as a message in one of `partitions`, in order of its event
    time, and the lines that are not one JSON value. Equal lines in different
    batches are messages of their own."""
    good, bad = split_lines(first_uploads(lines))
    messages = good.select(
        F.pmod(F.xxhash64("path", "line_no"), F.lit(partitions)).cast("int").alias("partition"),
        decode_struct(F.col("line"), ["timestamp"]).getField("timestamp").alias("event_ms"),
        "path", "line_no", F.encode("line", "UTF-8").alias("value"))
    placed = with_positions(messages, ["partition"], ["event_ms", "path", "line_no"], "offset")
    return placed.selectExpr("partition", "offset", "event_ms", "cast(null as binary) as key", "value"), bad.select("path", "line_no", "line")


def restore_topic_from_archive(spark: SparkSession, base: str, topic: str = "listings", partitions: int = 12) -> DataFrame:
    """Refill `topic` from the archive, so that every stream can start over
    from its earliest offset. Unreadable lines go to a rejects folder."""
    run = new_run_dir(spark, "restore-topic")
    messages, rejects = archived_messages(tables.archive_lines(spark, base), partitions)
    rejects.write.parquet(f"{run}/rejects")
    write_in_order(messages.withColumn("topic", F.lit(topic)), path=f"{run}/topic")
    return spark.read.parquet(f"{run}/topic").select("partition", "offset", "event_ms", "value")
