"""Bring a stopped consumer group's archive up to date."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.payloads import one_line
from listingflow.functions.times import utc_ymd
from listingflow.operators.materialize import shared
from listingflow.operators.payload_checks import with_payload_checks
from listingflow.plans.feed_health import group_positions
from listingflow.sources import tables
from listingflow.sources.topic import from_offsets, starting_offsets
from listingflow.streaming.runtime import new_run_dir
from listingflow.streaming.sinks import folder_exists


def read_commits(spark: SparkSession, root: str, offsets: DataFrame) -> DataFrame:
    """The groups' commits `offsets` with those of earlier catch-ups in `root`."""
    if not folder_exists(spark, f"{root}/commits"):
        return offsets
    own = spark.read.schema(offsets.schema).option("recursiveFileLookup", "true").parquet(f"{root}/commits")
    return offsets.unionByName(own)


def catch_up(feed: DataFrame, offsets: DataFrame, group: str, root: str) -> str:
    """Archive what `group` has not read of `feed`, then commit where it ended.

    `offsets` holds all groups' commits; those of earlier catch-ups in `root`
    count too. Valid messages go to year=/month=/day= folders with their
    positions, others to the rejects. The folders are named after the starting
    offsets and written before the commits, so a run that fails commits
    nothing, and the next one writes the same folders again instead of adding
    to them. Returns the name."""
    spark = feed.sparkSession
    positions = shared(group_positions(feed, read_commits(spark, root, offsets), group))
    starts = starting_offsets(positions.orderBy("topic", "partition"))
    name = hashlib.sha256(starts.encode()).hexdigest()[:16]
    ends = positions.select("topic", "partition", "log_end")
    # Messages that arrive during the run are left to the next one.
    unread = from_offsets(feed, starts).join(F.broadcast(ends), ["topic", "partition"]).where("offset < log_end")
    checked = with_payload_checks(unread)
    archived = checked.where("_valid").select("topic", "partition", "offset", one_line(F.col("_text")).alias("value"), *utc_ymd("broker_ts"))
    archived.write.mode("overwrite").partitionBy("year", "month", "day").parquet(f"{root}/archive/{name}")
    checked.where("not _valid").select("topic", "partition", "offset", "value").write.mode("overwrite").parquet(f"{root}/rejects/{name}")
    commits = positions.select(
        F.lit(group).alias("group_id"), "topic", "partition", F.col("log_end").alias("committed_offset"),
        F.current_timestamp().alias("committed_at"), F.lit(f"caught up: {name}").alias("metadata"))
    commits.select(offsets.columns).write.mode("overwrite").parquet(f"{root}/commits/{name}")
    return name


def group_archive_catch_up(spark: SparkSession, base: str, group: str = "grp-archive") -> DataFrame:
    """Restart the archiver of `group` at its committed offsets, archive the
    rest of the topic and commit; returns what was archived."""
    root = new_run_dir(spark, "group-archive-catch-up")
    name = catch_up(tables.feed_messages(spark, base), tables.group_offsets(spark, base), group, root)
    schema = "topic string, partition int, offset bigint, value string, year int, month int, day int"
    return spark.read.schema(schema).parquet(f"{root}/archive/{name}")
