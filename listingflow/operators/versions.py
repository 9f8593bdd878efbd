"""Listing versions: the latest state of each listing and ordered histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A listing's versions are ordered by event time, then arrival: broker time,
# partition, offset.
VERSION_ORDER = ["timestamp", "broker_ts", "partition", "offset"]


def latest_versions(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """One row per zpid: the `fields` of its newest version and `versions`,
    its number of versions (rows with non-null zpid and timestamp).

    The newest version has the greatest timestamp, ties going to the later
    broker_ts, then the greater partition, then the greater offset. This is a
    max over a struct led by the ordering columns: an aggregate with a
    map-side partial step, so a listing with a huge number of updates is
    reduced before the shuffle and never lands whole in one task.
    """
    carried = [f for f in fields if f not in VERSION_ORDER and f != "zpid"]
    order = [F.col(c) for c in VERSION_ORDER]
    newest = F.max(F.struct(*order, *[F.col(f) for f in carried])).alias("_v")
    out = (
        decoded.where(F.col("zpid").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("zpid")
        .agg(newest, F.count(F.lit(1)).alias("versions"))
    )
    return out.select("zpid", *[F.col("_v").getField(c).alias(c) for c in VERSION_ORDER + carried], "versions")


def previous_version(
    df: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add `prefix + v` for each of `values`: the value on the row before,
    within the same `key`, in `order`; null on a key's first row.

    `bucket` must never decrease along `order` (e.g. the minute of the
    leading time column). Rows are ordered within (key, bucket) groups, and
    each group's first row takes the last row of the key's previous bucket
    from a small per-bucket table. A key with a huge number of rows is thus
    spread over many tasks instead of being sorted whole in one.
    """
    from listingflow.operators.materialize import shared

    ordered = [F.col(c) for c in order]
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    b = shared(df.withColumn("_bucket", bucket))
    w_in = Window.partitionBy(key, "_bucket").orderBy(*ordered)
    b = b.withColumn("_prev", F.lag(payload).over(w_in))
    last = b.groupBy(key, "_bucket").agg(F.max(F.struct(*ordered, payload.alias("_p"))).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(key, "_bucket", F.lag(F.col("_last._p")).over(w_b).alias("_carry"))
    out = b.join(carry, [key, "_bucket"], "left")
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev")).otherwise(F.col("_carry"))
    out = out.withColumn("_prev", prev)
    return out.select(*df.columns, *[F.col("_prev").getField(v).alias(prefix + v) for v in values])


#: What makes messages copies of each other: the key, and the payload by
#: digest and length, so that payloads are not shuffled.
COPY_KEY = ["key", "payload_sha256", "payload_bytes"]


def message_copies(feed: DataFrame) -> DataFrame:
    """One row per group of messages with equal key and payload bytes (null
    keys equal): `COPY_KEY`, the position and time of the earliest copy by
    broker time, partition and offset, and the number of `copies`. Messages
    without a payload are left out. Works on a table and on a stream."""
    digests = [F.col("key"), F.sha2("value", 256).alias("payload_sha256"), F.length("value").alias("payload_bytes")]
    first = feed.where(F.col("value").isNotNull()).groupBy(*digests).agg(
        F.min(F.struct("broker_ts", "partition", "offset", "topic")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return first.select(*COPY_KEY, "first.topic", "first.partition", "first.offset", "first.broker_ts", "copies")
