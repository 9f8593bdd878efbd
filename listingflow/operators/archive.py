"""Operators on JSON Lines archives of the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.payloads import decoded_fields, is_json_value
from listingflow.functions.times import utc_date, utc_ymd
from listingflow.operators.materialize import shared

# Legacy archive paths: /listing-archive/<year>/<month>/<day>/<file>.
LEGACY_DAY_PATTERN = r"^/listing-archive/(\d+)/(\d+)/(\d+)/"


def legacy_day(path: Column) -> list[Column]:
    """year, month and day from the bare numbers of a legacy archive path."""
    return [F.regexp_extract(path, LEGACY_DAY_PATTERN, i).try_cast("int").alias(n)
            for i, n in ((1, "year"), (2, "month"), (3, "day"))]


def event_day(text: Column) -> list[Column]:
    """year, month and day (UTC) of the top-level integer `timestamp` (epoch
    milliseconds) of a JSON object; null for anything else."""
    ts = decoded_fields(text, ["timestamp"])[0]
    return utc_ymd(ts)


def event_date(text: Column) -> Column:
    return utc_date(decoded_fields(text, ["timestamp"])[0])


def split_lines(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """(good, bad) lines: good ones are exactly one JSON value."""
    checked = lines.withColumn("_good", is_json_value(F.col(column)))
    return checked.where("_good").drop("_good"), checked.where("not _good").drop("_good")


def write_by_day(rows: DataFrame, path: str, target_bytes: int) -> None:
    """Write `rows` (value, year, month, day) as text in year=/month=/day=
    folders with files of about `target_bytes`, one for a smaller day. Lines
    are spread over a day's files by a hash, so no task holds more than about
    one file's worth of a day. Rows without a date go to the null partition.
    `path` must be new."""
    sized = shared(rows.select("value", "year", "month", "day", F.octet_length("value").alias("bytes")))
    files = F.greatest(F.lit(1), F.floor(F.sum(F.col("bytes") + 1) / F.lit(target_bytes * 1.02))).cast("int")
    days = sized.groupBy("year", "month", "day").agg(files.alias("files"))
    same = " and ".join(f"line.{c} <=> per.{c}" for c in ("year", "month", "day"))
    dealt = sized.alias("line").join(F.broadcast(days).alias("per"), F.expr(same)).select(
        "value", "line.year", "line.month", "line.day",
        F.pmod(F.xxhash64("value", F.monotonically_increasing_id()), F.col("files")).alias("file"))
    dealt.repartition("year", "month", "day", "file").drop("file").write.option("maxRecordsPerFile", 0).partitionBy(
        "year", "month", "day").text(path)
