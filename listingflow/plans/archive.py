"""Jobs over the legacy JSON Lines archive of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.decode import decode_lines, field_list
from listingflow.functions.json_values import json_fingerprint
from listingflow.functions.payloads import one_line
from listingflow.functions.times import utc_ymd
from listingflow.operators.archive import event_date, event_day, legacy_day, split_lines, write_by_day
from listingflow.operators.materialize import shared
from listingflow.operators.payload_checks import with_payload_checks
from listingflow.operators.stats import STAT_FIELDS, window_stats
from listingflow.sources import tables
from listingflow.streaming.runtime import new_run_dir

ONE_MB = 1_048_576


def relayout_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(archive, rejects): each distinct good line once with the UTC date of
    its event time; cut-off lines with their path and line number."""
    good, bad = split_lines(lines)
    distinct = good.select(F.col("line").alias("value")).distinct()
    return distinct.select("value", *event_day(F.col("value"))), bad.select("path", "line_no", "line")


def write_relayout(archive: DataFrame, rejects: DataFrame, path: str, rejects_path: str,
                   target_bytes: int = 128 * ONE_MB) -> None:
    """Write the archive as text in year=/month=/day= folders (lines without
    an event date under the null partition) and the rejects as parquet.
    Both paths must be new."""
    write_by_day(archive, path, target_bytes)
    rejects.write.parquet(rejects_path)


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a year=/month=/day= text archive back: value, year, month, day."""
    df = spark.read.option("basePath", path).text(path)
    return df.select("value", *[F.col(c).cast("int").alias(c) for c in ("year", "month", "day")])


def archive_relayout(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the legacy archive by event date, identical lines once and
    cut-off lines to a rejects folder; returns the new archive as read back."""
    archive, rejects = relayout_lines(tables.archive_lines(spark, base))
    out = new_run_dir(spark, "archive-relayout")
    write_relayout(archive, rejects, f"{out}/archive", f"{out}/rejects")
    return read_text_archive(spark, f"{out}/archive")


def archive_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Per event date: valid topic messages, archived lines, how many match
    (as parsed JSON values, counted with multiplicity), what the archive
    misses or adds, and unreadable archive lines (in the null-date row)."""
    topic = with_payload_checks(tables.feed_messages(spark, base)).where("_valid")
    t = topic.select(event_date(F.col("_text")).alias("event_date"),
                     json_fingerprint(F.col("_text")).alias("fp"))
    good, bad = split_lines(tables.archive_lines(spark, base))
    a = good.select(event_date(F.col("line")).alias("event_date"), json_fingerprint(F.col("line")).alias("fp"))
    tc = t.groupBy("event_date", "fp").agg(F.count(F.lit(1)).alias("tn"))
    ac = a.groupBy("event_date", "fp").agg(F.count(F.lit(1)).alias("an"))
    both = tc.join(ac, (tc.fp == ac.fp) & tc.event_date.eqNullSafe(ac.event_date), "full").select(
        F.coalesce(tc.event_date, ac.event_date).alias("event_date"),
        F.coalesce("tn", F.lit(0)).alias("tn"), F.coalesce("an", F.lit(0)).alias("an"))
    per_day = both.groupBy("event_date").agg(
        F.sum("tn").alias("topic_messages"), F.sum("an").alias("archived_lines"),
        F.sum(F.least("tn", "an")).alias("matched"))
    bad_rows = bad.agg(F.count(F.lit(1)).alias("bad_lines")).where("bad_lines > 0").select(
        F.lit(None).cast("date").alias("event_date"), "bad_lines")
    out = per_day.join(bad_rows, per_day.event_date.eqNullSafe(bad_rows.event_date), "full").select(
        F.coalesce(per_day.event_date, bad_rows.event_date).alias("event_date"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("topic_messages", "archived_lines", "matched")],
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"))
    return out.select("event_date", "topic_messages", "archived_lines", "matched",
                      (F.col("topic_messages") - F.col("matched")).alias("missing"),
                      (F.col("archived_lines") - F.col("matched")).alias("extra"), "bad_lines")


def archive_replay_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-city, per-minute statistics recomputed from the archive, each
    distinct line once, with no watermark."""
    lines = tables.archive_lines(spark, base).select("line").distinct()
    decoded = decode_lines(lines, "line", field_list("timestamp", "city", *STAT_FIELDS))
    return window_stats(decoded, "1 minute")


def compact_archive(lines: DataFrame, path: str, target_bytes: int = 128 * ONE_MB) -> None:
    """Rewrite an archive into one folder per day with few files of about
    `target_bytes`, every line kept once per input row. `path` must be new."""
    write_by_day(lines.select(F.col("line").alias("value"), *legacy_day(F.col("path"))), path, target_bytes)


def missing_messages(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid messages of `feed` whose JSON value no complete one of `lines`
    has, as archive lines: topic, partition, offset, value and the UTC date of
    arrival. Of equal messages the first to arrive stands for all."""
    good, _ = split_lines(lines)
    archived = good.select(json_fingerprint(F.col("line")).alias("fp"))
    valid = with_payload_checks(feed).where("_valid")
    first = valid.groupBy(json_fingerprint(F.col("_text")).alias("fp")).agg(
        F.min(F.struct("broker_ts", "topic", "partition", "offset", one_line(F.col("_text")).alias("value"))).alias("m"))
    missing = first.join(archived, "fp", "left_anti").select("m.*")
    return missing.select("topic", "partition", "offset", "value", *utc_ymd("broker_ts"))


def archive_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Archive what the legacy archive lacks: its gaps, its outage hours and
    what cut-off lines lost. The lines go to year=/month=/day= folders of
    their own beside the archive; returns them with their positions."""
    fill = shared(missing_messages(tables.feed_messages(spark, base), tables.archive_lines(spark, base)))
    write_by_day(fill, f"{new_run_dir(spark, 'archive-gap-fill')}/archive", 128 * ONE_MB)
    return fill


def archive_compaction(spark: SparkSession, base: str, target_bytes: int = 128 * ONE_MB) -> DataFrame:
    """Compact the legacy archive's small files into a few large files per
    day; returns the compacted archive as read back."""
    out = f"{new_run_dir(spark, 'archive-compaction')}/archive"
    compact_archive(tables.archive_lines(spark, base), out, target_bytes)
    return read_text_archive(spark, out)


def archive_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per archive day: files, lines, bytes, the largest file and how many
    files are under 1 MiB (a file's size is its lines' UTF-8 bytes plus a
    newline each)."""
    lines = tables.archive_lines(spark, base)
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))
    files = files.select("*", *legacy_day(F.col("path")))
    return files.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("bytes").cast("bigint").alias("bytes"), F.max("bytes").alias("largest_file_bytes"),
        F.count(F.when(F.col("bytes") < ONE_MB, 1)).alias("small_files"))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the jobs above with it.
ARCHIVE_FILE_REPORT_SQL = """
WITH files AS (
  SELECT path, count(*) AS lines, sum(octet_length(encode(line)) + 1) AS bytes,
         CAST(regexp_extract(path, '^/listing-archive/(\\d+)/(\\d+)/(\\d+)/', 1) AS INTEGER) AS year,
         CAST(regexp_extract(path, '^/listing-archive/(\\d+)/(\\d+)/(\\d+)/', 2) AS INTEGER) AS month,
         CAST(regexp_extract(path, '^/listing-archive/(\\d+)/(\\d+)/(\\d+)/', 3) AS INTEGER) AS day
  FROM archive_lines GROUP BY path
)
SELECT year, month, day, count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(bytes) AS BIGINT) AS bytes, CAST(max(bytes) AS BIGINT) AS largest_file_bytes,
       count(*) FILTER (WHERE bytes < 1048576) AS small_files
FROM files GROUP BY year, month, day
"""

ARCHIVE_RELAYOUT_SQL = """
WITH good AS (
  SELECT DISTINCT line AS value FROM archive_lines WHERE json_valid(line)
), dated AS (
  SELECT value, CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                     THEN epoch_ms(CAST(value ->> '$.timestamp' AS BIGINT)) END AS ts
  FROM good
)
SELECT value, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day
FROM dated
"""

ARCHIVE_COMPACTION_SQL = """
SELECT line AS value,
       CAST(regexp_extract(path, '^/listing-archive/(\\d+)/(\\d+)/(\\d+)/', 1) AS INTEGER) AS year,
       CAST(regexp_extract(path, '^/listing-archive/(\\d+)/(\\d+)/(\\d+)/', 2) AS INTEGER) AS month,
       CAST(regexp_extract(path, '^/listing-archive/(\\d+)/(\\d+)/(\\d+)/', 3) AS INTEGER) AS day
FROM archive_lines
"""
