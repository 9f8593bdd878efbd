"""The whole feed at work: search index, console, archive and record tail side
by side on one topic, and what a restart or late messages do to the index."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.times import utc_timestamp
from listingflow.operators.decode import decode_feed, field_list
from listingflow.operators.materialize import shared
from listingflow.operators.stats import STAT_FIELDS, window_stats
from listingflow.plans.archive import read_text_archive
from listingflow.plans.statistics import DECODED_LISTINGS_SQL
from listingflow.sources import tables
from listingflow.streaming.jobs import (WINDOW_COLUMNS, archive_streams, feed_stream, index_documents, run_together, start_fan_out,
                                        start_tail, stats_to_index)
from listingflow.streaming.runtime import await_query, new_run_dir, restored_watermark
from listingflow.streaming.sinks import SnapshotSink, index_again

CUT = "2026-03-16 00:00:00"


def start_outputs(feed: DataFrame, run: str, echo: bool = True, index: str | None = None,
                  es_options: dict[str, str] | None = None, available_now: bool = False) -> tuple[list, SnapshotSink]:
    """Start all outputs on one topic stream, each with its own checkpoint
    under `run`: finished windows to the search index, the running table to the
    console, messages to the archive by date or to the rejects, and every
    message to the tail. Returns the queries, for `run_together`, which stops
    all when one fails, and the console's sink.

    They keep running unless `available_now`, which lets them read what is
    there in one go, close the windows that it finishes, and end. Started again
    on the same `run`, they go on where they stopped."""
    queries, console = start_fan_out(feed, run, echo, index, es_options, available_now)
    try:
        queries += archive_streams(feed, f"{run}/archive", f"{run}/rejects", f"{run}/archive-checkpoint", available_now=available_now)
        queries.append(start_tail(feed, f"{run}/tail", echo, available_now))
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries, console


def in_steps(messages: DataFrame, step: Column, inbox: str) -> Iterator[None]:
    """Replay stored messages: write those of one value of `step` after the
    other to the folder `inbox`, least first, and let the caller's streams read
    each before the next arrives."""
    for (value,) in sorted(messages.select(step).distinct().collect()):
        messages.where(step == value).write.mode("append").parquet(inbox)
        yield


def utc_week(ts: str) -> Column:
    """The number of the week, from Monday, that holds a time."""
    return F.floor((F.floor(F.unix_micros(ts) / 86_400_000_000) + 3) / 7)


def live_feed_run(spark: SparkSession, base: str, echo: bool = False) -> DataFrame:
    """Replay the topic week by week to all outputs at once; every output
    restarts for each week. Returns the rows of the index and of the console,
    tagged by sink."""
    run = new_run_dir(spark, "live-feed-run")
    for _ in in_steps(tables.feed_messages(spark, base), utc_week("broker_ts"), f"{run}/inbox"):
        queries, console = start_outputs(feed_stream(spark, f"{run}/inbox", pattern=None), run, echo, available_now=True)
        run_together(spark, queries)
    index = spark.read.parquet(f"{run}/index").select(F.lit("index").alias("sink"), *WINDOW_COLUMNS)
    return index.unionByName(console.read(spark).select(F.lit("console").alias("sink"), *WINDOW_COLUMNS))


def _with_windows(decoded: DataFrame) -> DataFrame:
    window = F.window("timestamp", "1 minute")
    return (decoded.where("timestamp is not null").withColumn("window", window)
            .select("*", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")).drop("window"))


def _same_group(a: DataFrame, b: DataFrame) -> Column:
    return (a.window_start == b.window_start) & a.city.eqNullSafe(b.city)


def damaged_windows(decoded: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Windows of the statistics that lost messages as late, recounted over all
    of their messages.

    `decoded` has the messages' event times, cities and measures, and `step`,
    the trigger that read them. A message came too late when its window had
    ended by the greatest event time of earlier triggers less `delay`. Only
    windows with such messages are counted again: `late_messages` of them were
    dropped, and `status` is missing if that was all, so that the index has no
    document, else stale."""
    placed = shared(_with_windows(decoded))
    before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    passed = placed.groupBy("step").agg(F.max("timestamp").alias("latest")).select(
        "step", (F.max("latest").over(before) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    late = placed.join(F.broadcast(passed), "step").where("window_end <= watermark")
    damaged = shared(late.groupBy("window_start", "city").agg(F.count("*").alias("late_messages")))
    affected = placed.join(damaged, _same_group(placed, damaged), "left_semi")
    counted = window_stats(affected, extra=(F.count("*").alias("messages"),))
    status = F.when(F.col("late_messages") == F.col("messages"), "missing").otherwise("stale")
    return counted.join(damaged, _same_group(counted, damaged)).select(
        *[counted[c] for c in WINDOW_COLUMNS], "late_messages", status.alias("status"))


def repair_index(spark: SparkSession, base: str, run: str) -> DataFrame:
    """Recount the windows that the index in `run` lost late messages of, with
    the topic read in weekly steps, and index them again."""
    messages = tables.feed_messages(spark, base).withColumn("step", utc_week("broker_ts"))
    decoded = decode_feed(messages, field_list("timestamp", "city", *STAT_FIELDS), keep=["step"])
    repairs = shared(damaged_windows(decoded))
    index_again(index_documents(repairs), f"{run}/index-corrections")
    return repairs


def index_late_repair(spark: SparkSession, base: str) -> DataFrame:
    """Build the search index from the topic week by week, then repair what
    late messages left wrong in it; returns the corrected windows."""
    run = new_run_dir(spark, "index-late-repair")
    for _ in in_steps(tables.feed_messages(spark, base), utc_week("broker_ts"), f"{run}/inbox"):
        await_query(stats_to_index(feed_stream(spark, f"{run}/inbox", pattern=None), run))
    return repair_index(spark, base, run)


def stats_stream_restart_late_rows(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    """Run the statistics stream up to `cut`, then tell which later messages a
    restart drops, since the watermark in its checkpoint has passed their
    window: `dropped_rows` per window and city, and `counted_rows`, the
    messages that the first run had counted there."""
    run = new_run_dir(spark, "stats-restart-late-rows")
    messages = tables.feed_messages(spark, base)
    messages.where(F.col("broker_ts") < utc_timestamp(cut)).write.parquet(f"{run}/inbox")
    await_query(stats_to_index(feed_stream(spark, f"{run}/inbox", pattern=None), run))
    placed = shared(_with_windows(decode_feed(messages, field_list("timestamp", "city"), keep=["broker_ts"])))
    first = F.col("broker_ts") < utc_timestamp(cut)
    late = placed.where(~first & (F.col("window_end") <= restored_watermark(spark, f"{run}/checkpoint")))
    dropped = shared(late.groupBy("window_start", "window_end", "city").agg(F.count("*").alias("dropped_rows")))
    counted = placed.where(first).join(dropped, _same_group(placed, dropped), "left_semi").groupBy("window_start", "city").agg(
        F.count("*").alias("counted_rows"))
    return dropped.join(counted, _same_group(dropped, counted), "left").select(
        dropped.window_start, "window_end", dropped.city, "dropped_rows", F.coalesce("counted_rows", F.lit(0)).alias("counted_rows"))


def stats_stream_resume(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    """Run the statistics stream over the messages before `cut`, stop, and
    restart it on the same checkpoint for the rest; returns everything that the
    index received."""
    run = new_run_dir(spark, "stats-stream-resume")
    for _ in in_steps(tables.feed_messages(spark, base), F.col("broker_ts") >= utc_timestamp(cut), f"{run}/inbox"):
        await_query(stats_to_index(feed_stream(spark, f"{run}/inbox", pattern=None), run))
    return spark.read.parquet(f"{run}/index").drop("doc_id")


def archive_resume(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    """Archive the messages before `cut`, stop, and restart for the rest, then
    once more without new messages; returns the archive."""
    run = new_run_dir(spark, "archive-resume")

    def archive() -> None:
        run_together(spark, list(archive_streams(feed_stream(spark, f"{run}/inbox", pattern=None), f"{run}/archive", f"{run}/rejects",
                                                 f"{run}/checkpoint")))

    for _ in in_steps(tables.feed_messages(spark, base), F.col("broker_ts") >= utc_timestamp(cut), f"{run}/inbox"):
        archive()
    archive()
    return read_text_archive(spark, f"{run}/archive")


# Reference SQL (DuckDB dialect): windows closed by run 1's watermark hold run-1
# rows only; windows closed later hold rows of both runs.
STATS_STREAM_RESUME_SQL = DECODED_LISTINGS_SQL + """
, marks AS (
  SELECT max(ts) FILTER (WHERE broker_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00') - INTERVAL 1 MINUTE AS w1,
         max(ts) - INTERVAL 1 MINUTE AS w2
  FROM decoded
), placed AS (
  SELECT d.*, date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
         m.w1, m.w2
  FROM decoded d, marks m WHERE ts IS NOT NULL
)
SELECT window_start, window_end, city, avg(price) AS average_price,
       CAST(sum(living_area) AS BIGINT) AS total_living_area, avg(zestimate) AS average_zestimate,
       CAST(sum(bedrooms) AS BIGINT) AS total_bedrooms
FROM placed
WHERE (window_end <= w1 AND broker_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00') OR (window_end > w1 AND window_end <= w2)
GROUP BY 1, 2, 3
"""
