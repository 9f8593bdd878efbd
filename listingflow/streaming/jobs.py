"""Streaming jobs of the listing feed.

Each job reads the topic (here: the parquet export of the topic in the
tables folder, streamed as files), runs its query over everything
available now under its own checkpoint and returns what its sink holds.
The same query functions run unchanged on `sources.topic.read_topic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listingflow.functions.payloads import one_line
from listingflow.functions.times import utc_ymd
from listingflow.operators.decode import decode_feed, decode_lines, field_list
from listingflow.operators.payload_checks import json_lines, with_payload_checks
from listingflow.operators.stats import STAT_COLUMNS, STAT_FIELDS, group_stats, window_stats
from listingflow.operators.versions import COPY_KEY, message_copies
from listingflow.schema import ARCHIVE_SCHEMA
from listingflow.sources.topic import read_feed_files, stream_table
from listingflow.streaming.runtime import await_query, new_run_dir, run_to_parquet, state_partitions
from listingflow.streaming.sinks import SnapshotSink, UpsertTable, document_id, print_rows, read_bulk, write_index, write_topic

FEED_FILES = "feed_messages.parquet"
WINDOW_COLUMNS = ["window_start", "window_end", "city", *STAT_COLUMNS]


def feed_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None,
                pattern: str | None = FEED_FILES) -> DataFrame:
    """The topic's parquet export in `base` as a stream; with `pattern`
    None, every parquet file in the folder (new files join later triggers)."""
    return read_feed_files(spark, base, pattern or "*", max_files_per_trigger)


def city_window_stats(feed: DataFrame, duration: str = "1 minute", slide: str | None = None,
                      watermark: str | None = "1 minute") -> DataFrame:
    """Per-city statistics per event-time window of a topic stream; with a
    watermark, append mode emits each window once, when it closes."""
    decoded = decode_feed(feed, field_list("timestamp", "city", *STAT_FIELDS), keep=[])
    return window_stats(decoded, duration, slide, watermark)


def index_documents(stats: DataFrame) -> DataFrame:
    return stats.select(document_id().alias("doc_id"), *WINDOW_COLUMNS)


def _start(writer: DataStreamWriter, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that ends with the input available now, or keeps running."""
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _append_windows(spark: SparkSession, base: str, name: str, duration: str, slide: str | None = None) -> DataFrame:
    run = new_run_dir(spark, name)
    stats = city_window_stats(feed_stream(spark, base), duration, slide, "1 minute")
    with state_partitions(spark):
        run_to_parquet(stats, f"{run}/out", f"{run}/checkpoint", name)
    return spark.read.parquet(f"{run}/out")


def stats_to_index(feed: DataFrame, run: str, index: str | None = None,
                   es_options: dict[str, str] | None = None, available_now: bool = True):
    """Start the flagship query on a topic stream: per-city, per-minute
    statistics, one-minute watermark, each finished window appended once to
    the index under `run`/checkpoint. Restarting on the same `run` resumes
    from the checkpoint with its watermark and state. Without an index name
    the documents go to the parquet folder `run`/index."""
    spark = feed.sparkSession
    docs = index_documents(city_window_stats(feed))
    with state_partitions(spark):
        return write_index(docs, f"{run}/checkpoint", "city_minute_stats_to_index", index=index,
                           path=None if index else f"{run}/index", es_options=es_options,
                           available_now=available_now)


def city_minute_stats_to_index(spark: SparkSession, base: str) -> DataFrame:
    """The flagship stream over the topic's parquet export; returns the
    documents the index received."""
    run = new_run_dir(spark, "city-minute-stats-to-index")
    await_query(stats_to_index(feed_stream(spark, base), run))
    return spark.read.parquet(f"{run}/index")


def index_bulk_documents(spark: SparkSession, base: str, index: str = "example_index") -> DataFrame:
    """The flagship stream as bulk requests for any search server: for each
    finished window an action line with the document's id and the document
    itself, with the window's bounds in epoch milliseconds. Returns the
    requests as read back."""
    run = new_run_dir(spark, "index-bulk-documents")
    docs = index_documents(city_window_stats(feed_stream(spark, base)))
    with state_partitions(spark):
        await_query(write_index(docs, f"{run}/checkpoint", "index_bulk_documents", path=f"{run}/requests", bulk_index=index,
                                available_now=True))
    return read_bulk(spark, f"{run}/requests")


def _console_query(stats: DataFrame, run: str, name: str, echo: bool, available_now: bool = True):
    sink = SnapshotSink(f"{run}/console", echo=echo)
    writer = stats.writeStream.outputMode("complete").foreachBatch(sink)
    return _start(writer, f"{run}/console-checkpoint", name, available_now), sink


def city_minute_stats_console(spark: SparkSession, base: str, echo: bool = True) -> DataFrame:
    """Running per-city, per-minute statistics in complete mode: every
    trigger prints the whole result table (cells not truncated) and keeps it
    as a snapshot; no window is evicted and no row dropped as late."""
    run = new_run_dir(spark, "city-minute-stats-console")
    stats = city_window_stats(feed_stream(spark, base), watermark=None)
    with state_partitions(spark):
        q, sink = _console_query(stats, run, "city_minute_stats_console", echo)
        await_query(q)
    return sink.read(spark).select(*WINDOW_COLUMNS)


def start_fan_out(feed: DataFrame, run: str, echo: bool = True, index: str | None = None,
                  es_options: dict[str, str] | None = None, available_now: bool = True):
    """Start two queries over one topic stream, each with its own checkpoint
    under `run`: finished windows to the search index (`run`/index without an
    index name) and the running table to the console. Returns the queries, to
    wait for with `run_together`, and the console's sink."""
    with state_partitions(feed.sparkSession):
        index_q = write_index(index_documents(city_window_stats(feed)), f"{run}/index-checkpoint", "fan_out_index",
                              index=index, path=None if index else f"{run}/index", es_options=es_options,
                              available_now=available_now)
        console_q, sink = _console_query(city_window_stats(feed, watermark=None), run, "fan_out_console", echo, available_now)
    return [index_q, console_q], sink


def city_stats_fan_out(spark: SparkSession, base: str, echo: bool = False) -> DataFrame:
    """The fan-out over the topic's export up to its end. The job waits on
    both queries; when either fails the other is stopped and the job fails.
    Returns both sinks' rows tagged by sink."""
    run = new_run_dir(spark, "city-stats-fan-out")
    queries, sink = start_fan_out(feed_stream(spark, base), run, echo)
    run_together(spark, queries)
    index_rows = spark.read.parquet(f"{run}/index").select(F.lit("index").alias("sink"), *WINDOW_COLUMNS)
    console_rows = sink.read(spark).select(F.lit("console").alias("sink"), *WINDOW_COLUMNS)
    return index_rows.unionByName(console_rows)


def run_together(spark: SparkSession, queries: list) -> None:
    """Wait until every query has ended; if one fails, stop the rest and
    raise its error."""
    from pyspark.errors import StreamingQueryException

    active = list(queries)
    while active:
        try:
            spark.streams.awaitAnyTermination()
        except StreamingQueryException:
            pass
        spark.streams.resetTerminated()
        for q in list(active):
            if q.isActive:
                continue
            active.remove(q)
            if q.exception() is not None:
                for other in active:
                    other.stop()
                raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def city_sliding_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-city statistics over ten-minute windows sliding every five
    minutes, emitted once final under a one-minute watermark."""
    return _append_windows(spark, base, "city-sliding-stats", "10 minutes", "5 minutes")


def city_hour_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-city statistics per UTC hour, emitted once final under a
    one-minute watermark."""
    return _append_windows(spark, base, "city-hour-stats", "1 hour")


def city_type_stats(spark: SparkSession, base: str) -> DataFrame:
    """Statistics per raw city and home type over all time, kept current in
    complete mode; every decoded row counts, whatever its event time."""
    run = new_run_dir(spark, "city-type-stats")
    decoded = decode_feed(feed_stream(spark, base), field_list("city", "homeType", *STAT_FIELDS), keep=[])
    stats = group_stats(decoded, ("city", "homeType"))
    sink = SnapshotSink(f"{run}/table")
    with state_partitions(spark):
        q = (stats.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", f"{run}/checkpoint").queryName("city_type_stats")
             .trigger(availableNow=True).start())
        await_query(q)
    return sink.read(spark)


def city_minute_stats_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Per-city, per-minute statistics kept current in a table keyed by
    (window_start, city): each trigger's changed groups replace the stored
    rows, so late rows still correct their window."""
    run = new_run_dir(spark, "city-minute-stats-upsert")
    stats = city_window_stats(feed_stream(spark, base), watermark=None)
    table = UpsertTable(f"{run}/table", ["window_start", "city"])
    with state_partitions(spark):
        q = (stats.writeStream.outputMode("update").foreachBatch(table)
             .option("checkpointLocation", f"{run}/checkpoint").queryName("city_minute_stats_upsert")
             .trigger(availableNow=True).start())
        await_query(q)
    return table.read(spark).select(*WINDOW_COLUMNS)


def listing_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the topic into a current-listings table: a stateful aggregate
    keeps each listing's newest version (event time, then broker time,
    partition, offset) and its version count; each trigger merges the
    changed listings into the table, so an older version never replaces a
    newer one and a replayed trigger rewrites the same rows."""
    from listingflow.operators.versions import latest_versions
    from listingflow.plans.current import LATEST_STATE_FIELDS

    run = new_run_dir(spark, "listing-latest-state")
    fields = field_list("zpid", *LATEST_STATE_FIELDS)
    decoded = decode_feed(feed_stream(spark, base), fields)
    latest = latest_versions(decoded, fields)
    table = UpsertTable(f"{run}/table", ["zpid"])
    with state_partitions(spark):
        q = (latest.writeStream.outputMode("update").foreachBatch(table)
             .option("checkpointLocation", f"{run}/checkpoint").queryName("listing_latest_state")
             .trigger(availableNow=True).start())
        await_query(q)
    return table.read(spark).select("zpid", *LATEST_STATE_FIELDS, "versions")


def start_tail(feed: DataFrame, run: str, echo: bool = True, available_now: bool = True) -> StreamingQuery:
    """Start passing every message of a topic stream, decoded without a
    schema (one line of JSON text, or null with is_valid false), to the
    operators: each trigger's messages are kept under `run`/messages and, with
    `echo`, all printed by the tasks that read them. Without `available_now`
    it keeps running; restarted on the same `run` it goes on where it stopped."""
    def show(batch: DataFrame, batch_id: int) -> None:
        path = f"{run}/messages/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        if echo:
            print_rows(batch.sparkSession.read.parquet(path), f"Batch: {batch_id}")

    return _start(json_lines(feed).writeStream.foreachBatch(show), f"{run}/checkpoint", "tail_records", available_now)


def read_tail(feed: DataFrame, run: str) -> DataFrame:
    """The messages that the tail under `run` has passed on."""
    return feed.sparkSession.read.schema(json_lines(feed).schema).parquet(f"{run}/messages/batch=*")


def tail_records(spark: SparkSession, base: str, echo: bool = True) -> DataFrame:
    """Tail the topic's export up to its end; returns every message."""
    run = new_run_dir(spark, "tail-records")
    feed = feed_stream(spark, base)
    await_query(start_tail(feed, run, echo))
    return read_tail(feed, run)


def dedup_feed(spark: SparkSession, base: str) -> DataFrame:
    """Producer retries removed, as a stream: one row per group of messages
    with equal key and payload, the earliest copy with the group's size. A
    later copy updates the row of its group."""
    run = new_run_dir(spark, "dedup-feed")
    table = UpsertTable(f"{run}/table", COPY_KEY)
    copies = message_copies(feed_stream(spark, base))
    with state_partitions(spark):
        await_query(_start(copies.writeStream.outputMode("update").foreachBatch(table), f"{run}/checkpoint", "dedup_feed"))
    return table.read(spark).drop(*COPY_KEY)


def archive_streams(feed: DataFrame, path: str, rejects_path: str, checkpoint_root: str,
                    partition_time: str = "broker_ts", available_now: bool = True):
    """Start the archiving queries: every valid message as one JSON line in
    year=/month=/day= folders of `partition_time` (UTC), and every invalid
    one to the rejects folder with its position and raw payload. File sinks
    commit each batch once, so restarts neither lose nor repeat messages,
    and a trigger without data writes no file. Without `available_now` they
    keep running."""
    checked = with_payload_checks(feed)
    ts = F.col(partition_time)
    good = checked.where("_valid").select(
        one_line(F.col("_text")).alias("value"),
        *utc_ymd(ts))
    bad = checked.where("not _valid").select("topic", "partition", "offset", F.col("value").alias("payload"))
    archive_q = _start(good.writeStream.format("text").partitionBy("year", "month", "day").option("path", path),
                       f"{checkpoint_root}/archive", "archive_records", available_now)
    rejects_q = _start(bad.writeStream.format("parquet").option("path", rejects_path),
                       f"{checkpoint_root}/rejects", "archive_rejects", available_now)
    return archive_q, rejects_q


def archive_topic_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Archive every valid topic message as a JSON line under its UTC broker
    date; returns the archive as read back."""
    from listingflow.plans.archive import read_text_archive

    run = new_run_dir(spark, "archive-topic-by-date")
    qs = archive_streams(feed_stream(spark, base), f"{run}/archive", f"{run}/rejects", f"{run}/checkpoint")
    run_together(spark, list(qs))
    return read_text_archive(spark, f"{run}/archive")


def file_stream_city_stats(spark: SparkSession, base: str, pattern: str = "archive_lines.parquet",
                           max_files_per_trigger: int = 1000) -> DataFrame:
    """The per-city, per-minute statistics stream over archive files instead
    of the topic: a file stream with an explicit schema, oldest files first,
    a bounded number per trigger, each file read once."""
    run = new_run_dir(spark, "file-stream-city-stats")
    lines = stream_table(spark, base, pattern, ARCHIVE_SCHEMA, max_files_per_trigger)
    return _line_stats(spark, lines.select("line"), run)


def file_stream_city_stats_text(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The same stream over a folder of JSON Lines files."""
    run = new_run_dir(spark, "file-stream-city-stats")
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", str(max_files_per_trigger))
             .option("recursiveFileLookup", "true").load(folder).withColumnRenamed("value", "line"))
    return _line_stats(spark, lines, run)


def _line_stats(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    decoded = decode_lines(lines, "line", field_list("timestamp", "city", *STAT_FIELDS))
    stats = window_stats(decoded, "1 minute", None, "1 minute")
    with state_partitions(spark):
        run_to_parquet(stats, f"{run}/out", f"{run}/checkpoint", "file_stream_city_stats")
    return spark.read.parquet(f"{run}/out")


def publish_listings(spark: SparkSession, base: str, brokers: str | None = None,
                     topic: str | None = None) -> DataFrame:
    """Publish the typed listing table as unkeyed JSON messages, once per row,
    as a stream under its own checkpoint: to a Kafka topic when `brokers`
    and `topic` are given, else to a parquet topic folder. Returns the
    offline topic as read back (key, value)."""
    from listingflow.operators.listings_table import as_messages
    from listingflow.schema import SOURCE_SCHEMA

    run = new_run_dir(spark, "publish-listings")
    rows = stream_table(spark, base, "listing_source.parquet", SOURCE_SCHEMA)
    messages = as_messages(rows)
    q = write_topic(messages, brokers, topic, path=f"{run}/topic", checkpoint=f"{run}/checkpoint",
                    name="publish_listings")
    await_query(q)
    if brokers:
        return messages.sparkSession.createDataFrame([], "key binary, value binary")
    return spark.read.parquet(f"{run}/topic")
