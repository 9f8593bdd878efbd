"""Streaming jobs over the topic export against batch and plain-Python
results."""

import collections
import datetime as dt
import io
import json
import os
import re
import subprocess
import sys

from pyspark.sql import functions as F

from listingflow.plans import statistics
from listingflow.plans.feed import write_clean_and_quarantine
from listingflow.plans.source_table import write_validated
from listingflow.sources.tables import read_table
from listingflow.sources.topic import starting_offsets
from listingflow.streaming import jobs, listing_streams
from listingflow.streaming.runtime import await_query
from listingflow.streaming.sinks import SnapshotSink, bulk_lines, read_bulk
from tests import reference as ref
from tests.conftest import data_dir
from tests.helpers import rows_of, same_table
from tests.test_statistics import _decoded, _measures

WCOLS = ["window_start", "city", "window_end", "average_price", "total_living_area", "average_zestimate",
         "total_bedrooms"]


def test_index_holds_exactly_the_closed_windows(spark, base):
    rows = _decoded(base)
    cutoff = max(r["timestamp"] for r in rows if r["timestamp"] is not None) - dt.timedelta(minutes=1)
    batch = rows_of(statistics.city_minute_stats_batch(spark, base), WCOLS)
    want = [r for r in batch if r[2] <= cutoff]
    got_df = jobs.city_minute_stats_to_index(spark, base)
    same_table(rows_of(got_df, WCOLS), want, 2)
    ids = [r["doc_id"] for r in got_df.select("doc_id").collect()]
    assert len(ids) == len(set(ids))


def test_console_holds_every_window(spark, base):
    want = rows_of(statistics.city_minute_stats_batch(spark, base), WCOLS)
    same_table(rows_of(jobs.city_minute_stats_console(spark, base, echo=False), WCOLS), want, 2)


def test_fan_out_tags_both_sinks(spark, base):
    got = jobs.city_stats_fan_out(spark, base)
    counts = {r["sink"]: r["count"] for r in got.groupBy("sink").count().collect()}
    assert counts["console"] >= counts["index"] > 0


def test_city_type_stats(spark, base):
    groups = collections.defaultdict(list)
    for r in _decoded(base):
        groups[(r["city"], r["homeType"])].append(r)
    want = [(c, t, *_measures(rs)) for (c, t), rs in groups.items()]
    same_table(rows_of(jobs.city_type_stats(spark, base)), want, 2)


def test_archive_topic_by_date(spark, base):
    want = collections.Counter()
    for m in ref.load(base, "feed_messages"):
        text = ref.payload_text(m["value"])
        if ref.is_json(text):
            b = ref.as_utc(m["broker_ts"])
            want[(text.replace("\r", "").replace("\n", ""), b.year, b.month, b.day)] += 1
    got = collections.Counter(tuple(r) for r in jobs.archive_topic_by_date(spark, base).collect())
    assert got == want


def test_publish_round_trip(spark, base):
    src = ref.load(base, "listing_source")
    pub = jobs.publish_listings(spark, base).collect()
    assert len(pub) == len(src) and all(r["key"] is None for r in pub)
    decoded = collections.Counter()
    for r in pub:
        d = ref.decode(bytes(r["value"]))
        decoded[(d["zpid"], d["timestamp"], d["price"], d["city"], d["bedrooms"])] += 1
    want = collections.Counter()
    for s in src:
        ts = ref.as_utc(s["event_time"])
        ts = None if ts is None else ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        want[(s["zpid"], ts, s["price"], s["city"], s["bedrooms"])] += 1
    assert decoded == want


def test_price_drop_alerts(spark, base):
    vs = [r for r in _decoded(base) if r["zpid"] is not None and r["price"] is not None]
    vs.sort(key=lambda r: (r["zpid"], r["broker_ts"], r["partition"], r["offset"]))
    want, prev = [], None
    for r in vs:
        if prev is not None and prev["zpid"] == r["zpid"] and prev["price"] > 0 and r["price"] <= 0.95 * prev["price"]:
            want.append((r["topic"], r["partition"], r["offset"], prev["price"], r["price"]))
        prev = r
    got = rows_of(listing_streams.price_drop_alerts(spark, base),
                  ["topic", "partition", "offset", "previous_price", "new_price"])
    assert sorted(got) == sorted(want)


def test_listing_sessions(spark, base):
    per = collections.defaultdict(list)
    for r in _decoded(base):
        if r["zpid"] is not None and r["timestamp"] is not None:
            per[r["zpid"]].append(r["timestamp"])
    want = []
    gap = dt.timedelta(minutes=30)
    for z, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= gap:
                want.append((z, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        want.append((z, start, last + gap, n))
    same_table(rows_of(listing_streams.listing_sessions(spark, base)), want, 2)


def test_upsert_table_compaction(spark, tmp_path):
    """Rows made up for the test: three batches merged by key, compacted
    after the second; the newest row per key wins, null keys included."""
    from listingflow.streaming.sinks import UpsertTable

    table = UpsertTable(str(tmp_path / "t"), ["k"], compact_every=1)
    table(spark.createDataFrame([("a", 1), (None, 1), ("b", 1)], "k string, v int"), 0)
    table(spark.createDataFrame([("a", 2), (None, 2)], "k string, v int"), 1)
    table(spark.createDataFrame([("b", 3)], "k string, v int"), 2)
    table(spark.createDataFrame([("b", 3)], "k string, v int"), 2)
    got = sorted((r["k"] or "", r["v"]) for r in table.read(spark).collect())
    assert got == [("", 2), ("a", 2), ("b", 3)]


def test_closed_sessions_only(spark, base):
    rows = listing_streams.listing_sessions(spark, base, closed_only=True).collect()
    cutoff = max(r["timestamp"] for r in _decoded(base) if r["timestamp"] is not None) - dt.timedelta(minutes=1)
    assert rows and all(ref.as_utc(r["session_end"]) <= cutoff for r in rows)


def test_bulk_requests_hold_every_document(spark, base):
    requests = jobs.index_bulk_documents(spark, base, "listing-stats")
    columns = [*WCOLS[:2], "doc_id", *WCOLS[2:]]
    same_table(rows_of(requests, columns), rows_of(jobs.city_minute_stats_to_index(spark, base), columns), 2)
    for r in requests.collect():
        assert json.loads(r["action"]) == {"index": {"_index": "listing-stats", "_id": r["doc_id"]}}
        document = json.loads(r["document"])
        assert document["window"]["end"] - document["window"]["start"] == 60_000
        assert set(document) == {"window", "city", "average_price", "total_living_area", "average_zestimate", "total_bedrooms"}


def test_any_city_survives_a_bulk_request(spark, tmp_path):
    names = [None, "", "a\nb\r\n", '"quoted" {"index"', "\u2028 é 中", "back\\slash", '\n{"index"']
    rows = [(f"id {i} {name}", dt.datetime(2026, 3, 2, 1, i), dt.datetime(2026, 3, 2, 1, i + 1), name, None, 3, 1.5, None) for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id string, window_start timestamp, window_end timestamp, city string, average_price double, "
                                       "total_living_area long, average_zestimate double, total_bedrooms long").coalesce(2)
    bulk_lines(docs, "x").write.text(str(tmp_path / "bulk"))
    got = read_bulk(spark, str(tmp_path / "bulk")).drop("action", "document")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_fan_out_fails_as_a_whole(spark, base, tmp_path):
    """When one query of a job fails, the other is stopped and the job
    raises."""
    import pytest

    from listingflow.streaming.jobs import run_together

    def broken_sink(df, batch_id):
        raise ValueError("sink rejected the batch")

    good = (jobs.city_window_stats(jobs.feed_stream(spark, base)).writeStream.format("parquet")
            .option("path", str(tmp_path / "ok")).option("checkpointLocation", str(tmp_path / "cp1"))
            .start())
    bad = (jobs.city_window_stats(jobs.feed_stream(spark, base)).writeStream.foreachBatch(broken_sink)
           .option("checkpointLocation", str(tmp_path / "cp2")).start())
    with pytest.raises(RuntimeError):
        run_together(spark, [good, bad])
    assert not good.isActive and not bad.isActive


def test_price_drops_do_not_depend_on_triggers(spark, base, tmp_path):
    """Partitions advance unevenly over three triggers, each its own restart."""
    feed = read_table(spark, base, "feed_messages")
    ends = feed.groupBy("partition").agg(F.max("offset").alias("top"))
    part = F.least(F.floor(F.col("offset") * (2 + F.col("partition") % 3) / (F.col("top") + 1)), F.lit(2))
    dealt = feed.join(ends, "partition").withColumn("part", part).cache()
    partitions = ends.count()
    for i in range(3):
        dealt.where(F.col("part") == i).select(feed.columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_messages.parquet")
        await_query(listing_streams.watch_price_drops(jobs.feed_stream(spark, str(tmp_path)), f"{tmp_path}/run", partitions))
    got = listing_streams.PriceDropTable(f"{tmp_path}/run/drops", partitions)
    want = listing_streams.price_drop_alerts(spark, base)
    assert sorted(map(tuple, got.read(spark).collect())) == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(f"{tmp_path}/run/drops/alerts/*").count() > 0


def test_a_silent_partition_does_not_hold_back_alerts(spark, tmp_path):
    schema = "topic string, partition int, offset long, broker_ts timestamp, zpid string, timestamp timestamp, price double"

    def versions(*some):
        rows = [("t", part, i, dt.datetime(2026, 3, 2, 10, minute), zpid, None, price) for i, (part, minute, zpid, price) in enumerate(some)]
        return spark.createDataFrame(rows, schema).coalesce(1)

    waiting, patient = (listing_streams.PriceDropTable(f"{tmp_path}/{idle}", 2, idle) for idle in (None, 10))
    for table in (waiting, patient):
        table(versions((0, 0, "a", 100.0), (1, 0, "b", 50.0)), 0)
        table(versions((0, 5, "a", 80.0), (0, 30, "c", 1.0)), 1)
        table(versions((1, 3, "a", 90.0), (0, 50, "a", 70.0), (0, 59, "c", 1.0)), 2)

    def written(table):
        return sorted(r["new_price"] for r in spark.read.parquet(f"{table.path}/alerts/*").collect())

    assert written(waiting) == [] and written(patient) == [80.0]
    assert sorted(r["new_price"] for r in waiting.read(spark).collect()) == [70.0, 80.0, 90.0]
    assert sorted(r["new_price"] for r in patient.read(spark).collect()) == [70.0, 80.0]


def test_running_jobs_take_messages_that_arrive_later(spark, tmp_path):
    base, inbox = data_dir("sf0.001"), str(tmp_path / "inbox")
    messages = read_table(spark, base, "feed_messages")
    messages.where("offset % 2 = 0").write.parquet(f"{inbox}/first")
    feed = jobs.feed_stream(spark, inbox, pattern=None)
    tail = jobs.start_tail(feed, str(tmp_path / "tail"), echo=False, available_now=False)
    archive = jobs.archive_streams(feed, str(tmp_path / "archive"), str(tmp_path / "rejects"), str(tmp_path / "positions"),
                                   available_now=False)
    fan_out, sink = jobs.start_fan_out(feed, str(tmp_path / "fan-out"), echo=False, available_now=False)
    queries = [tail, *archive, *fan_out]
    for q in queries:
        q.processAllAvailable()
    messages.where("offset % 2 = 1").write.parquet(f"{inbox}/second")
    for q in queries:
        q.processAllAvailable()
        q.stop()
    total = messages.count()
    assert spark.read.parquet(str(tmp_path / "tail/messages/batch=*")).count() == total
    assert spark.read.text(str(tmp_path / "archive")).count() + spark.read.parquet(str(tmp_path / "rejects")).count() == total
    want = rows_of(statistics.city_minute_stats_batch(spark, base), WCOLS)
    same_table(rows_of(sink.read(spark), WCOLS), want, 2)


def test_starting_offsets(spark):
    positions = spark.createDataFrame([("a", 0, 5), ("a", 1, 7), ("b", 0, 1)], "topic string, partition int, start_offset long")
    assert json.loads(starting_offsets(positions)) == {"a": {"0": 5, "1": 7}, "b": {"0": 1}}


def test_clean_table_and_quarantine_hold_every_message_once(spark, base, tmp_path):
    messages = read_table(spark, base, "feed_messages")
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    write_clean_and_quarantine(messages, clean, quarantine)
    good, bad = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert good.where("timestamp is null or zpid is null").count() == 0 and bad.where("reason is null").count() == 0
    position = ["topic", "partition", "offset"]
    assert rows_of(good.select(position).union(bad.select(position)).orderBy(position), position) == rows_of(
        messages.orderBy(position), position)


def test_valid_rows_are_written_once(spark, base, tmp_path):
    source = read_table(spark, base, "listing_source")
    checked = write_validated(source, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    clean, failing = spark.read.parquet(str(tmp_path / "clean")), spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.columns == source.columns and clean.distinct().count() == clean.count()
    assert clean.count() + failing.count() == checked.count() == source.distinct().count()


def test_tasks_print_every_message_whole(tmp_path):
    """In a process of its own, whose console can be read. The driver may take
    a small part of the messages' size only. Messages are made up for the test."""
    script = """
import sys
from pyspark.sql import SparkSession, functions as F
from listingflow.streaming import jobs
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.driver.maxResultSize", "200k").config("spark.checkpoint.dir", sys.argv[1] + "/runs").getOrCreate())
value = F.expr("encode(concat('{\\"n\\": ', id, ', \\"text\\": \\"', array_join(transform(sequence(1, 900), x -> hex(hash(id, x))), ''), '\\"}'), 'utf-8')")
rows = spark.range(400).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                               F.lit(None).cast("binary").alias("key"), value.alias("value"), F.current_timestamp().alias("broker_ts"))
rows.repartition(4).write.parquet(sys.argv[1] + "/feed_messages.parquet")
assert jobs.tail_records(spark, sys.argv[1]).count() == 400
"""
    done = subprocess.run([sys.executable, "-c", script, str(tmp_path)], stdout=subprocess.PIPE, stderr=subprocess.STDOUT, text=True,
                          timeout=300, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert done.returncode == 0, done.stdout[-3000:]
    printed = re.findall(r'^t \| 0 \| (\d+) \| \{"n": (\d+), "text": "([0-9A-F]{5000,})"\} \| true$', done.stdout, re.M)
    assert sorted(int(offset) for offset, n, _ in printed if offset == n) == list(range(400))


def test_snapshot_is_printed_row_by_row(spark, tmp_path):
    out = io.StringIO()
    rows = spark.range(300).selectExpr("id", "if(id = 7, null, repeat('x', 50)) AS city")
    SnapshotSink(str(tmp_path / "console"), echo=True, stream=out)(rows.repartition(3), 4)
    lines = out.getvalue().splitlines()
    assert lines[:2] == ["Batch: 4", "id | city"]
    assert sorted(lines[2:]) == sorted(f"{i} | {'NULL' if i == 7 else 'x' * 50}" for i in range(300))
