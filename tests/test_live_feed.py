"""Runs of several outputs, restarts and repairs against plain Python."""

import collections
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from listingflow.sources.tables import read_table
from listingflow.streaming import jobs, live
from listingflow.streaming.sinks import SnapshotSink, UpsertTable, folder_ids, read_index
from tests import reference as ref
from tests.helpers import rows_of, same_table
from tests.test_statistics import _measures

MINUTE = dt.timedelta(minutes=1)
CUT = dt.datetime(2026, 3, 16, tzinfo=ref.UTC)
MEASURES = ["average_price", "total_living_area", "average_zestimate", "total_bedrooms"]


@pytest.fixture(scope="module")
def messages(base):
    """Every message with an event time, its window and its week of arrival."""
    out = []
    for m in ref.load(base, "feed_messages"):
        row = ref.decode(m["value"])
        if row["timestamp"] is not None:
            arrived = ref.as_utc(m["broker_ts"])
            start = row["timestamp"].replace(second=0, microsecond=0)
            out.append(row | {"arrived": arrived, "start": start, "end": start + MINUTE, "week": arrived.isocalendar()[:2]})
    return out


def late_by_week(messages):
    """The messages that a run in weekly steps drops."""
    late, passed = [], None
    for week in sorted({m["week"] for m in messages}):
        some = [m for m in messages if m["week"] == week]
        if passed is not None:
            late += [m for m in some if m["end"] <= passed]
        passed = max([m["timestamp"] - MINUTE for m in some] + ([passed] if passed else []))
    return late, passed


def grouped(messages):
    groups = collections.defaultdict(list)
    for m in messages:
        groups[m["start"], m["city"]].append(m)
    return groups


def test_all_outputs_of_a_live_feed(spark, base, messages):
    late, passed = late_by_week(messages)
    kept = grouped([m for m in messages if not any(m is x for x in late)])
    want = [("console", s, c, s + MINUTE, *_measures(rows)) for (s, c), rows in grouped(messages).items()]
    want += [("index", s, c, s + MINUTE, *_measures(rows)) for (s, c), rows in kept.items() if s + MINUTE <= passed]
    got = rows_of(live.live_feed_run(spark, base), ["sink", "window_start", "city", "window_end", *MEASURES])
    assert late
    same_table(got, want, 3)


def test_side_outputs_hold_every_message(spark, base, tmp_path):
    feed = read_table(spark, base, "feed_messages")
    for _ in live.in_steps(feed, F.col("offset") % 2, str(tmp_path / "inbox")):
        stream = jobs.feed_stream(spark, str(tmp_path / "inbox"), pattern=None)
        queries, _ = live.start_outputs(stream, str(tmp_path / "run"), echo=False, available_now=True)
        jobs.run_together(spark, queries)
    archive = collections.Counter(tuple(r) for r in live.read_text_archive(spark, str(tmp_path / "run/archive")).collect())
    assert archive == collections.Counter(tuple(r) for r in jobs.archive_topic_by_date(spark, base).collect())
    assert jobs.read_tail(stream, str(tmp_path / "run/tail")).count() == feed.count()


def test_one_failed_output_stops_the_others(spark, base, tmp_path):
    stream = jobs.feed_stream(spark, base)
    queries, _ = live.start_outputs(stream, str(tmp_path), echo=False)
    failing = stream.select(F.raise_error(F.lit("made to fail"))).writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "failing")).start()
    with pytest.raises(RuntimeError, match="made to fail"):
        jobs.run_together(spark, [*queries, failing])
    assert not any(q.isActive for q in queries)


def test_repaired_index_equals_the_batch_result(spark, base, messages, tmp_path):
    late, passed = late_by_week(messages)
    lost = collections.Counter((m["start"], m["city"]) for m in late)
    every = grouped(messages)
    want = [(s, c, s + MINUTE, *_measures(every[s, c]), n, "missing" if n == len(every[s, c]) else "stale") for (s, c), n in lost.items()]
    columns = ["window_start", "city", "window_end", *MEASURES]
    same_table(rows_of(live.index_late_repair(spark, base), [*columns, "late_messages", "status"]), want, 2)

    run = str(tmp_path)
    for _ in live.in_steps(read_table(spark, base, "feed_messages"), live.utc_week("broker_ts"), f"{run}/inbox"):
        jobs.await_query(jobs.stats_to_index(jobs.feed_stream(spark, f"{run}/inbox", pattern=None), run))
    whole = [(s, c, s + MINUTE, *_measures(rows)) for (s, c), rows in every.items() if s + MINUTE <= passed]
    for _ in range(2):
        live.repair_index(spark, base, run)
        same_table(rows_of(read_index(spark, f"{run}/index", f"{run}/index-corrections"), columns), whole, 2)


def test_late_messages_make_windows_stale_or_missing(spark):
    def at(text):
        return dt.datetime.fromisoformat(f"2026-03-02T{text}+00:00")

    rows = [(0, at("10:00:10"), None, 5.0), (0, at("10:00:50"), "A", 1.0), (0, at("10:30:00"), "A", 2.0), (1, at("10:00:20"), None, 7.0),
            (1, at("10:01:00"), "A", 3.0), (1, at("10:29:30"), "A", 4.0), (1, None, "A", 4.0)]
    decoded = spark.createDataFrame([(*r, 1, 1, 1) for r in rows],
                                    "step int, timestamp timestamp, city string, price double, livingArea int, zestimate int, bedrooms int")
    got = rows_of(live.damaged_windows(decoded), ["window_start", "city", "average_price", "late_messages", "status"])
    assert set(got) == {(at("10:00:00"), None, 6.0, 1, "stale"), (at("10:01:00"), "A", 3.0, 1, "missing")}


def test_restart_drops_what_the_watermark_has_passed(spark, base, messages):
    first = [m for m in messages if m["arrived"] < CUT]
    passed = max(m["timestamp"] for m in first) - MINUTE
    dropped = collections.Counter((m["start"], m["city"]) for m in messages if m["arrived"] >= CUT and m["end"] <= passed)
    counted = collections.Counter((m["start"], m["city"]) for m in first)
    want = [(s, c, s + MINUTE, n, counted[s, c]) for (s, c), n in dropped.items()]
    assert want
    got = live.stats_stream_restart_late_rows(spark, base)
    same_table(rows_of(got, ["window_start", "city", "window_end", "dropped_rows", "counted_rows"]), want, 2)


def test_restarted_statistics(spark, base, messages):
    w1 = max(m["timestamp"] for m in messages if m["arrived"] < CUT) - MINUTE
    w2 = max(m["timestamp"] for m in messages) - MINUTE
    kept = grouped([m for m in messages if m["end"] > w1 or m["arrived"] < CUT])
    want = [(s, c, s + MINUTE, *_measures(rows)) for (s, c), rows in kept.items() if s + MINUTE <= w2]
    same_table(rows_of(live.stats_stream_resume(spark, base), ["window_start", "city", "window_end", *MEASURES]), want, 2)


def test_restarted_archive_equals_one_run(spark, base):
    one = collections.Counter(tuple(r) for r in jobs.archive_topic_by_date(spark, base).collect())
    assert one == collections.Counter(tuple(r) for r in live.archive_resume(spark, base).collect())


def test_storage_stays_bounded_over_many_triggers(spark, tmp_path):
    console, table = SnapshotSink(str(tmp_path / "console"), echo=True, stream=io.StringIO()), UpsertTable(str(tmp_path / "table"), ["id"], 4)
    for batch in range(24):
        rows = spark.range(batch % 5, batch % 5 + 3).withColumn("batch", F.lit(batch)).coalesce(1)
        for sink in (console, table):
            sink(rows, batch)
            if batch % 7 == 0:
                sink(rows, batch)  # replayed after a failure
    assert {r["batch"] for r in console.read(spark).collect()} == {23}
    assert {r["id"]: r["batch"] for r in table.read(spark).collect()} == {0: 20, 1: 21, 2: 22, 3: 23, 4: 23, 5: 23, 6: 19}
    assert len(folder_ids(spark, str(tmp_path / "console"), "batch")) == 2
    assert len(folder_ids(spark, str(tmp_path / "table"), "batch")) <= 8
    assert len(folder_ids(spark, str(tmp_path / "table"), "base")) <= 2
