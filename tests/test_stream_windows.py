"""Windowed append streams: exactly the windows closed by the watermark,
and the watermark timeline over several triggers (made-up rows)."""

import collections
import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from listingflow.streaming import jobs
from listingflow.streaming.runtime import await_query
from tests import reference as ref
from tests.helpers import rows_of, same_table
from tests.test_statistics import _decoded, _measures, minute_windows

UTC = dt.timezone.utc
COLS = ["window_start", "city", "window_end", "average_price", "total_living_area", "average_zestimate",
        "total_bedrooms"]


def _closed(groups, length, rows):
    cutoff = max(r["timestamp"] for r in rows if r["timestamp"] is not None) - dt.timedelta(minutes=1)
    return [(s, c, s + length, *_measures(rs)) for (s, c), rs in groups.items() if s + length <= cutoff]


def test_hour_stream(spark, base):
    rows = _decoded(base)
    want = _closed(minute_windows(rows, 60), dt.timedelta(hours=1), rows)
    same_table(rows_of(jobs.city_hour_stats(spark, base), COLS), want, 2)


def test_sliding_stream(spark, base):
    rows = _decoded(base)
    groups = collections.defaultdict(list)
    for r in rows:
        if r["timestamp"] is None:
            continue
        sec = int(r["timestamp"].timestamp() * 1000) // 1000
        first = sec - sec % 300
        for start in (first, first - 300):
            groups[(dt.datetime.fromtimestamp(start, UTC), r["city"])].append(r)
    want = _closed(groups, dt.timedelta(minutes=10), rows)
    same_table(rows_of(jobs.city_sliding_stats(spark, base), COLS), want, 2)


def test_file_stream_over_archive(spark, base):
    lines = ref.load(base, "archive_lines")
    rows = [ref.decode(r["line"].encode()) for r in lines]
    want = _closed(minute_windows(rows), dt.timedelta(minutes=1), rows)
    same_table(rows_of(jobs.file_stream_city_stats(spark, base), COLS), want, 2)


def _payload(sec, city="A"):
    # A made-up listing message at `sec` seconds after 2024-01-01 00:00 UTC.
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return json.dumps({"timestamp": int((t0 + dt.timedelta(seconds=sec)).timestamp() * 1000), "city": city,
                       "bedrooms": 1})


def test_watermark_timeline(spark, tmp_path):
    """One file per trigger; late rows are judged by the previous trigger's
    watermark against their window's end."""
    batches = [[10, 50], [200], [20], [30, 130, None], [400], [401], []]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    run = tempfile.mkdtemp(prefix="timeline-")
    feed = (spark.readStream.format("text").option("maxFilesPerTrigger", "1").load(str(inbox))
            .select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                    F.current_timestamp().alias("broker_ts"), F.lit(None).cast("binary").alias("key"),
                    F.encode("value", "UTF-8").alias("value")))
    stats = jobs.city_window_stats(feed)
    for i, secs in enumerate(batches):
        path = inbox / f"b{i:02d}.json"
        path.write_text("".join((_payload(s) if s is not None else json.dumps({"city": "A"})) + "\n" for s in secs))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    q = (stats.writeStream.format("parquet").outputMode("append").option("path", f"{run}/out")
         .option("checkpointLocation", f"{run}/cp").trigger(availableNow=True).start())
    await_query(q)
    got = {(r["window_start"].replace(tzinfo=UTC) - dt.datetime(2024, 1, 1, tzinfo=UTC)).total_seconds():
           r["total_bedrooms"] for r in spark.read.parquet(f"{run}/out").collect()}
    assert got == {0: 3, 120: 1, 180: 1}
