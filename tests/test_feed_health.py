"""Feed health reports against plain-Python computations."""

import bisect
import collections
import datetime as dt

from listingflow.plans import feed_health
from listingflow.schema import FIELD_NAMES
from tests import reference as ref
from tests.helpers import rows_of, same_table
from tests.test_statistics import _decoded


def test_late_message_report(spark, base):
    rows = [r for r in _decoded(base) if r["timestamp"] is not None]
    rows.sort(key=lambda r: r["broker_ts"])
    times = [r["broker_ts"] for r in rows]
    prefix = []
    m = None
    for r in rows:
        m = r["timestamp"] if m is None else max(m, r["timestamp"])
        prefix.append(m)
    per = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        i = bisect.bisect_left(times, r["broker_ts"])
        best = prefix[i - 1] if i > 0 else None
        ts = r["timestamp"]
        start = ts.replace(second=0, microsecond=0)
        late = best is not None and start + dt.timedelta(minutes=1) <= best - dt.timedelta(minutes=1)
        d = per[r["broker_ts"].date()]
        d[0] += 1
        d[1] += late
    want = [(d, n, k, k / n) for d, (n, k) in per.items()]
    same_table(rows_of(feed_health.late_message_report(spark, base)), want, 1)


def test_field_quality_law(spark, base):
    objects = 0
    for m in ref.load(base, "feed_messages"):
        t = ref.payload_text(m["value"])
        if t is not None and ref.is_json(t) and isinstance(ref.parse_json(t), dict):
            objects += 1
    got = feed_health.field_quality_report(spark, base).collect()
    assert [r["field"] for r in got] == FIELD_NAMES
    for r in got:
        assert r["present"] + r["nulls"] + r["missing"] + r["wrong_type"] == objects


def test_consumer_lag_bounds(spark, base):
    for r in feed_health.consumer_lag(spark, base).collect():
        assert 0 <= r["lag"] <= r["log_end"] - r["log_start"]
        assert r["ahead"] == (r["committed_offset"] > r["log_end"])
        assert r["lost"] == (r["committed_offset"] < r["log_start"])


def test_start_offsets_law(spark, base):
    at = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    msgs = ref.load(base, "feed_messages")
    for r in feed_health.start_offsets_for_time(spark, base).collect():
        part = [m for m in msgs if m["topic"] == r["topic"] and m["partition"] == r["partition"]]
        after = {m["offset"] for m in part if ref.as_utc(m["broker_ts"]) >= at}
        assert {m["offset"] for m in part if m["offset"] >= r["start_offset"]} == after
        assert r["messages_after"] == len(after)


def test_open_house_parse(spark):
    """Open-house texts made up for the test."""
    from pyspark.sql import functions as F

    texts = ["Sat. 4pm-7pm", "Sun. 12am-12pm", "Mon. 11am-1am", "Sat 4pm-7pm", "Sat. 13pm-2pm", "sat. 4pm-5pm"]
    df = spark.createDataFrame([(t,) for t in texts], "open_house string")
    from listingflow.plans.feed_health import OPEN_HOUSE_PATTERN, _hour24

    ok = F.col("open_house").rlike(OPEN_HOUSE_PATTERN)
    def part(i):
        return F.regexp_extract("open_house", OPEN_HOUSE_PATTERN, i)

    got = df.select("open_house", F.when(ok, _hour24(part(2), part(3))).alias("s"),
                    F.when(ok, _hour24(part(4), part(5))).alias("e")).collect()
    assert [(r["s"], r["e"]) for r in got] == [(16, 19), (0, 12), (11, 1), (None, None), (None, None), (None, None)]
