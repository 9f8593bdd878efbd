"""More jobs against plain-Python computations on the test tables."""

import collections
import math

from listingflow.plans import current, feed_health, statistics
from listingflow.streaming import jobs
from tests import reference as ref
from tests.helpers import rows_of, same_table
from tests.test_current import latest
from tests.test_statistics import _decoded
from tests.test_streaming import WCOLS


def test_dedup_feed(spark, base):
    groups = collections.defaultdict(list)
    for m in ref.load(base, "feed_messages"):
        if m["value"] is not None:
            groups[(m["key"], m["value"])].append(m)
    want = []
    for ms in groups.values():
        first = min(ms, key=lambda m: (ref.as_utc(m["broker_ts"]), m["partition"], m["offset"]))
        want.append((first["topic"], first["partition"], first["offset"], len(ms)))
    got = rows_of(jobs.dedup_feed(spark, base), ["topic", "partition", "offset", "copies"])
    assert sorted(got) == sorted(want)


def test_upsert_table_equals_batch(spark, base):
    want = rows_of(statistics.city_minute_stats_batch(spark, base), WCOLS)
    same_table(rows_of(jobs.city_minute_stats_upsert(spark, base), WCOLS), want, 2)


def test_streamed_latest_state_equals_batch(spark, base):
    cols = ["zpid", *current.LATEST_STATE_FIELDS, "versions"]
    want = rows_of(current.listing_latest_state(spark, base), cols)
    same_table(rows_of(jobs.listing_latest_state(spark, base), cols), want, 1)


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def test_comparable_listings_brute_force(spark, base):
    pts = [r for r in latest(base) if r["latitude"] is not None and r["longitude"] is not None
           and r["homeType"] is not None and r["bedrooms"] is not None and r["canonical"] is not None]
    groups = collections.defaultdict(list)
    for r in pts:
        groups[(r["canonical"], r["homeType"], r["bedrooms"])].append(r)
    want = []
    for rs in groups.values():
        for r in rs:
            others = sorted((_hav((r["latitude"], r["longitude"]), (o["latitude"], o["longitude"])), o["zpid"])
                            for o in rs if o["zpid"] != r["zpid"])
            want += [(r["zpid"], i + 1, z, d) for i, (d, z) in enumerate(others[:5])]
    got = rows_of(current.comparable_listings(spark, base))
    same_table(got, want, 2)


def test_event_lag_quantiles_within_rank_error(spark, base):
    lags = collections.defaultdict(list)
    for r in _decoded(base):
        if r["timestamp"] is not None:
            hour = r["broker_ts"].replace(minute=0, second=0, microsecond=0)
            lags[hour].append((r["broker_ts"] - r["timestamp"]).total_seconds())
    for row in feed_health.event_lag_quantiles(spark, base).collect():
        xs = sorted(lags[ref.as_utc(row["hour_start"])])
        n = len(xs)
        assert row["n"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[name]
            lo = sum(1 for x in xs if x < v - 1e-9)
            hi = sum(1 for x in xs if x <= v + 1e-9)
            tol = 0 if n < 100 else 0.01 * n
            assert lo - tol <= q * n <= hi + tol, (row["hour_start"], name, v, lo, hi, q * n)


def test_city_name_normalization(spark, base):
    canon = ref.canonical_map(ref.load(base, "cities"))
    counts = collections.Counter(r["city"] for r in _decoded(base))
    want = [(c, canon.get(ref.caseless_key(c)), n) for c, n in counts.items()]
    same_table(rows_of(feed_health.city_name_normalization(spark, base)), want, 1)


def test_activity_by_hour(spark, base):
    canon = ref.canonical_map(ref.load(base, "cities"))
    msgs = collections.Counter()
    ids = collections.defaultdict(set)
    for r in _decoded(base):
        if r["timestamp"] is not None:
            k = (canon.get(ref.caseless_key(r["city"])), r["timestamp"].hour)
            msgs[k] += 1
            if r["zpid"] is not None:
                ids[k].add(r["zpid"])
    want = [(c, h, n, len(ids[(c, h)])) for (c, h), n in msgs.items()]
    same_table(rows_of(statistics.activity_by_hour(spark, base)), want, 2)


def test_city_rank_by_price(spark, base):
    canon = ref.canonical_map(ref.load(base, "cities"))
    groups = collections.defaultdict(list)
    for r in _decoded(base):
        c = canon.get(ref.caseless_key(r["city"]))
        if r["timestamp"] is not None and r["price"] is not None and c is not None:
            groups[(r["timestamp"].replace(minute=0, second=0, microsecond=0), c)].append(r["price"])
    avgs = {k: sum(v) / len(v) for k, v in groups.items()}
    want = []
    for (h, c), a in avgs.items():
        higher = sorted({round(x, 6) for (h2, _), x in avgs.items() if h2 == h and round(x, 6) > round(a, 6)})
        want.append((h, c, len(groups[(h, c)]), a, len(higher) + 1))
    same_table(rows_of(statistics.city_rank_by_price(spark, base)), want, 2)
