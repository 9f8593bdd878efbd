"""Batch statistics against plain-Python computations over the test tables."""

import collections
import datetime as dt

from listingflow.plans import statistics
from tests import reference as ref
from tests.helpers import rows_of, same_table

UTC = dt.timezone.utc


def _decoded(base):
    return [dict(ref.decode(m["value"]), **{k: m[k] for k in ("topic", "partition", "offset")},
                 broker_ts=ref.as_utc(m["broker_ts"])) for m in ref.load(base, "feed_messages")]


def _measures(rows):
    prices = [r["price"] for r in rows if r["price"] is not None]
    zs = [r["zestimate"] for r in rows if r["zestimate"] is not None]
    la = [r["livingArea"] for r in rows if r["livingArea"] is not None]
    bd = [r["bedrooms"] for r in rows if r["bedrooms"] is not None]
    return (sum(prices) / len(prices) if prices else None, sum(la) if la else None,
            sum(zs) / len(zs) if zs else None, sum(bd) if bd else None)


def minute_windows(rows, minutes=1):
    groups = collections.defaultdict(list)
    for r in rows:
        ts = r["timestamp"]
        if ts is None:
            continue
        epoch = int(ts.timestamp() * 1000) // 1000
        start = dt.datetime.fromtimestamp(epoch - epoch % (60 * minutes), UTC)
        groups[(start, r["city"])].append(r)
    return groups


def test_city_minute_stats_batch(spark, base):
    want = [(s, c, s + dt.timedelta(minutes=1), *_measures(rs)) for (s, c), rs in minute_windows(_decoded(base)).items()]
    got = rows_of(statistics.city_minute_stats_batch(spark, base),
                  ["window_start", "city", "window_end", "average_price", "total_living_area", "average_zestimate",
                   "total_bedrooms"])
    same_table(got, want, 2)


def test_city_type_rollup(spark, base):
    rows = _decoded(base)
    want = []
    by_ct = collections.defaultdict(list)
    by_c = collections.defaultdict(list)
    for r in rows:
        by_ct[(r["city"], r["homeType"])].append(r)
        by_c[r["city"]].append(r)
    want += [("city_type", c, t, *_measures(rs), len(rs)) for (c, t), rs in by_ct.items()]
    want += [("city", c, None, *_measures(rs), len(rs)) for c, rs in by_c.items()]
    want += [("all", None, None, *_measures(rows), len(rows))]
    got = rows_of(statistics.city_type_rollup(spark, base))
    same_table(got, want, 3)


def test_city_day_stats(spark, base):
    groups = collections.defaultdict(list)
    for r in _decoded(base):
        if r["timestamp"] is not None:
            groups[(r["timestamp"].date(), r["city"])].append(r)
    want = [(d, c, *_measures(rs), len(rs), len({r["zpid"] for r in rs if r["zpid"] is not None}))
            for (d, c), rs in groups.items()]
    same_table(rows_of(statistics.city_day_stats(spark, base)), want, 2)


def test_approx_distinct_listings_within_bounds(spark, base):
    canon = ref.canonical_map(ref.load(base, "cities"))
    groups = collections.defaultdict(list)
    for r in _decoded(base):
        if r["zpid"] is not None and r["timestamp"] is not None:
            groups[(canon.get(ref.caseless_key(r["city"])), r["timestamp"].date())].append(r["zpid"])
    got = {(r["city"], r["event_date"]): r for r in statistics.approx_distinct_listings(spark, base).collect()}
    assert set(got) == set(groups)
    for k, zs in groups.items():
        exact = len(set(zs))
        assert got[k]["messages"] == len(zs)
        est = got[k]["listings_estimate"]
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_running_listing_count(spark, base):
    canon = ref.canonical_map(ref.load(base, "cities"))
    first = {}
    for r in _decoded(base):
        if r["zpid"] is None or r["timestamp"] is None:
            continue
        k = (r["timestamp"], r["broker_ts"], r["partition"], r["offset"])
        if r["zpid"] not in first or k < first[r["zpid"]][0]:
            first[r["zpid"]] = (k, r["city"])
    per = collections.Counter((canon.get(ref.caseless_key(c)), k[0].date()) for k, c in first.values())
    want, running = [], collections.Counter()
    for (city, day) in sorted(per, key=lambda x: (str(x[0]), x[1])):
        running[city] += per[(city, day)]
        want.append((city, day, per[(city, day)], running[city]))
    same_table(rows_of(statistics.running_listing_count(spark, base)), want, 2)
