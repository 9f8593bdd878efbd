"""Ordered per-listing histories, including a listing that holds most rows."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from listingflow.operators.versions import previous_version
from listingflow.plans import feed_health, histories, statistics
from listingflow.streaming import jobs
from tests import reference as ref
from tests.helpers import rows_of, same_table
from tests.test_statistics import _decoded

T0 = dt.datetime(2026, 3, 1)


def test_previous_version_matches_sorted_scan(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 40)}"
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        rows.append((key, ts, rnd.randint(0, 3), i, float(rnd.randint(1, 5))))
    df = spark.createDataFrame(rows, "k string, ts timestamp, p int, o long, v double")
    got = previous_version(df, "k", ["ts", "p", "o"], ["v"], F.date_trunc("minute", "ts"))
    want = {}
    last = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        want[r[3]] = last.get(r[0])
        last[r[0]] = r[4]
    got_map = {r["o"]: r["prev_v"] for r in got.collect()}
    assert got_map == want


def _versions(base, field):
    vs = [r for r in _decoded(base) if r["zpid"] is not None and r["timestamp"] is not None and r[field] is not None]
    vs.sort(key=lambda r: (r["zpid"], r["timestamp"], r["broker_ts"], r["partition"], r["offset"]))
    return vs


def test_listing_change_log(spark, base):
    want = []
    prev = None
    for r in _versions(base, "price"):
        if prev is not None and prev["zpid"] == r["zpid"] and prev["price"] != r["price"]:
            old, new = prev["price"], r["price"]
            want.append((r["topic"], r["partition"], r["offset"], r["zpid"], r["timestamp"], old, new,
                         (new - old) / old * 100 if old != 0 else None))
        prev = r
    same_table(rows_of(histories.listing_change_log(spark, base)), want, 3)


def test_hot_listings_ranked(spark, base):
    got = histories.hot_listings(spark, base).collect()
    by_day = {}
    for r in got:
        by_day.setdefault(r["broker_date"], []).append(r)
    for rows in by_day.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        keys = [(-r["messages"], r["zpid"]) for r in rows]
        assert keys == sorted(keys)


def _newest(rows):
    return max(rows, key=lambda r: (r["timestamp"], r["broker_ts"], r["partition"], r["offset"]))


def test_listing_history_has_no_gaps(spark, base):
    listings = collections.defaultdict(dict)
    for r in _decoded(base):
        if r["zpid"] is not None and r["timestamp"] is not None:
            at = listings[r["zpid"]]
            at[r["timestamp"]] = _newest([r, at.get(r["timestamp"], r)])
    want = []
    for zpid, versions in listings.items():
        periods = []
        for time in sorted(versions):
            state = tuple(versions[time][c] for c in histories.STATE)
            if not periods or periods[-1][1] != state:
                periods.append((time, state))
        ends = [start for start, _ in periods[1:]] + [None]
        want += [(zpid, start, end, *state) for (start, state), end in zip(periods, ends)]
    got = rows_of(histories.listing_history(spark, base))
    same_table(got, want, 2)
    latest = {r[0]: r[1:] for r in rows_of(jobs.listing_latest_state(spark, base), ["zpid", "homeStatus", "price"])}
    assert {r[0]: r[3:5] for r in got if r[2] is None} == latest


def test_state_that_returns_starts_a_new_period(spark):
    minutes = [(0, "a"), (1, "a"), (2, None), (3, None), (4, "a"), (4, "b"), (500, "b"), (500, "a")]
    rows = [("x", T0 + dt.timedelta(minutes=m), T0, 0, i, s) for i, (m, s) in enumerate(minutes)]
    decoded = spark.createDataFrame([*rows, (None, T0, T0, 0, 99, "a"), ("y", None, T0, 0, 99, "a")],
                                    "zpid string, timestamp timestamp, broker_ts timestamp, partition int, offset long, s string")
    got = sorted(histories.state_periods(decoded, ["s"]).collect(), key=lambda r: r["valid_from"])
    assert [((r["valid_from"] - T0).seconds // 60, r["valid_to"] and (r["valid_to"] - T0).seconds // 60, r["s"]) for r in got] == [
        (0, 2, "a"), (2, 4, None), (4, 500, "b"), (500, None, "a")]


def _canonical(base):
    names = ref.canonical_map(ref.load(base, "cities"))
    return lambda city: names.get(ref.caseless_key(city))


def test_daily_inventory(spark, base):
    city, rows = _canonical(base), [r for r in _decoded(base) if r["zpid"] is not None and r["timestamp"] is not None]
    want, standing = [], {}
    by_date = collections.defaultdict(list)
    for r in rows:
        by_date[r["timestamp"].date()].append(r)
    for date in sorted(by_date):
        for r in by_date[date]:
            standing[r["zpid"]] = _newest([r, standing.get(r["zpid"], r)])
        places = collections.defaultdict(list)
        for r in standing.values():
            places[city(r["city"])].append(r)
        for place, some in places.items():
            sale = [r for r in some if r["homeStatus"] == "FOR_SALE"]
            prices = [r["price"] for r in sale if r["price"] is not None]
            want.append((date, place, len(some), len(sale), sum(prices) / len(prices) if prices else None))
    same_table(rows_of(histories.daily_inventory_by_city(spark, base)), want, 2)


def test_status_transitions(spark, base):
    city, moves, previous = _canonical(base), collections.defaultdict(list), None
    for r in _versions(base, "homeStatus"):
        if previous and previous["zpid"] == r["zpid"] and previous["homeStatus"] != r["homeStatus"]:
            moves[city(r["city"]), previous["homeStatus"], r["homeStatus"]].append(r["zpid"])
        previous = r
    want = [(*move, len(ids), len(set(ids))) for move, ids in moves.items()]
    same_table(rows_of(histories.status_transitions(spark, base)), want, 3)


def test_city_price_trend(spark, base):
    city, prices = _canonical(base), collections.defaultdict(list)
    for r in _decoded(base):
        if r["timestamp"] is not None and r["price"] is not None:
            prices[city(r["city"]), r["timestamp"].date()].append(r["price"])
    means = {day: sum(some) / len(some) for day, some in prices.items() if day[0] is not None}
    want = []
    for (place, date), mean in means.items():
        before = means.get((place, date - dt.timedelta(days=1)))
        want.append((place, date, len(prices[place, date]), mean, before, (mean - before) / before * 100 if before else None))
    same_table(rows_of(statistics.city_price_trend(spark, base),
                       ["city", "event_date", "messages", "average_price", "prev_average_price", "change_pct"]), want, 2)


def test_stream_late_data(spark, base):
    want, passed = [], None
    arrivals = collections.defaultdict(list)
    for r in _decoded(base):
        if r["timestamp"] is not None:
            arrivals[r["broker_ts"]].append(r)
    for at in sorted(arrivals):
        for r in arrivals[at]:
            end = r["timestamp"].replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
            if passed is not None and end <= passed:
                want.append((r["topic"], r["partition"], r["offset"], end, passed))
        passed = max([r["timestamp"] - dt.timedelta(minutes=1) for r in arrivals[at]] + ([passed] if passed else []))
    assert want
    same_table(rows_of(feed_health.stream_late_data(spark, base), ["topic", "partition", "offset", "window_end", "watermark"]), want, 3)
