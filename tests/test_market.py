"""The price index and the time to sale, recomputed in plain Python."""

import collections
import datetime as dt
import itertools
import math

import pytest

from listingflow.plans import market
from tests import reference as ref
from tests.conftest import data_dir
from tests.helpers import rows_of, same_table
from tests.test_statistics import _decoded

ORDER = ("timestamp", "broker_ts", "partition", "offset")


def histories(base):
    """Each listing's versions in order, with their canonical city."""
    canonical = ref.canonical_map(ref.load(base, "cities"))
    rows = [r | {"city": canonical.get(ref.caseless_key(r["city"]))} for r in _decoded(base) if r["zpid"] and r["timestamp"]]
    rows.sort(key=lambda r: (r["zpid"], *(r[c] for c in ORDER)))
    return {zpid: list(group) for zpid, group in itertools.groupby(rows, key=lambda r: r["zpid"])}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_index(spark, scale):
    base = data_dir(scale)
    moves = collections.defaultdict(list)
    for versions in histories(base).values():
        weeks = {}
        for v in versions:
            if v["price"] and v["price"] > 0:
                day = v["timestamp"].date()
                weeks[day - dt.timedelta(days=day.weekday())] = v
        for week, v in weeks.items():
            before = weeks.get(week - dt.timedelta(days=7))
            if v["city"]:
                moves[v["city"], week].append(before and v["price"] / before["price"])
    want, last = [], {}
    for city, week in sorted(moves):
        matched = [m for m in moves[city, week] if m]
        relative = math.prod(matched) ** (1 / len(matched)) if matched else None
        last[city] = last[city] * (relative or 1) if city in last else 100.0
        want.append((city, week, len(matched), relative, last[city]))
    same_table(rows_of(market.city_price_index(spark, base)), want, 2)


def test_listings_seen_once_never_move_the_index(spark):
    monday = dt.date(2026, 3, 2)
    rows = [("old", monday, 100.0, "A", None), ("old", monday + dt.timedelta(7), 110.0, "A", 100.0),
            ("new", monday + dt.timedelta(7), 9e6, "A", None), ("new", monday, 5.0, None, None)]
    index = market.price_index(spark.createDataFrame(rows, "zpid string, week_start date, price double, city string, before double"))
    assert [round(r["price_index"], 6) for r in index.orderBy("week_start").collect()] == [100, 110]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_time_to_sale(spark, scale):
    base = data_dir(scale)
    times = collections.defaultdict(list)
    for versions in histories(base).values():
        on_sale = list(itertools.dropwhile(lambda v: v["homeStatus"] != "FOR_SALE", versions))
        if on_sale:
            sold = next((v for v in on_sale if v["homeStatus"] == "SOLD"), None)
            times[on_sale[0]["city"]].append((((sold or on_sale[-1])["timestamp"] - on_sale[0]["timestamp"]).days, sold is not None))
    want = []
    for city, known in times.items():
        share = 1.0
        for days in sorted({d for d, sold in known if sold}):
            at_risk, sales = sum(d >= days for d, _ in known), known.count((days, True))
            share *= 1 - sales / at_risk
            want.append((city, days, at_risk, sales, share))
    assert want
    same_table(rows_of(market.time_to_sale_by_city(spark, base)), want, 2)


def test_sales_in_the_minute_of_entry(spark):
    """Sales before the entry do not count, later ones of the same minute do."""
    t = dt.datetime(2026, 3, 2, 12)
    rows = [(z, t + dt.timedelta(seconds=s), t, 0, i, status, "A") for i, (z, s, status) in enumerate([
        ("a", 0, "SOLD"), ("a", 1, "FOR_SALE"), ("a", 2, "SOLD"),
        ("b", 0, "SOLD"), ("b", 1, "FOR_SALE"), ("b", 86_401, "PENDING"),
        ("c", 5, "FOR_SALE"), ("c", 5, "SOLD"), ("d", 0, "SOLD"), ("e", 0, None)])]
    versions = spark.createDataFrame(rows, "zpid string, timestamp timestamp, broker_ts timestamp, partition int, offset long, homeStatus string, city string")
    assert sorted(rows_of(market.market_times(versions), ["zpid", "sold", "days"])) == [("a", True, 0), ("b", False, 1), ("c", True, 0)]
    assert market.unsold_shares(market.market_times(versions.limit(0))).count() == 0
