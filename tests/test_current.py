"""Current-listing reports against plain-Python computations."""

import collections

from listingflow.plans import current
from tests import reference as ref
from tests.helpers import rows_of, same_table
from tests.test_statistics import _decoded


def latest(base):
    best = {}
    counts = collections.Counter()
    for r in _decoded(base):
        if r["zpid"] is None or r["timestamp"] is None:
            continue
        counts[r["zpid"]] += 1
        k = (r["timestamp"], r["broker_ts"], r["partition"], r["offset"])
        if r["zpid"] not in best or k > best[r["zpid"]][0]:
            best[r["zpid"]] = (k, r)
    canon = ref.canonical_map(ref.load(base, "cities"))
    out = []
    for z, (_, r) in best.items():
        out.append(dict(r, versions=counts[z], canonical=canon.get(ref.caseless_key(r["city"]))))
    return out


def test_listing_latest_state(spark, base):
    cols = ["zpid", *current.LATEST_STATE_FIELDS, "versions"]
    want = [tuple(r[c] for c in cols) for r in latest(base)]
    same_table(rows_of(current.listing_latest_state(spark, base), cols), want, 1)


def test_top_priced_listings(spark, base):
    per = collections.defaultdict(list)
    for r in latest(base):
        if r["price"] is not None and r["canonical"] is not None:
            per[r["canonical"]].append(r)
    want = []
    for city, rs in per.items():
        rs.sort(key=lambda r: (-r["price"], r["zpid"]))
        want += [(city, i + 1, r["zpid"], r["price"], r["homeType"]) for i, r in enumerate(rs[:5])]
    same_table(rows_of(current.top_priced_listings(spark, base)), want, 2)


def test_price_band_shares_cover_every_band(spark, base):
    got = current.price_band_shares(spark, base).collect()
    per_city = collections.defaultdict(list)
    for r in got:
        per_city[r["city"]].append(r)
    for rows in per_city.values():
        assert len(rows) == 6
        assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9


def _quantile(xs, q):
    xs = sorted(xs)
    pos = (len(xs) - 1) * q
    lo = int(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_price_per_sqft_by_city(spark, base):
    groups = collections.defaultdict(list)
    for r in latest(base):
        if r["price"] is not None and r["livingArea"] is not None and r["livingArea"] > 0:
            groups[(r["canonical"], r["homeType"])].append(r["price"] / r["livingArea"])
    want = [(c, t, len(v), sum(v) / len(v), _quantile(v, 0.5)) for (c, t), v in groups.items()]
    same_table(rows_of(current.price_per_sqft_by_city(spark, base)), want, 2)


def test_price_quantiles_within_rank_error(spark, base):
    groups = collections.defaultdict(list)
    for r in latest(base):
        if r["price"] is not None:
            groups[r["canonical"]].append(r["price"])
    for row in current.price_quantiles_by_city(spark, base).collect():
        xs = sorted(groups[row["city"]])
        n = len(xs)
        assert row["listings"] == n
        for name, q in (("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            v = row[name]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            tol = 0 if n < 100 else 0.01 * n
            assert lo - tol <= target <= hi + tol, (row["city"], name, v, lo, hi, target)


def test_price_outliers(spark, base):
    groups = collections.defaultdict(list)
    for r in latest(base):
        if (r["price"] is not None and r["livingArea"] is not None and r["livingArea"] > 0
                and r["homeType"] is not None and r["canonical"] is not None):
            groups[(r["canonical"], r["homeType"])].append(r)
    want = []
    for (c, t), rs in groups.items():
        v = [r["price"] / r["livingArea"] for r in rs]
        q1, q3 = _quantile(v, 0.25), _quantile(v, 0.75)
        for r, p in zip(rs, v):
            if p < q1 - 3 * (q3 - q1):
                want.append((r["zpid"], "low"))
            elif p > q3 + 3 * (q3 - q1):
                want.append((r["zpid"], "high"))
    got = rows_of(current.price_outliers(spark, base), ["zpid", "side"])
    assert sorted(got) == sorted(want)


def test_broker_and_mix_totals(spark, base):
    n = collections.Counter(r["canonical"] for r in latest(base))
    mix = {r["city"]: r["listings"] for r in current.listing_mix_by_city(spark, base).collect()}
    assert mix == dict(n)
    shares = collections.defaultdict(float)
    for r in current.broker_share_by_city(spark, base).collect():
        shares[r["city"]] += r["share"]
    assert all(abs(s - 1) < 1e-9 for s in shares.values())


def test_address_duplicates_law(spark):
    """Addresses differing only in case, spacing or composition fall together
    (rows made up for the test)."""
    from pyspark.sql import functions as F

    from listingflow.functions.text import caseless_key_udf

    df = spark.createDataFrame([("1 Main St",), ("  1  MAIN st ",), ("1 Main St́",), (None,)], "s string")
    keys = [r[0] for r in df.select(caseless_key_udf(F.col("s"))).collect()]
    assert keys[0] == keys[1] == "1 main st" and keys[3] is None
    assert keys[2] == ref.caseless_key("1 Main St́")


def test_same_property_groups(spark):
    """Addresses and brokers made up for the test."""
    rows = [("1", "Salem", "1", "12 N Oak Ave", "a", 1.0), ("2", "Salem", "1", " 12A north  Oake AVENUE", "b", 2.0),
            ("3", "Salem", "1", "12 N Oak St", "a", 1.0), ("4", "Salem", "2", "12 N Oak Ave", "a", 1.0),
            ("5", "Salem", "1", "14 N Oak Ave", "a", 1.0), ("6", "Salem", "1", None, "a", 1.0),
            ("7", None, "1", "12 N Oak Ave", "a", 1.0), ("8", "Salem", "1", "Oak", None, None)]
    listings = spark.createDataFrame(
        rows, "zpid string, city string, zipcode string, streetAddress string, brokerName string, price double")
    got = current.same_property_groups(listings).collect()
    assert [(r["zpids"], r["brokers"], r["min_price"], r["max_price"], r["listings"]) for r in got] == [
        (["1", "2"], ["a", "b"], 1.0, 2.0, 2)]
