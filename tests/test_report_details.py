"""Remaining reports against plain-Python computations on the test tables."""

import collections
import math
import re

from listingflow.plans import current, feed, feed_health, histories
from listingflow.schema import FIELD_NAMES
from listingflow.streaming import jobs
from tests import reference as ref
from tests.helpers import rows_of, same_table
from tests.test_current import latest
from tests.test_statistics import _decoded


def _by(rows, key):
    out = collections.defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def _mean(xs):
    return sum(xs) / len(xs) if xs else None


def test_days_on_market_stats(spark, base):
    groups = _by(latest(base), lambda r: (r["canonical"], r["homeType"]))
    want = []
    for (c, t), rs in groups.items():
        days = [r["daysOnZillow"] for r in rs if r["daysOnZillow"] is not None]
        want.append((c, t, len(rs), len(days), _mean(days), max(days) if days else None))
    same_table(rows_of(current.days_on_market_stats(spark, base)), want, 2)


def test_price_change_stats(spark, base):
    want = []
    for c, rs in _by(latest(base), lambda r: r["canonical"]).items():
        pcs = [r for r in rs if r["priceChange"] is not None]
        pct = [r["priceChange"] / r["price"] * 100 for r in pcs if r["price"] is not None and r["price"] > 0]
        want.append((c, len(rs), sum(1 for r in pcs if r["priceChange"] != 0),
                     sum(1 for r in pcs if r["priceChange"] < 0), _mean(pct)))
    same_table(rows_of(current.price_change_stats(spark, base)), want, 1)


EDGES = [0, 250_000, 500_000, 750_000, 1_000_000, 1_500_000, 2_000_000, 3_000_000, 5_000_000, 10_000_000,
         20_000_000]


def test_price_histogram(spark, base):
    counts = collections.Counter()
    for r in latest(base):
        if r["price"] is None:
            continue
        low = max((e for e in EDGES if e <= r["price"]), default=None)
        counts[(r["canonical"], low)] += 1
    want = [(c, b, n) for (c, b), n in counts.items()]
    same_table(rows_of(current.price_histogram(spark, base)), want, 2)


def test_zestimate_error_and_rent_yield(spark, base):
    rows = latest(base)
    z = _by([r for r in rows if r["zestimate"] is not None and r["price"] is not None and r["price"] > 0],
            lambda r: r["canonical"])
    want = [(c, len(rs), _mean([abs(r["zestimate"] - r["price"]) / r["price"] * 100 for r in rs]),
             _mean([(r["zestimate"] - r["price"]) / r["price"] * 100 for r in rs])) for c, rs in z.items()]
    same_table(rows_of(current.zestimate_error_by_city(spark, base)), want, 1)
    y = _by([r for r in rows if r["rentZestimate"] is not None and r["price"] is not None and r["price"] > 0],
            lambda r: (r["canonical"], r["homeType"]))
    want = []
    for (c, t), rs in y.items():
        ys = [r["rentZestimate"] * 12 / r["price"] * 100 for r in rs]
        want.append((c, t, len(rs), _mean(ys), max(ys)))
    same_table(rows_of(current.rent_yield_by_city(spark, base)), want, 2)


def test_geo_grid_density(spark, base):
    cells = _by([r for r in latest(base) if r["latitude"] is not None and r["longitude"] is not None],
                lambda r: (math.floor(r["latitude"] * 100), math.floor(r["longitude"] * 100)))
    want = [(a, b, len(rs), _mean([r["price"] for r in rs if r["price"] is not None])) for (a, b), rs in cells.items()]
    same_table(rows_of(current.geo_grid_density(spark, base)), want, 2)


def test_detail_url_parse(spark, base):
    counts = collections.Counter((r["detailUrl"], r["city"], r["state"], r["zipcode"]) for r in _decoded(base)
                                 if r["detailUrl"] is not None)
    want = []
    for (url, city, state, zipcode), n in counts.items():
        m = re.match(r"^.*/homedetails/(.*)/$", url)
        slug = m.group(1) if m else None
        parts = slug.rsplit("-", 2) if slug is not None and slug.count("-") >= 2 else None
        url_state, url_zip = (parts[1], parts[2]) if parts else (None, None)
        consistent = bool(parts and url_zip == zipcode and url_state == state and city is not None
                          and parts[0].endswith("-" + city))
        want.append((url, city, state, zipcode, url_state, url_zip, consistent, n))
    same_table(rows_of(feed_health.detail_url_parse(spark, base)), want, 4)


def test_open_house_parse(spark, base):
    counts = collections.Counter(r["openHouse"] for r in _decoded(base) if r["openHouse"] is not None)
    pat = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\. (1[0-2]|[1-9])(am|pm)-(1[0-2]|[1-9])(am|pm)$")

    def h24(h, half):
        h = int(h)
        return (0 if h == 12 else h) if half == "am" else (12 if h == 12 else h + 12)

    want = []
    for text, n in counts.items():
        m = pat.match(text)
        if m:
            s, e = h24(m.group(2), m.group(3)), h24(m.group(4), m.group(5))
            want.append((text, m.group(1), s, e, e < s, n))
        else:
            want.append((text, None, None, None, None, n))
    same_table(rows_of(feed_health.open_house_parse(spark, base)), want, 1)


def test_listing_activity(spark, base):
    want = []
    for z, rs in _by([r for r in _decoded(base) if r["zpid"] is not None], lambda r: r["zpid"]).items():
        ts = [r["timestamp"] for r in rs if r["timestamp"] is not None]
        want.append((z, len(rs), min(ts) if ts else None, max(ts) if ts else None,
                     min(r["broker_ts"] for r in rs), max(r["broker_ts"] for r in rs),
                     len({r["price"] for r in rs if r["price"] is not None})))
    same_table(rows_of(histories.listing_activity(spark, base)), want, 1)


def test_resume_positions(spark, base):
    msgs = ref.load(base, "feed_messages")
    parts = _by(msgs, lambda m: (m["topic"], m["partition"]))
    commits = {}
    for c in ref.load(base, "group_offsets"):
        if c["group_id"] != "grp-archive":
            continue
        k = (c["topic"], c["partition"])
        cand = (ref.as_utc(c["committed_at"]), c["committed_offset"])
        if k not in commits or cand > commits[k]:
            commits[k] = cand
    want = []
    for k, ms in parts.items():
        lo, hi = min(m["offset"] for m in ms), max(m["offset"] for m in ms) + 1
        c = commits.get(k, (None, None))[1]
        start = lo if c is None else min(max(c, lo), hi)
        want.append((*k, start, sum(1 for m in ms if m["offset"] >= start),
                     lo - c if c is not None and c < lo else 0, c is not None and (c < lo or c > hi)))
    same_table(rows_of(feed_health.resume_positions(spark, base)), want, 2)


def _object_payloads(base):
    for m in ref.load(base, "feed_messages"):
        t = ref.payload_text(m["value"])
        if ref.is_json(t):
            v = ref.parse_json(t)
            if isinstance(v, dict):
                yield m, v


def test_schema_drift_report(spark, base):
    def kind(v):
        return ("null" if v is None else "boolean" if isinstance(v, bool) else "number"
                if isinstance(v, (int, float)) else "string" if isinstance(v, str) else "array"
                if isinstance(v, list) else "object")

    seen = collections.defaultdict(list)
    for m, v in _object_payloads(base):
        for k, x in v.items():
            if k not in FIELD_NAMES:
                seen[k].append((ref.as_utc(m["broker_ts"]), kind(x)))
    want = [(k, len(xs), min(x[0] for x in xs), max(x[0] for x in xs), tuple(sorted({x[1] for x in xs})))
            for k, xs in seen.items()]
    same_table(rows_of(feed_health.schema_drift_report(spark, base)), want, 1)


def test_location_consistency(spark, base):
    cities = {c["city"]: c for c in ref.load(base, "cities")}
    canon = ref.canonical_map(list(cities.values()))
    want = []
    for r in _decoded(base):
        if r["zpid"] is None:
            continue
        c = canon.get(ref.caseless_key(r["city"]))
        if c is None:
            flags = (True, None, None)
        else:
            ref_c = cities[c]
            zm = r["zipcode"] is None or r["zipcode"] != ref_c["zipcode"]
            far = (None if r["latitude"] is None or r["longitude"] is None else
                   abs(r["latitude"] - ref_c["latitude"]) > 0.1 or abs(r["longitude"] - ref_c["longitude"]) > 0.1)
            flags = (False, zm, far)
        if any(f is True for f in flags):
            want.append((r["topic"], r["partition"], r["offset"], r["zpid"], r["city"], r["zipcode"],
                         r["latitude"], r["longitude"], *flags))
    same_table(rows_of(feed_health.location_consistency(spark, base)), want, 3)


def test_quarantine_reasons(spark, base):
    want = []
    for m in ref.load(base, "feed_messages"):
        v = m["value"]
        t = ref.payload_text(v)
        if v is None:
            reason = "null_payload"
        elif len(v) == 0:
            reason = "empty_payload"
        elif t is None:
            reason = "invalid_utf8"
        elif not ref.is_json(t):
            reason = "invalid_json"
        elif not isinstance(ref.parse_json(t), dict):
            reason = "not_object"
        else:
            d = ref.decode(v)
            reason = "no_timestamp" if d["timestamp"] is None else "no_zpid" if d["zpid"] is None else None
        if reason:
            want.append((m["topic"], m["partition"], m["offset"], reason))
    got = rows_of(feed.quarantine_bad_messages(spark, base), ["topic", "partition", "offset", "reason"])
    assert sorted(got) == sorted(want)


def test_tail_records(spark, base):
    msgs = ref.load(base, "feed_messages")
    got = {(r["partition"], r["offset"]): (r["value"], r["is_valid"]) for r in jobs.tail_records(spark, base).collect()}
    assert len(got) == len(msgs)
    for m in msgs:
        t = ref.payload_text(m["value"])
        ok = ref.is_json(t)
        assert got[(m["partition"], m["offset"])] == ((t.replace("\r", "").replace("\n", ""), True) if ok
                                                      else (None, False))
