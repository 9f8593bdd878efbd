"""Typed listing table jobs against plain-Python computations."""

import collections
import math

from listingflow.plans import source_table
from tests import reference as ref


def test_invariant_check(spark, base):
    rows = ref.load(base, "listing_source")

    def ms(ts):
        return int(ref.as_utc(ts).timestamp() * 1000) if ts else None

    rules = {
        "bathrooms_range": (["bathrooms", "bedrooms"], lambda r: 1 <= r["bathrooms"] <= r["bedrooms"] + 2),
        "living_area_range": (["living_area", "bedrooms"],
                              lambda r: 400.0 * r["bedrooms"] <= r["living_area"] <= 800.0 * r["bedrooms"]),
        "zestimate_range": (["zestimate", "price"],
                            lambda r: math.trunc(0.9 * r["price"]) <= r["zestimate"] <= 1.1 * r["price"]),
        "bedrooms_range": (["bedrooms"], lambda r: 1 <= r["bedrooms"] <= 12),
        "lot_area_range": (["lot_area_value"], lambda r: 0.1 <= r["lot_area_value"] <= 8.0),
        "price_range": (["price"], lambda r: 400_000 <= r["price"] <= 100_000_000),
        "price_change_range": (["price_change", "price"], lambda r: abs(r["price_change"]) <= 0.1 * r["price"]),
        "price_change_date": (["date_price_changed", "event_time"],
                              lambda r: abs(r["date_price_changed"] - ms(r["event_time"])) <= 2_592_000_000),
    }
    want = {}
    for name, (inputs, ok) in rules.items():
        checked = [r for r in rows if all(r[c] is not None for c in inputs)]
        want[name] = (len(checked), sum(1 for r in checked if not ok(r)))
    got = {r["rule"]: (r["checked"], r["violations"]) for r in source_table.listing_invariant_check(spark, base).collect()}
    assert got == want


def test_validate_listing_source(spark, base):
    rows = ref.load(base, "listing_source")
    copies = collections.Counter(tuple(sorted(r.items())) for r in rows)
    got = source_table.validate_listing_source(spark, base).collect()
    assert len(got) == len(copies)
    assert sum(r["copies"] for r in got) == len(rows)
    want_status = collections.Counter()
    for key in copies:
        r = dict(key)
        status = ("null_event_time" if r["event_time"] is None else "null_city" if r["city"] is None
                  else "null_price" if r["price"] is None else "null_home_type" if r["home_type"] is None else "ok")
        want_status[status] += 1
    assert collections.Counter(r["status"] for r in got) == want_status


def test_derive_listing_fields(spark, base):
    rows = ref.load(base, "listing_source")
    got = source_table.derive_listing_fields(spark, base).collect()
    want = collections.Counter()
    for r in rows:
        parts = [r["street_address"], r["city"], r["state"], r["zipcode"]]
        ok = all(p is not None for p in parts)
        addr = f"{r['street_address']}, {r['city']}, {r['state']} {r['zipcode']}" if ok else None
        url = (f"https://www.homefeed.example/homedetails/{r['street_address'].replace(' ', '-')}-{r['city']}-"
               f"{r['state']}-{r['zipcode']}/") if ok else None
        p = r["price"]
        want[(r["zpid"], addr, url, None if p is None else math.trunc(p * 0.004),
              None if p is None else math.trunc(p * 0.7))] += 1
    have = collections.Counter((r["zpid"], r["address"], r["detail_url"], r["rent_zestimate"],
                                r["tax_assessed_value"]) for r in got)
    assert have == want


def test_encode_decode_round_trip(spark, base):
    """Decoding each encoded row gives back its 40 values (times to the
    millisecond) and the four derived fields."""
    from pyspark.sql import functions as F

    from listingflow.functions.payloads import encode_struct
    from listingflow.operators.decode import decode_feed
    from listingflow.operators.listings_table import derive_listing_fields, payload_columns
    from listingflow.schema import SOURCE_COLUMN_OF
    from listingflow.sources import tables

    src = tables.listing_source(spark, base)
    derived = derive_listing_fields(src)
    enc = src.select(*[F.col(c).alias(f"src_{c}") for c in src.columns],
                     encode_struct(payload_columns(src)).alias("value"))
    dec = decode_feed(enc, keep=[f"src_{c}" for c in src.columns])
    mismatches = []
    for field, col in SOURCE_COLUMN_OF.items():
        left = F.col(f"src_{col}")
        if col == "event_time":
            left = F.timestamp_millis(F.unix_millis(left))
        right = F.col(f"`{field}`")
        bad = dec.where(~left.eqNullSafe(right)).count()
        if bad:
            mismatches.append((field, bad))
    assert mismatches == []
    want = {(r["zpid"], r["detail_url"], r["address"], r["rent_zestimate"], r["tax_assessed_value"])
            for r in derived.collect()}
    got = {(r["zpid"], r["detailUrl"], r["address"], r["rentZestimate"], r["taxAssessedValue"])
           for r in dec.collect()}
    assert got == want
