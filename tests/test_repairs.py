"""Repaired listing values, on the tables and on made-up payloads."""

import datetime as dt
import json

import pytest

from listingflow.plans import repairs
from tests import reference as ref
from tests.conftest import data_dir
from tests.helpers import norm, rows_of

CITIES = [("São Bento", "CA", "90001", 34.0, -118.0)]


def repaired(spark, payloads):
    feed = spark.createDataFrame([("t", 0, i, bytearray(p if isinstance(p, bytes) else p.encode())) for i, p in enumerate(payloads)],
                                 "topic string, partition int, offset long, value binary")
    cities = spark.createDataFrame(CITIES, "city string, state string, zipcode string, latitude double, longitude double")
    return {r["offset"]: r for r in repairs.repaired(feed, cities).collect()}


def test_numbers_of_any_spelling(spark):
    spellings = {'"7"': 7, '" 7\\n"': 7, "7.0": 7, "7e0": 7, "0.7e1": 7, "700E-2": 7, '"-7.00"': -7, "0.000e999999999999": 0, "7": 7, "-0.0": 0,
                 "7.5": None, '"7.5"': None, "7e10": None, '"7a"': None, '"07"': None, '"+7"': None, '""': None, "[7]": None, "true": None,
                 "1e-30": None, "1e99999999999": None, "null": None, '"7.0000000000000000000000000000001"': None}
    rows = repaired(spark, [f'{{"bedrooms": {s}}}' for s in spellings])
    assert {s: rows[i]["bedrooms"] for i, s in enumerate(spellings)} == spellings
    assert all(rows[i]["repaired"] == ([] if s == "7" or v is None else ["bedrooms"]) for i, (s, v) in enumerate(spellings.items()))


def test_wide_numbers_and_times(spark):
    rows = repaired(spark, ['{"zestimate": 3000000000, "price": "1.5e6", "timestamp": "1772403402207"}', '{"price": "1e999", "zestimate": 1e30}'])
    assert (rows[0]["zestimate"], rows[0]["price"]) == (3_000_000_000, 1.5e6)
    assert norm(rows[0]["timestamp"].astimezone(dt.timezone.utc)) == ref.decode(b'{"timestamp": 1772403402207}')["timestamp"]
    assert rows[0]["repaired"] == ["price", "timestamp", "zestimate"]
    assert rows[1]["price"] is None and rows[1]["zestimate"] is None and rows[1]["repaired"] == []


def test_names_and_nested_flags(spark):
    payloads = [{"city": " são  BENTO", "homeType": " condo "}, {"city": "Nowhere", "homeType": "Castle"},
                {"listingSubType": {"is_newHome": True}}, {"listingSubType": {"is_newHome": True}, "listingSubType.is_newHome": False},
                {"listingSubType": "new"}]
    rows = repaired(spark, [json.dumps(p) for p in payloads])
    assert [(rows[i]["city"], rows[i]["homeType"], rows[i]["sub_type_is_new_home"], rows[i]["repaired"]) for i in range(5)] == [
        ("São Bento", "CONDO", None, ["city", "homeType"]), ("Nowhere", "Castle", None, []),
        (None, None, True, ["sub_type_is_new_home"]), (None, None, False, []), (None, None, None, [])]


def test_swapped_coordinates(spark):
    places = [(-118.02, 34.05), (34.05, -118.02), (-118.02, 35.0), ("-118.02", 34.05)]
    rows = repaired(spark, [json.dumps({"city": "São Bento", "latitude": a, "longitude": b}) for a, b in places]
                    + ['{"latitude": -118.0, "longitude": 34.0}'])
    assert [(rows[i]["latitude"], rows[i]["longitude"], rows[i]["repaired"]) for i in range(5)] == [
        (34.05, -118.02, ["latitude", "longitude"]), (34.05, -118.02, []), (-118.02, 35.0, []),
        (34.05, -118.02, ["latitude", "longitude"]), (-118.0, 34.0, [])]


def test_only_single_objects_count(spark):
    assert sorted(repaired(spark, ["", "{} {}", "[{}]", "{", b'{"city": "\xff"}', " {} ", '{"a": 1, "a": 2}'])) == [5, 6]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_other_values_stay_as_decoded(spark, scale):
    want = {}
    for m in ref.load(data_dir(scale), "feed_messages"):
        text = ref.payload_text(m["value"])
        if ref.is_json(text) and isinstance(ref.parse_json(text), dict):
            want[m["topic"], m["partition"], m["offset"]] = ref.decode(m["value"])
    table = repairs.repaired_listings(spark, data_dir(scale))
    rows = rows_of(table)
    assert len(rows) == len(want) and any(r[-1] for r in rows)
    for row in rows:
        plain = want[row[:3]]
        for column, value in zip(table.columns[3:-1], row[3:]):
            assert (value == plain[repairs.FIELDS[column]]) == (column not in row[-1]), (row, column)
