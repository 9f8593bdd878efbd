"""Payload decoding and validity on made-up payloads, including broken ones."""

import datetime as dt

from pyspark.sql import functions as F

from listingflow.functions.payloads import is_json_value, payload_text
from listingflow.operators.decode import decode_feed
from listingflow.operators.payload_checks import json_lines, reject_reason
from listingflow.schema import FEED_SCHEMA
from tests import reference as ref

# Made-up payloads covering good, mistyped and broken messages.
PAYLOADS = [
    b'{"timestamp": 1704067200000, "zpid": 123, "price": 5, "city": "A"}',
    b'{"listingSubType.is_FSBA": true}',
    b'{"listingSubType": {"is_FSBA": true}, "extra": 1}',
    b'{"zestimate": 3000000000, "price": 1.5}',
    b'{"bedrooms": 2.5, "city": "x"}',
    b'{"bedrooms": "7", "price": "5", "timestamp": "1704067200000"}',
    b"{}",
    b"null",
    b'[{"city": "x"}]',
    b'{"city": "x", "price":',
    b"not json",
    b"",
    None,
    b'{"city": "caf\xff"}',
    b"{'city': 'x'}",
    b'{"a": 1} {"a": 2}',
    b'\n{\n  "city": "B",\r\n  "timestamp": 5\n}\n',
    b'{"timestamp": 1.5, "zpid": null}',
    b'"just text"',
]


def _raw(spark):
    rows = [("t", 0, i, dt.datetime(2024, 1, 1), None, p) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_decode_matches_plain_python(spark):
    got = {r["offset"]: r.asDict() for r in decode_feed(_raw(spark)).collect()}
    for i, p in enumerate(PAYLOADS):
        want = ref.decode(p)
        for k, v in want.items():
            g = got[i][k]
            if isinstance(g, dt.datetime):
                g = g.replace(tzinfo=dt.timezone.utc)
            assert g == v, (i, p, k, g, v)


def test_decode_examples(spark):
    got = {r["offset"]: r for r in decode_feed(_raw(spark)).collect()}
    assert got[0]["zpid"] == "123" and got[0]["price"] == 5.0
    assert got[0]["timestamp"].replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert got[1]["listingSubType.is_FSBA"] is True
    assert got[2]["listingSubType.is_FSBA"] is None
    assert got[3]["zestimate"] is None and got[3]["price"] == 1.5
    assert got[4]["bedrooms"] is None and got[4]["city"] == "x"
    assert got[5]["bedrooms"] is None and got[5]["price"] is None and got[5]["timestamp"] is None
    assert got[13]["city"] is None  # invalid UTF-8 decodes to nothing
    assert got[14]["city"] is None  # single quotes are not JSON
    assert got[16]["city"] == "B"


def test_validity_and_one_line(spark):
    rows = {r["offset"]: r for r in json_lines(_raw(spark)).collect()}
    for i, p in enumerate(PAYLOADS):
        text = ref.payload_text(p)
        assert rows[i]["is_valid"] == ref.is_json(text), (i, p)
        if rows[i]["is_valid"]:
            assert rows[i]["value"] == text.replace("\r", "").replace("\n", "")
        else:
            assert rows[i]["value"] is None


def test_reject_reasons(spark):
    got = {r["offset"]: r["reason"] for r in reject_reason(_raw(spark)).collect()}
    assert got[0] is None
    assert got[12] == "null_payload"
    assert got[11] == "empty_payload"
    assert got[13] == "invalid_utf8"
    assert got[9] == "invalid_json" and got[10] == "invalid_json" and got[15] == "invalid_json"
    assert got[7] == "not_object" and got[8] == "not_object" and got[18] == "not_object"
    assert got[6] == "no_timestamp" and got[17] == "no_timestamp"
    assert got[16] == "no_zpid"


def test_json_value_check_is_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("1",)], "t string")
    out = [r[0] for r in df.select(is_json_value(F.col("t"))).collect()]
    assert out == [False, False, True]


def test_payload_text_rejects_bad_utf8(spark):
    df = spark.createDataFrame([(b"\xc3\xa9",), (b"\xff",)], "v binary")
    assert [r[0] for r in df.select(payload_text(F.col("v"))).collect()] == ["é", None]


def test_timestamp_in_seconds_reads_the_literal_value(spark):
    got = decode_feed(_raw(spark), ["timestamp"], keep=["offset"], timestamp_unit="s")
    row = got.where("offset = 0").select(F.col("timestamp").cast("string")).first()[0]
    assert row.startswith("+55969") or row.startswith("55969")
