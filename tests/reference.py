"""Plain-Python versions of the feed's rules, used to check the Spark jobs
row by row on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata

import pyarrow.parquet as pq

from listingflow.schema import LISTING_FIELDS
from pyspark.sql import types as T

UTC = dt.timezone.utc


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def parse_json(text: str):
    """Strict JSON: exactly one value, no NaN; raises otherwise."""
    return json.loads(text, parse_constant=_reject_constant)


def payload_text(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def is_json(text: str | None) -> bool:
    if text is None:
        return False
    try:
        parse_json(text)
        return True
    except ValueError:
        return False


def _field(v, t):
    if v is None:
        return None
    if isinstance(t, T.StringType):
        if isinstance(v, str):
            return v
        if isinstance(v, int) and not isinstance(v, bool):
            return str(v)
        return None if isinstance(v, (bool, dict, list)) else None
    if isinstance(t, T.DoubleType):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if isinstance(t, T.IntegerType):
        ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        return v if ok else None
    if isinstance(t, (T.LongType, T.TimestampType)):
        ok = isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
        if not ok:
            return None
        if isinstance(t, T.TimestampType):
            return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=v)
        return v
    if isinstance(t, T.BooleanType):
        return v if isinstance(v, bool) else None
    raise TypeError(t)


def decode(value: bytes | None) -> dict:
    """The listing fields of one payload: all None unless the payload is a
    valid UTF-8 JSON object; a field of the wrong JSON type is None."""
    out = {name: None for name, _ in LISTING_FIELDS}
    text = payload_text(value)
    if text is None:
        return out
    try:
        obj = parse_json(text)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for name, t in LISTING_FIELDS:
        out[name] = _field(obj.get(name), t)
    return out


def caseless_key(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


def canonical_map(cities: list[dict]) -> dict[str, str]:
    return {caseless_key(c["city"]): c["city"] for c in cities}


def as_utc(ts):
    if ts is None:
        return None
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)
