"""JSON compared by value: equal numbers are equal however they are written,
and objects that repeat a key have a value too."""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parts a key from how often it occurred before in its object.
AGAIN = "\u0001"
#: Digits that Spark's parser keeps exactly.
EXACT_DIGITS = 38
#: Numbers with an exponent or too many digits, which it does not; text that
#: looks like one may match too.
UNSAFE_NUMBER = r"(^|[\[:,])\s*-?([0-9.]+[eE]|[0-9.]{38})"
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?')


def plain_number(sign: str, whole: str, part: str, exponent: str) -> str:
    """A number without exponent or needless zeros; one of too many digits
    becomes a text that no other value has."""
    digits = (whole + part).lstrip("0")
    shift = int(exponent) - len(part) if len(exponent) < 19 else None
    if not digits:
        return "0"
    if shift is None:
        return json.dumps(f"{AGAIN}{sign}{digits}e{exponent}/{len(part)}")
    kept = digits.rstrip("0")
    shift += len(digits) - len(kept)
    if max(len(kept) + shift, len(kept), -shift) > EXACT_DIGITS:
        return json.dumps(f"{AGAIN}{sign}{kept}e{shift}")
    if shift >= 0:
        return sign + kept + "0" * shift
    kept = kept.rjust(1 - shift, "0")
    return f"{sign}{kept[:shift]}.{kept[shift:]}"


def plain_json(text: str) -> str:
    """Valid JSON `text` as one that Spark parses without loss: plain numbers,
    and repeated keys told apart by `AGAIN` and their count."""
    def number(match: re.Match) -> str:
        return match[0] if match[2] is None else plain_number(match[1], match[2], match[3] or "", match[4] or "0")

    def named(pairs: list) -> dict:
        seen: Counter = Counter()
        out = {}
        for key, value in pairs:
            out[f"{key}{AGAIN}{seen[key]}" if seen[key] else key] = value
            seen[key] += 1
        return out

    plain = _TOKEN.sub(number, text)
    numbers: list[str] = []

    def keep(written: str) -> str:
        numbers.append(written)
        return f"{AGAIN}{AGAIN}{len(numbers) - 1}"

    value = json.loads(plain, object_pairs_hook=named, parse_int=keep, parse_float=keep)
    mark = json.dumps(AGAIN + AGAIN)[:-1]
    return re.sub(f'{re.escape(mark)}([0-9]+)"', lambda m: numbers[int(m[1])], json.dumps(value))


@F.pandas_udf(T.StringType())
def _plain_json(texts: pd.Series) -> pd.Series:
    return texts.map(plain_json, na_action="ignore")


def json_value(text: Column) -> Column:
    """Valid JSON `text` as a variant that is the same for equal values. Only
    the few texts that Spark's own parser would not keep whole pass through
    Python."""
    parsed = F.try_parse_json(text)
    unsafe = parsed.isNull() | text.rlike(UNSAFE_NUMBER)
    return F.when(unsafe, F.try_parse_json(_plain_json(F.when(unsafe, text)))).otherwise(parsed)


def json_fingerprint(text: Column) -> Column:
    """SHA-256 of the value of valid JSON `text`: the order of keys, white
    space, escapes and the spelling of numbers make no difference."""
    return F.sha2(F.to_json(json_value(text)), 256)
