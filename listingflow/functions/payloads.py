"""JSON payload codecs as Spark column expressions.

A topic message carries one listing as UTF-8 JSON. Decoding applies the fixed
44-field schema: missing or mistyped fields become null, unknown keys are
ignored and a payload that is not a JSON object decodes to all nulls.
Event times travel as integer epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.schema import FIELD_NAMES, FIELD_TYPES

# Strict JSON: no single quotes, NaN, leading zeros or comments.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Epoch milliseconds outside this range would overflow a Spark timestamp.
_MAX_EPOCH_MS = 9_000_000_000_000_000


def payload_text(value: Column) -> Column:
    """The payload as text when its bytes are valid UTF-8, else null."""
    return F.try_validate_utf8(value.cast("string"))


def is_json_value(text: Column) -> Column:
    """True when `text` is exactly one JSON value of any kind (white space
    around it allowed), false otherwise, never null.

    In brackets, one value is an array of one. A second array, with a zero
    appended, has two only if the text did not close the bracket itself.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _JSON_OPTIONS)
    with_next = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((F.size(alone) == 1) & (with_next == 2), F.lit(False))


def wire_type(name: str) -> T.DataType:
    """Type a field is parsed as: event times arrive as epoch milliseconds."""
    return T.LongType() if name == "timestamp" else FIELD_TYPES[name]


def decode_struct(text: Column, fields: list[str] | None = None) -> Column:
    """Parse `text` into a struct of the listing fields (all by default)."""
    names = FIELD_NAMES if fields is None else fields
    schema = T.StructType([T.StructField(n, wire_type(n)) for n in names])
    return F.from_json(text, schema, _JSON_OPTIONS)


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, null when out of range."""
    return F.when(F.abs(ms) < F.lit(_MAX_EPOCH_MS), F.timestamp_millis(ms))


def seconds_to_timestamp(s: Column) -> Column:
    """Epoch seconds to a timestamp, null when out of range."""
    return F.when(F.abs(s) < F.lit(_MAX_EPOCH_MS // 1000), F.timestamp_seconds(s))


def decoded_fields(text: Column, fields: list[str] | None = None) -> list[Column]:
    """One column per listing field decoded from `text`, named as in the
    payload. A payload decodes to all nulls when it is not valid JSON."""
    names = FIELD_NAMES if fields is None else fields
    data = decode_struct(text, names)
    cols = []
    for n in names:
        c = data.getField(n)
        if n == "timestamp":
            c = millis_to_timestamp(c)
        cols.append(c.alias(n))
    return cols


def one_line(text: Column) -> Column:
    """The text with every carriage return and line feed removed."""
    return F.regexp_replace(text, "[\\r\\n]", "")


def encode_struct(fields: dict[str, Column]) -> Column:
    """UTF-8 JSON bytes of one object with the given keys in order; nulls are
    written as explicit JSON nulls."""
    cols = [c.alias(k) for k, c in fields.items()]
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")
