"""Decode topic messages into listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.payloads import decode_struct, millis_to_timestamp, payload_text, seconds_to_timestamp
from listingflow.schema import ENVELOPE_COLUMNS, FIELD_NAMES


def decode_feed(
    raw: DataFrame,
    fields: list[str] | None = None,
    keep: list[str] | None = None,
    timestamp_unit: str = "ms",
) -> DataFrame:
    """One row per message: the envelope columns in `keep` (topic, partition,
    offset and broker_ts by default) followed by the listing fields in
    `fields` (all 44 by default), decoded from the payload.

    Missing or mistyped fields are null; invalid UTF-8, invalid JSON and
    payloads that are not objects decode to all nulls. Unknown keys are
    ignored. Passing only the fields a job needs keeps the parse narrow.

    Event times are read as integer epoch milliseconds, as producers send
    them; `timestamp_unit="s"` reads the same integer as seconds, which is
    how a schema declaring the field a timestamp would take it.
    """
    keep = ENVELOPE_COLUMNS if keep is None else keep
    return decode_text(raw, payload_text(F.col("value")), FIELD_NAMES if fields is None else fields, keep,
                       timestamp_unit)


def decode_lines(lines: DataFrame, column: str = "line", fields: list[str] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Decode JSON text lines (an archive) like topic payloads."""
    return decode_text(lines, F.col(column), FIELD_NAMES if fields is None else fields, [] if keep is None else keep)


def decode_text(df: DataFrame, text, names: list[str], keep: list[str], timestamp_unit: str = "ms") -> DataFrame:
    """Parse once into a struct, then emit its fields through a one-row
    generator. Filters on decoded fields (a null event time, a missing id)
    stay above the generator: pushed below it, Catalyst would inline the
    parse into the filter and parse every payload twice."""
    parsed = df.select(*keep, decode_struct(text, names).alias("_j"))
    j = F.col("_j")
    to_time = millis_to_timestamp if timestamp_unit == "ms" else seconds_to_timestamp
    cols = [(to_time(j.getField(n)) if n == "timestamp" else j.getField(n)).alias(n) for n in names]
    return parsed.select(*keep, F.inline(F.array(F.struct(*cols))))


def field_list(*names: str) -> list[str]:
    """The given listing fields in payload order, without repeats."""
    wanted = set(names)
    unknown = wanted - set(FIELD_NAMES)
    if unknown:
        raise ValueError(f"unknown listing fields: {sorted(unknown)}")
    return [f for f in FIELD_NAMES if f in wanted]
