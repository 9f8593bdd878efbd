"""Checks on raw payloads: validity, JSON kind and rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.payloads import is_json_value, one_line, payload_text
from listingflow.operators.decode import decode_text


def with_payload_checks(raw: DataFrame) -> DataFrame:
    """Add `_text` (payload as UTF-8 text, null when invalid), `_valid`
    (exactly one JSON value) and `_variant` (the parsed value when valid; null
    for an object that repeats a key)."""
    df = raw.withColumn("_text", payload_text(F.col("value")))
    df = df.withColumn("_valid", is_json_value(F.col("_text")))
    return df.withColumn("_variant", F.when(F.col("_valid"), F.try_parse_json("_text")))


def is_object_text(text: Column) -> Column:
    """For valid JSON text: whether the value is an object (its first
    character after JSON white space is a brace)."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def json_lines(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Schemaless decode: `value` is the payload text on one line (carriage
    returns and line feeds removed, nothing else changed) and `is_valid`
    says whether it is exactly one JSON value; invalid payloads get a null
    value."""
    keep = ["topic", "partition", "offset"] if keep is None else keep
    df = with_payload_checks(raw)
    return df.select(*keep, F.when(F.col("_valid"), one_line(F.col("_text"))).alias("value"),
                     F.col("_valid").alias("is_valid"))


# Reasons a message is kept out of the listing table, checked in this order.
REJECT_REASONS = ["null_payload", "empty_payload", "invalid_utf8", "invalid_json", "not_object",
                  "no_timestamp", "no_zpid"]


def reject_reason(raw: DataFrame) -> DataFrame:
    """Add `reason`: the first rejection reason of each message, null when
    the message decodes to a listing with an event time and an id."""
    checked = with_payload_checks(raw)
    df = decode_text(checked, F.col("_text"), ["timestamp", "zpid"], checked.columns)
    v = F.col("value")
    reason = (
        F.when(v.isNull(), "null_payload")
        .when(F.length(v) == 0, "empty_payload")
        .when(F.col("_text").isNull(), "invalid_utf8")
        .when(~F.col("_valid"), "invalid_json")
        .when(~is_object_text(F.col("_text")), "not_object")
        .when(F.col("timestamp").isNull(), "no_timestamp")
        .when(F.col("zpid").isNull(), "no_zpid")
    )
    return df.withColumn("reason", reason)
