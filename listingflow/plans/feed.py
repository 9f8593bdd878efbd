"""Shared inputs of the jobs: the decoded feed and its current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.cities import with_canonical_city
from listingflow.operators.decode import decode_feed, field_list
from listingflow.operators.payload_checks import reject_reason
from listingflow.operators.versions import latest_versions
from listingflow.schema import ENVELOPE_COLUMNS
from listingflow.sources import tables
from listingflow.streaming.runtime import new_run_dir


def decoded_feed(spark: SparkSession, base: str, *fields: str, keep: list[str] | None = None) -> DataFrame:
    """feed_messages decoded into the given listing fields (all when none)."""
    raw = tables.feed_messages(spark, base)
    return decode_feed(raw, field_list(*fields) if fields else None, keep=keep)


def current_listings(spark: SparkSession, base: str, *fields: str, canonical: bool = False) -> DataFrame:
    """The newest version of every listing with the given fields, plus
    `versions`; with `canonical`, `canonical_city` from the city table."""
    need = {"timestamp", "zpid", *fields}
    if canonical:
        need.add("city")
    decoded = decoded_feed(spark, base, *need)
    latest = latest_versions(decoded, field_list(*need))
    if canonical:
        latest = with_canonical_city(latest, tables.cities(spark, base))
    return latest


def decode_feed_to_table(spark: SparkSession, base: str) -> DataFrame:
    """The listing table every other report starts from: one row per topic
    message with its position and broker time and the 44 payload fields
    decoded against the fixed schema (nulls where a field is missing or
    mistyped, all nulls for a payload that is not a JSON object)."""
    return decoded_feed(spark, base)


def write_clean_and_quarantine(messages: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Split topic messages: those that decode to a listing with an event
    time and an id go to the clean listing table, the rest to the quarantine
    with the first reason they fail and their raw payload. Bad messages never
    stop the job. Both paths must be new."""
    checked = reject_reason(messages).select(*ENVELOPE_COLUMNS, "value", "reason")
    checked.where("reason is not null").select(
        *ENVELOPE_COLUMNS, "reason", F.col("value").alias("payload")).write.parquet(quarantine_path)
    decode_feed(checked.where("reason is null")).write.parquet(clean_path)


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Write the topic's clean listing table and its quarantine; returns the
    quarantine as read back."""
    run = new_run_dir(spark, "quarantine-bad-messages")
    write_clean_and_quarantine(tables.feed_messages(spark, base), f"{run}/clean", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names: the decoded table with DuckDB's own JSON functions and the same
# type rules (text fields take strings or numbers as written, doubles any
# number, ints and longs integers in range, booleans only true and false,
# event times integer epoch milliseconds; payloads that are not valid UTF-8
# or not a JSON object decode to nulls). Tests compare the job with it.
DECODE_FEED_TO_TABLE_SQL = """
WITH texts AS (
  SELECT topic, "partition", "offset", broker_ts, try(decode(value)) AS t FROM feed_messages
), objects AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts
)
SELECT topic, "partition", "offset", broker_ts,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN epoch_ms(CAST(j ->> '$.timestamp' AS BIGINT)) END AS "timestamp",
    CASE WHEN json_type(j, '$.zpid') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.zpid' END AS "zpid",
    CASE WHEN json_type(j, '$.homeStatus') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.homeStatus' END AS "homeStatus",
    CASE WHEN json_type(j, '$.detailUrl') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.detailUrl' END AS "detailUrl",
    CASE WHEN json_type(j, '$.address') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.address' END AS "address",
    CASE WHEN json_type(j, '$.streetAddress') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.streetAddress' END AS "streetAddress",
    CASE WHEN json_type(j, '$.city') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.city' END AS "city",
    CASE WHEN json_type(j, '$.state') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.state' END AS "state",
    CASE WHEN json_type(j, '$.country') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.country' END AS "country",
    CASE WHEN json_type(j, '$.zipcode') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.zipcode' END AS "zipcode",
    CASE WHEN json_type(j, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.latitude' AS DOUBLE) END AS "latitude",
    CASE WHEN json_type(j, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.longitude' AS DOUBLE) END AS "longitude",
    CASE WHEN json_type(j, '$.homeType') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.homeType' END AS "homeType",
    CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.price' AS DOUBLE) END AS "price",
    CASE WHEN json_type(j, '$.currency') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.currency' END AS "currency",
    CASE WHEN json_type(j, '$.zestimate') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.zestimate' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.zestimate' AS INTEGER) END AS "zestimate",
    CASE WHEN json_type(j, '$.rentZestimate') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.rentZestimate' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.rentZestimate' AS INTEGER) END AS "rentZestimate",
    CASE WHEN json_type(j, '$.taxAssessedValue') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.taxAssessedValue' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.taxAssessedValue' AS INTEGER) END AS "taxAssessedValue",
    CASE WHEN json_type(j, '$.lotAreaValue') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.lotAreaValue' AS DOUBLE) END AS "lotAreaValue",
    CASE WHEN json_type(j, '$.lotAreaUnit') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.lotAreaUnit' END AS "lotAreaUnit",
    CASE WHEN json_type(j, '$.bathrooms') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.bathrooms' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.bathrooms' AS INTEGER) END AS "bathrooms",
    CASE WHEN json_type(j, '$.bedrooms') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.bedrooms' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.bedrooms' AS INTEGER) END AS "bedrooms",
    CASE WHEN json_type(j, '$.livingArea') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.livingArea' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.livingArea' AS INTEGER) END AS "livingArea",
    CASE WHEN json_type(j, '$.daysOnZillow') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.daysOnZillow' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.daysOnZillow' AS INTEGER) END AS "daysOnZillow",
    CASE WHEN json_type(j, '$.isFeatured') = 'BOOLEAN' THEN CAST(j ->> '$.isFeatured' AS BOOLEAN) END AS "isFeatured",
    CASE WHEN json_type(j, '$.isPreforeclosureAuction') = 'BOOLEAN' THEN CAST(j ->> '$.isPreforeclosureAuction' AS BOOLEAN) END AS "isPreforeclosureAuction",
    CASE WHEN json_type(j, '$.timeOnZillow') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.timeOnZillow' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.timeOnZillow' AS INTEGER) END AS "timeOnZillow",
    CASE WHEN json_type(j, '$.isNonOwnerOccupied') = 'BOOLEAN' THEN CAST(j ->> '$.isNonOwnerOccupied' AS BOOLEAN) END AS "isNonOwnerOccupied",
    CASE WHEN json_type(j, '$.isPremierBuilder') = 'BOOLEAN' THEN CAST(j ->> '$.isPremierBuilder' AS BOOLEAN) END AS "isPremierBuilder",
    CASE WHEN json_type(j, '$.isZillowOwned') = 'BOOLEAN' THEN CAST(j ->> '$.isZillowOwned' AS BOOLEAN) END AS "isZillowOwned",
    CASE WHEN json_type(j, '$.isShowcaseListing') = 'BOOLEAN' THEN CAST(j ->> '$.isShowcaseListing' AS BOOLEAN) END AS "isShowcaseListing",
    CASE WHEN json_type(j, '$.imgSrc') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.imgSrc' END AS "imgSrc",
    CASE WHEN json_type(j, '$.hasImage') = 'BOOLEAN' THEN CAST(j ->> '$.hasImage' AS BOOLEAN) END AS "hasImage",
    CASE WHEN json_type(j, '$.brokerName') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.brokerName' END AS "brokerName",
    CASE WHEN json_type(j, '$."listingSubType.is_FSBA"') = 'BOOLEAN' THEN CAST(j ->> '$."listingSubType.is_FSBA"' AS BOOLEAN) END AS "listingSubType.is_FSBA",
    CASE WHEN json_type(j, '$.priceChange') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.priceChange' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.priceChange' AS INTEGER) END AS "priceChange",
    CASE WHEN json_type(j, '$.datePriceChanged') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.datePriceChanged' AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN CAST(j ->> '$.datePriceChanged' AS BIGINT) END AS "datePriceChanged",
    CASE WHEN json_type(j, '$.openHouse') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.openHouse' END AS "openHouse",
    CASE WHEN json_type(j, '$.priceReduction') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.priceReduction' END AS "priceReduction",
    CASE WHEN json_type(j, '$.unit') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.unit' END AS "unit",
    CASE WHEN json_type(j, '$."listingSubType.is_openHouse"') = 'BOOLEAN' THEN CAST(j ->> '$."listingSubType.is_openHouse"' AS BOOLEAN) END AS "listingSubType.is_openHouse",
    CASE WHEN json_type(j, '$.newConstructionType') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.newConstructionType' END AS "newConstructionType",
    CASE WHEN json_type(j, '$."listingSubType.is_newHome"') = 'BOOLEAN' THEN CAST(j ->> '$."listingSubType.is_newHome"' AS BOOLEAN) END AS "listingSubType.is_newHome",
    CASE WHEN json_type(j, '$.videoCount') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.videoCount' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.videoCount' AS INTEGER) END AS "videoCount"
FROM objects
"""
