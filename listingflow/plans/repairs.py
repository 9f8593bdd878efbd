"""Listing values that plain decoding loses or leaves wrong, put right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.numbers import text_as_double, text_as_long
from listingflow.functions.payloads import decode_struct, is_json_value, millis_to_timestamp, payload_text
from listingflow.operators.cities import with_canonical_city
from listingflow.operators.payload_checks import is_object_text
from listingflow.sources import tables
from listingflow.streaming.runtime import new_run_dir

POSITION = ["topic", "partition", "offset"]
NEW_HOME = "listingSubType.is_newHome"
#: Columns of the clean table, in order, with the payload field of each.
FIELDS = {
    "timestamp": "timestamp", "zpid": "zpid", "city": "city", "homeType": "homeType", "price": "price", "zestimate": "zestimate",
    "bedrooms": "bedrooms", "livingArea": "livingArea", "latitude": "latitude", "longitude": "longitude", "sub_type_is_new_home": NEW_HOME,
}
#: The numbers among them, with their types in the clean table.
NUMBERS = {"timestamp": "timestamp", "price": "double", "zestimate": "long", "bedrooms": "int", "livingArea": "int",
           "latitude": "double", "longitude": "double"}
HOME_TYPES = ["SINGLE_FAMILY", "CONDO", "MANUFACTURED", "MULTI_FAMILY"]
#: How far from a city's centre, in degrees, its homes lie at most.
CITY_DEGREES = 0.1


def _number(text: Column, kind: str) -> Column:
    if kind == "double":
        return text_as_double(text)
    return millis_to_timestamp(text_as_long(text)) if kind == "timestamp" else text_as_long(text).try_cast(kind)


def _home_type(raw: Column) -> Column:
    plain = F.translate(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(plain.isin(HOME_TYPES), plain).otherwise(raw)


def _read_twice(feed: DataFrame) -> DataFrame:
    """Every message that is one JSON object, its fields decoded against their
    types as `plain`, and as `free` its numbers as text of any spelling and
    what a nested listingSubType says."""
    texts = feed.select(*POSITION, payload_text(F.col("value")).alias("text")).where(is_json_value(F.col("text")) & is_object_text(F.col("text")))
    free = ", ".join(f"{n} string" for n in NUMBERS) + ", listingSubType struct<is_newHome: boolean>"
    nested = F.from_json("text", free)
    lacks_flat = ~F.array_contains(F.json_object_keys("text"), NEW_HOME)
    both = F.struct(decode_struct(F.col("text"), list(FIELDS.values())).alias("plain"), nested.alias("free"), lacks_flat.alias("lacks_flat"))
    return texts.select(*POSITION, F.inline(F.array(both)))


def repaired(feed: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per message of `feed` that is one JSON object: its position,
    the columns of `FIELDS`, and `repaired`, the sorted names of those that a
    repair changed. What no repair fits stays as decoded.

    - Numbers count when quoted, and whole ones with zero decimals or an
      exponent, if they fit the column. Unquoted ones with either are read
      with a double's precision.
    - A nested listingSubType stands in for a missing flat key.
    - Cities take their canonical names, home types their plain spelling.
    - Coordinates are swapped back when only that puts them near the city."""
    read = _read_twice(feed)
    plain = {c: F.col("plain").getField(f) for c, f in FIELDS.items()} | {
        "timestamp": millis_to_timestamp(F.col("plain.timestamp"))}
    fixed = {c: F.coalesce(plain[c].cast(kind), _number(F.col(f"free.{c}"), kind)) for c, kind in NUMBERS.items()}
    fixed["homeType"] = _home_type(plain["homeType"])
    fixed["sub_type_is_new_home"] = F.when(F.col("lacks_flat"), F.col("free.listingSubType.is_newHome")).otherwise(plain["sub_type_is_new_home"])
    sides = F.struct(F.struct(*[v.alias(c) for c, v in plain.items()]).alias("old"),
                     F.struct(*[fixed.get(c, plain[c]).alias(c) for c in FIELDS]).alias("new"), plain["city"].alias("raw_city"))
    located = with_canonical_city(read.select(*POSITION, F.inline(F.array(sides))), cities, "raw_city", extra=("centre_lat", "centre_lon"))

    def near(latitude: Column, longitude: Column) -> Column:
        return (F.abs(latitude - F.col("centre_lat")) <= CITY_DEGREES) & (F.abs(longitude - F.col("centre_lon")) <= CITY_DEGREES)

    latitude, longitude = F.col("new.latitude"), F.col("new.longitude")
    swapped = near(longitude, latitude) & ~near(latitude, longitude)
    new = {c: F.col(f"new.{c}") for c in FIELDS} | {
        "city": F.coalesce("canonical_city", "new.city"),
        "latitude": F.when(swapped, longitude).otherwise(latitude), "longitude": F.when(swapped, latitude).otherwise(longitude)}
    changed = [F.when(~new[c].eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(FIELDS)]
    return located.select(*POSITION, *[new[c].alias(c) for c in FIELDS], F.array_compact(F.array(*changed)).alias("repaired"))


def repaired_listings(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean listing table that reports can start from; returns it
    as read back."""
    path = f"{new_run_dir(spark, 'repaired-listings')}/listings"
    repaired(tables.feed_messages(spark, base), tables.cities(spark, base)).write.parquet(path)
    return spark.read.parquet(path)
