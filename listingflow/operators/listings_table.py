"""Operators on the typed listing table that feeds the producer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.payloads import encode_struct
from listingflow.schema import DERIVED_FIELDS, FIELD_NAMES, SOURCE_COLUMN_OF, SOURCE_COLUMNS

DEFAULT_URL_PREFIX = "https://www.homefeed.example/homedetails/"


def truncate_to_int(x: Column) -> Column:
    """Toward zero, null when out of int range (no ANSI overflow error)."""
    return x.try_cast("int")


def derived_columns(street: Column, city: Column, state: Column, zipcode: Column, price: Column,
                    url_prefix: str = DEFAULT_URL_PREFIX) -> dict[str, Column]:
    """The four fields the producer computes: address, detail URL (street
    spaces turned into hyphens), rent estimate (0.4% of price) and tax
    assessed value (70% of price), both truncated toward zero. A string is
    null when any of its parts is."""
    address = F.concat(street, F.lit(", "), city, F.lit(", "), state, F.lit(" "), zipcode)
    url = F.concat(F.lit(url_prefix), F.replace(street, F.lit(" "), F.lit("-")), F.lit("-"), city,
                   F.lit("-"), state, F.lit("-"), zipcode, F.lit("/"))
    return {
        "detailUrl": url,
        "address": address,
        "rentZestimate": truncate_to_int(price * F.lit(0.004)),
        "taxAssessedValue": truncate_to_int(price * F.lit(0.7)),
    }


def derive_listing_fields(df: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    d = derived_columns(F.col("street_address"), F.col("city"), F.col("state"), F.col("zipcode"),
                        F.col("price"), url_prefix)
    return df.select(
        "zpid", "event_time",
        d["detailUrl"].alias("detail_url"), d["address"].alias("address"),
        d["rentZestimate"].alias("rent_zestimate"), d["taxAssessedValue"].alias("tax_assessed_value"),
    )


def payload_columns(df: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> dict[str, Column]:
    """The 44 payload fields of each typed row, in payload order; event time
    as integer epoch milliseconds."""
    derived = derived_columns(F.col("street_address"), F.col("city"), F.col("state"), F.col("zipcode"),
                              F.col("price"), url_prefix)
    cols = {}
    for f in FIELD_NAMES:
        if f in DERIVED_FIELDS:
            cols[f] = derived[f]
        elif f == "timestamp":
            cols[f] = F.unix_millis(F.col("event_time"))
        else:
            cols[f] = F.col(SOURCE_COLUMN_OF[f])
    return cols


def encode_listings(df: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """One UTF-8 JSON message body per typed row: all 44 keys in payload
    order, nulls written as null, event time in epoch milliseconds."""
    return df.select(encode_struct(payload_columns(df, url_prefix)).alias("value"))


def as_messages(df: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Unkeyed topic messages (key, value) for each typed row."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     encode_struct(payload_columns(df, url_prefix)).alias("value"))


# Value rules of the producer: name, input columns and the condition that
# holds for a good row. Products are computed in double arithmetic.
def _rules() -> list[tuple[str, list[str], Column]]:
    c = F.col

    def d(name):
        return c(name).cast("double")

    return [
        ("bathrooms_range", ["bathrooms", "bedrooms"],
         (c("bathrooms") >= 1) & (c("bathrooms") <= c("bedrooms") + 2)),
        ("living_area_range", ["living_area", "bedrooms"],
         (F.lit(400.0) * d("bedrooms") <= d("living_area")) & (d("living_area") <= F.lit(800.0) * d("bedrooms"))),
        ("zestimate_range", ["zestimate", "price"],
         ((F.lit(0.9) * c("price")).try_cast("bigint") <= c("zestimate"))
         & (d("zestimate") <= F.lit(1.1) * c("price"))),
        ("bedrooms_range", ["bedrooms"], (c("bedrooms") >= 1) & (c("bedrooms") <= 12)),
        ("lot_area_range", ["lot_area_value"], (c("lot_area_value") >= 0.1) & (c("lot_area_value") <= 8.0)),
        ("price_range", ["price"], (c("price") >= 400_000) & (c("price") <= 100_000_000)),
        ("price_change_range", ["price_change", "price"],
         F.abs(d("price_change")) <= F.lit(0.1) * c("price")),
        ("price_change_date", ["date_price_changed", "event_time"],
         F.abs(c("date_price_changed") - F.unix_millis(c("event_time"))) <= F.lit(2_592_000_000)),
    ]


RULE_NAMES = ["bathrooms_range", "living_area_range", "zestimate_range", "bedrooms_range", "lot_area_range",
              "price_range", "price_change_range", "price_change_date"]


def invariant_counts(df: DataFrame) -> DataFrame:
    """Rows checked and rows violating each producer rule, in one pass. A
    rule is checked on rows where all its inputs are non-null."""
    aggs = []
    for i, (name, inputs, holds) in enumerate(_rules()):
        checked = F.lit(True)
        for col in inputs:
            checked = checked & F.col(col).isNotNull()
        aggs += [F.count(F.when(checked, 1)).alias(f"c{i}"),
                 F.count(F.when(checked & ~F.coalesce(holds, F.lit(False)), 1)).alias(f"v{i}")]
    totals = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"c{i}").alias("checked"),
                              F.col(f"v{i}").alias("violations")) for i, n in enumerate(RULE_NAMES)])
    return totals.select(F.inline(rows))


# Checks before publishing, in order; the first failing one is the status.
VALIDATION_CHECKS = [("null_event_time", "event_time"), ("null_city", "city"), ("null_price", "price"),
                     ("null_home_type", "home_type")]


def validate_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (null equal to null) into one with
    `copies`, and give each a `status`: the first missing required value,
    else 'ok'."""
    distinct = df.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    status = None
    for name, col in VALIDATION_CHECKS:
        status = F.when(F.col(col).isNull(), name) if status is None else status.when(F.col(col).isNull(), name)
    return distinct.withColumn("status", status.otherwise("ok"))
