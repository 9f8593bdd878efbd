"""Synthetic listings following the producer's rules, for load tests and
demo feeds. Every value is a column expression over an id column, so any
number of listings are generated in parallel, as a table (from
`spark.range` or a table's ids) or as a stream (from a rate source)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions import draws as D
from listingflow.functions.times import utc_timestamp
from listingflow.operators.listings_table import DEFAULT_URL_PREFIX, derived_columns

# Streets and brokers are numbered: names carry no meaning for load tests.
STREETS = 200
BROKERS = 40
# The values that real messages take.
HOME_TYPES = ["SINGLE_FAMILY", "CONDO", "MANUFACTURED", "MULTI_FAMILY"]
NEW_CONSTRUCTION_TYPES = [None, "BUILDER_SPEC", "NEW_CONSTRUCTION_TYPE_OTHER"]
VIDEO_COUNTS = [None, 0, 1, 2]
# Price bands: inclusive low, inclusive high, weight.
PRICE_BANDS = [(400_000, 1_000_000, 0.4), (1_000_001, 3_000_000, 0.3), (3_000_001, 10_000_000, 0.2),
               (10_000_001, 100_000_000, 0.1)]
IMAGE_PREFIX = "https://media.homefeed.example/fp/"


def _price(seed: int, ident: Column) -> Column:
    u = D.uniform(seed, ident, "price_band")
    expr = None
    acc = 0.0
    for i, (low, high, weight) in enumerate(PRICE_BANDS):
        acc += weight
        value = D.randint(seed, ident, f"price_{i}", low, high)
        cond = u < acc if i < len(PRICE_BANDS) - 1 else F.lit(True)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def generate_listings(ids: DataFrame, cities: DataFrame, seed: int = 7,
                      start: str = "2026-03-01 00:00:00", step_ms: int = 2000,
                      id_col: str = "id", url_prefix: str = DEFAULT_URL_PREFIX,
                      keep_ids: bool = False) -> DataFrame:
    """One listing per row of `ids`, in the typed listing table's columns
    plus the four derived fields. Listing n is stamped `start` + n *
    `step_ms`; its city comes from `cities` (chosen uniformly by a hash,
    with coordinates within 0.05 degrees of the centre), and every other
    value follows the producer's ranges and dependencies. With `keep_ids`
    the listing id (zpid) is the row's id instead of a drawn one."""
    from listingflow.operators.cities import bounded_broadcast

    ref = cities.select("city", "state", "zipcode", "latitude", "longitude")
    n_cities = ref.count()
    # Number the reference cities 0..n-1 by name (a small fixed table).
    ref = bounded_broadcast(ref.withColumn("_ci", (F.row_number().over(Window.orderBy("city")) - 1).cast("int")),
                            100_000)
    i = F.col(id_col).cast("long")
    t0 = F.unix_millis(utc_timestamp(start))
    bedrooms = D.randint(seed, i, "bedrooms", 1, 12)
    price = _price(seed, i)
    now_ms = t0 + i * step_ms
    base = ids.select(
        i.alias("_id"),
        F.timestamp_millis(now_ms).alias("event_time"),
        (i if keep_ids else D.randint(seed, i, "zpid", 19_000_000, 442_999_999)).cast("string").alias("zpid"),
        D.randint(seed, i, "city", 0, max(n_cities - 1, 0)).cast("int").alias("_ci"),
        F.concat_ws(" ", D.randint(seed, i, "street_number", 1000, 99998).cast("string"),
                    F.lit("Street"), D.randint(seed, i, "street", 1, STREETS).cast("string")).alias("street_address"),
        D.between(seed, i, "lat", -0.05, 0.05).alias("_dlat"),
        D.between(seed, i, "lon", -0.05, 0.05).alias("_dlon"),
        D.choice(seed, i, "home_type", HOME_TYPES).alias("home_type"),
        price.cast("double").alias("price"),
        (price * D.between(seed, i, "zestimate", 0.9, 1.1)).try_cast("int").alias("zestimate"),
        F.bround(D.between(seed, i, "lot_area", 0.1, 8.0), 4).alias("lot_area_value"),
        D.uniform(seed, i, "bathrooms").alias("_bath_u"),
        bedrooms.cast("int").alias("bedrooms"),
        (bedrooms * D.between(seed, i, "living_area", 400.0, 800.0)).try_cast("int").alias("living_area"),
        D.randint(seed, i, "days_on_market", 0, 200).cast("int").alias("days_on_zillow"),
        D.coin(seed, i, "featured").alias("is_featured"),
        D.randint(seed, i, "time_on_market", 100_000, 20_000_000).cast("int").alias("time_on_zillow"),
        D.coin(seed, i, "showcase").alias("is_showcase_listing"),
        F.concat(F.lit(IMAGE_PREFIX), D.hex_digits(seed, i, "image"), F.lit("-p_e.jpg")).alias("img_src"),
        F.concat(F.lit("Broker "), D.randint(seed, i, "broker", 1, BROKERS).cast("string")).alias("broker_name"),
        F.when(D.coin(seed, i, "price_change_set"),
               (price * D.between(seed, i, "price_change", -0.1, 0.1)).try_cast("int")).alias("price_change"),
        F.when(D.coin(seed, i, "price_date_set"),
               now_ms + D.randint(seed, i, "price_date_days", -30, 30) * 86_400_000).alias("date_price_changed"),
        F.when(D.coin(seed, i, "open_house_set"),
               F.format_string("Sat. %dpm-%dpm", D.randint(seed, i, "open_from", 4, 10),
                               D.randint(seed, i, "open_to", 5, 8))).alias("open_house"),
        D.choice(seed, i, "new_construction", NEW_CONSTRUCTION_TYPES).alias("new_construction_type"),
        D.coin(seed, i, "new_home").alias("sub_type_is_new_home"),
        D.choice(seed, i, "videos", VIDEO_COUNTS).cast("int").alias("video_count"),
    )
    df = base.join(ref, "_ci")
    baths = (F.lit(1) + F.floor(F.col("_bath_u") * (F.col("bedrooms") + 2))).cast("int")
    out = df.select(
        "event_time", "zpid", F.lit("FOR_SALE").alias("home_status"), "street_address", "city", "state",
        F.lit("USA").alias("country"), "zipcode",
        (F.col("latitude") + F.col("_dlat")).alias("latitude"), (F.col("longitude") + F.col("_dlon")).alias("longitude"),
        "home_type", "price", F.lit("USD").alias("currency"), "zestimate", "lot_area_value",
        F.lit("acres").alias("lot_area_unit"), baths.alias("bathrooms"), "bedrooms", "living_area",
        "days_on_zillow", "is_featured", F.lit(False).alias("is_preforeclosure_auction"), "time_on_zillow",
        F.lit(True).alias("is_non_owner_occupied"), F.lit(False).alias("is_premier_builder"),
        F.lit(False).alias("is_zillow_owned"), "is_showcase_listing", "img_src", F.lit(True).alias("has_image"),
        "broker_name", F.lit(True).alias("sub_type_is_fsba"), "price_change", "date_price_changed",
        "open_house", F.lit(None).cast("string").alias("price_reduction"), F.lit(None).cast("string").alias("unit"),
        F.lit(True).alias("sub_type_is_open_house"), "new_construction_type", "sub_type_is_new_home",
        "video_count")
    d = derived_columns(F.col("street_address"), F.col("city"), F.col("state"), F.col("zipcode"), F.col("price"),
                        url_prefix)
    return out.select("*", d["detailUrl"].alias("detail_url"), d["address"].alias("address"),
                      d["rentZestimate"].alias("rent_zestimate"), d["taxAssessedValue"].alias("tax_assessed_value"))
