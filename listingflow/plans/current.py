"""Reports over the current listings: the newest version of every listing,
keyed to its canonical city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.text import caseless_key_udf
from listingflow.operators.ranking import exact_quantiles, join_on_keys, top_k
from listingflow.plans.feed import current_listings
from listingflow.plans.statistics import DECODED_LISTINGS_SQL

LATEST_STATE_FIELDS = [
    "timestamp", "homeStatus", "streetAddress", "city", "zipcode", "latitude", "longitude",
    "homeType", "price", "zestimate", "bedrooms", "bathrooms", "livingArea", "brokerName",
]


def listing_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """The current-listings table as a batch: one row per zpid with its newest
    version's fields and how many versions it has."""
    latest = current_listings(spark, base, *LATEST_STATE_FIELDS)
    return latest.select("zpid", *LATEST_STATE_FIELDS, "versions")


def _canonical(spark: SparkSession, base: str, *fields: str) -> DataFrame:
    df = current_listings(spark, base, *fields, canonical=True)
    return df.withColumnRenamed("city", "raw_city").withColumnRenamed("canonical_city", "city")


def top_priced_listings(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The `k` most expensive current listings of each canonical city, ties
    going to the smaller zpid as text."""
    df = _canonical(spark, base, "price", "homeType").where(
        F.col("price").isNotNull() & F.col("city").isNotNull())
    ranked = top_k(df, ["city"], [F.col("price").desc(), F.col("zpid").asc()], k)
    return ranked.select("city", "rank", "zpid", "price", "homeType")


def address_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Street addresses (NFC, trimmed, white space collapsed, case folded)
    shared by two or more current listings in the same canonical city and
    ZIP code, with the sorted list of their zpids."""
    df = _canonical(spark, base, "streetAddress", "zipcode").where(
        F.col("streetAddress").isNotNull() & F.col("zipcode").isNotNull() & F.col("city").isNotNull())
    keyed = df.withColumn("street_key", caseless_key_udf(F.col("streetAddress")))
    grouped = keyed.groupBy("street_key", "city", "zipcode").agg(
        F.array_sort(F.collect_set("zpid")).alias("zpids"))
    return grouped.withColumn("listings", F.size("zpids").cast("int")).where(F.col("listings") >= 2)


def days_on_market_stats(spark: SparkSession, base: str) -> DataFrame:
    """Days on market of current listings per canonical city and home type."""
    df = _canonical(spark, base, "homeType", "daysOnZillow")
    return df.groupBy("city", "homeType").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("daysOnZillow").alias("with_days"),
        F.avg("daysOnZillow").alias("average_days"),
        F.max("daysOnZillow").alias("max_days"),
    )


def price_change_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per canonical city: current listings, those with a price change,
    reductions, and the mean change in percent of the price."""
    df = _canonical(spark, base, "price", "priceChange")
    pc = F.col("priceChange")
    pct = F.when(pc.isNotNull() & (F.col("price") > 0), pc / F.col("price") * 100)
    return df.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(pc.isNotNull() & (pc != 0), 1)).alias("changed"),
        F.count(F.when(pc < 0, 1)).alias("reductions"),
        F.avg(pct).alias("average_change_pct"),
    )


# The producer's price bands: name and inclusive upper bound (the first band
# excludes its bound), in order.
PRICE_BANDS = [
    ("under_400k", 400_000, False),
    ("400k_1m", 1_000_000, True),
    ("1m_3m", 3_000_000, True),
    ("3m_10m", 10_000_000, True),
    ("10m_100m", 100_000_000, True),
]
LAST_BAND = "over_100m"


def _band(price):
    expr = None
    for name, bound, inclusive in PRICE_BANDS:
        cond = price <= bound if inclusive else price < bound
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(LAST_BAND)


def price_band_shares(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of priced current listings in each price band per
    canonical city; all six bands appear for every city, empty ones at 0."""
    df = _canonical(spark, base, "price").where(F.col("price").isNotNull())
    names = [b[0] for b in PRICE_BANDS] + [LAST_BAND]
    band = _band(F.col("price"))
    counts = df.groupBy("city").agg(*[F.count(F.when(band == n, 1)).alias(n) for n in names])
    total = sum(F.col(n) for n in names)
    per_band = F.array(*[F.struct(F.lit(n).alias("band"), F.col(n).alias("listings")) for n in names])
    out = counts.select("city", total.alias("_total"), F.explode(per_band).alias("_b"))
    return out.select("city", "_b.band", "_b.listings",
                      (F.col("_b.listings") / F.col("_total")).alias("share"))


# Histogram bin edges of asking prices; the last bin is open-ended.
PRICE_BIN_EDGES = [0, 250_000, 500_000, 750_000, 1_000_000, 1_500_000, 2_000_000,
                   3_000_000, 5_000_000, 10_000_000, 20_000_000]


def price_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Current listings per canonical city and price bin (the greatest edge
    not above the price; negative prices get a null bin)."""
    df = _canonical(spark, base, "price").where(F.col("price").isNotNull())
    p = F.col("price")
    expr = None
    for edge in reversed(PRICE_BIN_EDGES):
        expr = F.when(p >= edge, F.lit(edge)) if expr is None else expr.when(p >= edge, F.lit(edge))
    return df.groupBy("city", expr.cast("bigint").alias("bin_low")).agg(F.count(F.lit(1)).alias("listings"))


def broker_share_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Each broker's count and share of current listings per canonical city;
    broker names are kept exactly as written."""
    df = _canonical(spark, base, "brokerName")
    counts = df.groupBy("city", "brokerName").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("listings") / total)


def zestimate_error_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute and mean signed percentage error of the automated
    estimate against the asking price, per canonical city."""
    df = _canonical(spark, base, "price", "zestimate").where(
        F.col("zestimate").isNotNull() & (F.col("price") > 0))
    err = (F.col("zestimate") - F.col("price")) / F.col("price") * 100
    return df.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.abs(err)).alias("mean_abs_pct_error"),
        F.avg(err).alias("mean_pct_error"),
    )


def rent_yield_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Gross rental yield (12 months of rent estimate over price) per
    canonical city and home type."""
    df = _canonical(spark, base, "price", "rentZestimate", "homeType").where(
        F.col("rentZestimate").isNotNull() & (F.col("price") > 0))
    y = F.col("rentZestimate") * 12 / F.col("price") * 100
    return df.groupBy("city", "homeType").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(y).alias("average_yield_pct"),
        F.max(y).alias("max_yield_pct"),
    )


def listing_mix_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Shares of featured, showcase, new-construction, open-house listings and
    the mean video count, per canonical city."""
    df = _canonical(spark, base, "isFeatured", "isShowcaseListing", "newConstructionType",
                    "openHouse", "videoCount")

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    return df.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        share(F.col("isFeatured") == F.lit(True)).alias("featured_share"),
        share(F.col("isShowcaseListing") == F.lit(True)).alias("showcase_share"),
        share(F.col("newConstructionType").isNotNull()).alias("new_construction_share"),
        share(F.col("openHouse").isNotNull()).alias("open_house_share"),
        F.avg("videoCount").alias("average_video_count"),
    )


def geo_grid_density(spark: SparkSession, base: str) -> DataFrame:
    """Current listings and their mean price per 0.01-degree grid cell."""
    df = current_listings(spark, base, "latitude", "longitude", "price").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return df.groupBy(
        F.floor(F.col("latitude") * 100).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * 100).cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("average_price"))


def _ppsf_listings(spark: SparkSession, base: str) -> DataFrame:
    df = _canonical(spark, base, "price", "livingArea", "homeType").where(
        F.col("price").isNotNull() & (F.col("livingArea") > 0))
    return df.withColumn("ppsf", F.col("price") / F.col("livingArea"))


def price_per_sqft_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Mean and exact median asking price per square foot of current listings
    per canonical city and home type (median interpolated linearly; see
    `exact_quantiles`, which never gathers a group in one task)."""
    from listingflow.operators.materialize import shared

    df = shared(_ppsf_listings(spark, base).select("city", "homeType", "ppsf"))
    means = df.groupBy("city", "homeType").agg(F.count(F.lit(1)).alias("listings"), F.avg("ppsf").alias("average_ppsf"))
    med = exact_quantiles(df, ["city", "homeType"], "ppsf", [0.5], ["median_ppsf"]).drop("_n")
    out = join_on_keys(means, med, ["city", "homeType"], "left")
    return out.select("city", "homeType", "listings", "average_ppsf", "median_ppsf")


def price_quantiles_by_city(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Price deciles and quartiles of current listings per canonical city from
    a mergeable quantile summary: rank error at most 1/accuracy of the
    count, exact while a city holds fewer than about accuracy/2 listings."""
    df = _canonical(spark, base, "price").where(F.col("price").isNotNull())
    qs = F.percentile_approx("price", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    out = df.groupBy("city").agg(F.count(F.lit(1)).alias("listings"), qs.alias("_q"))
    return out.select("city", "listings", *[F.col("_q")[i].alias(n) for i, n in
                                            enumerate(["p10", "p25", "p50", "p75", "p90"])])


def price_outliers(spark: SparkSession, base: str, fence: float = 3.0) -> DataFrame:
    """Current listings whose price per square foot lies beyond `fence`
    interquartile ranges outside the quartiles of their canonical city and
    home type. Quartiles are exact and interpolated linearly
    (`exact_quantiles`); the small per-group table joins back to the
    listings (broadcast when AQE sees it is small)."""
    from listingflow.operators.materialize import shared

    df = shared(_ppsf_listings(spark, base).where(F.col("homeType").isNotNull() & F.col("city").isNotNull()))
    q = exact_quantiles(df, ["city", "homeType"], "ppsf", [0.25, 0.75], ["q1", "q3"]).drop("_n")
    joined = df.join(q, ["city", "homeType"])
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("ppsf") < F.col("q1") - fence * iqr, "low")
            .when(F.col("ppsf") > F.col("q3") + fence * iqr, "high"))
    return joined.select("zpid", "city", "homeType", "price", "livingArea", "ppsf", side.alias("side")).where(
        F.col("side").isNotNull())


def comparable_listings(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each current listing, its `k` nearest comparable listings (same
    canonical city, home type and bedroom count) by great-circle distance,
    ties to the smaller zpid. Exact, without comparing all pairs of a group:
    see `operators.nearest`."""
    from listingflow.operators.nearest import k_nearest

    df = _canonical(spark, base, "latitude", "longitude", "homeType", "bedrooms").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("homeType").isNotNull()
        & F.col("bedrooms").isNotNull() & F.col("city").isNotNull())
    pts = df.select(F.col("zpid").alias("id"), "city", "homeType", "bedrooms",
                    F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    out = k_nearest(pts, ["city", "homeType", "bedrooms"], k)
    return out.select(F.col("id").alias("zpid"), "rank", F.col("comp_id").alias("comp_zpid"), "distance_km")


#: Abbreviations in street names and what they stand for.
STREET_WORDS = {
    "n": "north", "s": "south", "e": "east", "w": "west",
    "ave": "avenue", "blvd": "boulevard", "cir": "circle", "ct": "court", "dr": "drive", "hwy": "highway",
    "ln": "lane", "pkwy": "parkway", "pl": "place", "rd": "road", "st": "street", "ter": "terrace",
}


def same_property_groups(listings: DataFrame) -> DataFrame:
    """Groups of two or more `listings` (zpid, city, zipcode, streetAddress,
    brokerName, price) that describe the same property: same city, ZIP code
    and house number, and street names that agree word by word once
    abbreviations are written out, by sound (Soundex), so small misspellings
    do not part them. A letter after the house number, punctuation, case and
    spacing do not count; the kind of street does. Listings without a city or
    a numbered address are in no group; a missing ZIP code matches only
    another missing one."""
    street = F.trim(F.regexp_replace(F.lower("streetAddress"), r"[\s.,]+", " "))
    numbered = r"^(\d+)[a-z]? (.+)$"
    written_out = F.create_map(*[F.lit(w) for pair in STREET_WORDS.items() for w in pair])
    sounds = F.transform(F.split(F.regexp_extract(street, numbered, 2), " "),
                         lambda w: F.soundex(F.coalesce(F.try_element_at(written_out, w), w)))
    keyed = listings.where(F.col("city").isNotNull() & street.rlike(numbered)).select(
        "zpid", "city", "zipcode", "brokerName", "streetAddress", "price",
        F.regexp_extract(street, numbered, 1).alias("house_number"), F.array_join(sounds, " ").alias("street_sound"))
    groups = keyed.groupBy("city", "zipcode", "house_number", "street_sound").agg(
        F.array_sort(F.collect_set("zpid")).alias("zpids"),
        F.array_sort(F.collect_set("brokerName")).alias("brokers"),
        F.array_sort(F.collect_set("streetAddress")).alias("addresses"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return groups.withColumn("listings", F.size("zpids")).where(F.col("listings") >= 2)


def near_duplicate_listings(spark: SparkSession, base: str) -> DataFrame:
    """Current listings under different ids that describe the same property,
    re-typed or by another broker: one row per group, with ids, brokers and
    addresses."""
    return same_property_groups(_canonical(spark, base, "streetAddress", "zipcode", "brokerName", "price"))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names, on the same independent decode as the statistics jobs; tests
# compare `listing_latest_state` with it.
LISTING_LATEST_STATE_SQL = DECODED_LISTINGS_SQL + """
SELECT zpid, ts AS "timestamp", home_status AS "homeStatus", street_address AS "streetAddress", city, zipcode,
       latitude, longitude, home_type AS "homeType", price, zestimate, bedrooms, bathrooms,
       living_area AS "livingArea", broker_name AS "brokerName", versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY zpid ORDER BY ts DESC, broker_ts DESC, "partition" DESC,
                                                         "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY zpid) AS versions
  FROM decoded WHERE zpid IS NOT NULL AND ts IS NOT NULL
) WHERE rn = 1
"""
