"""How the market moves: a price index and the time that homes take to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.times import utc_date, utc_minute_start
from listingflow.operators.cities import with_canonical_city
from listingflow.operators.materialize import shared
from listingflow.operators.versions import VERSION_ORDER
from listingflow.plans.feed import decoded_feed
from listingflow.sources import tables

_DAY_MICROS = 86_400_000_000


def weekly_prices(versions: DataFrame) -> DataFrame:
    """Each listing's last price above 0 in each UTC week from Monday (zpid,
    week_start, price, city), and `before`, the one of the week before."""
    day = utc_date("timestamp")
    last = versions.where("zpid is not null and timestamp is not null and price > 0").groupBy(
        "zpid", F.date_sub(day, F.weekday(day)).alias("week_start")).agg(F.max(F.struct(*VERSION_ORDER, "price", "city")).alias("v"))
    earlier = F.lag(F.struct("week_start", "v.price")).over(Window.partitionBy("zpid").orderBy("week_start"))
    return last.withColumn("e", earlier).select(
        "zpid", "week_start", "v.price", "v.city",
        F.when(F.col("e.week_start") == F.date_sub("week_start", 7), F.col("e.price")).alias("before"))


def price_index(weekly: DataFrame) -> DataFrame:
    """Per city and week the listings that have a price in the week before
    too, the geometric mean of their changes, and these chained to an index
    that starts at 100. Rows without a city are left out."""
    moves = weekly.where("city is not null").groupBy("city", "week_start").agg(
        F.count("before").alias("matched_listings"), F.exp(F.avg(F.log(F.col("price") / F.col("before")))).alias("price_relative"))
    ahead = Window.partitionBy("city").orderBy("week_start")
    step = F.when(F.row_number().over(ahead) == 1, 100.0).otherwise(F.coalesce("price_relative", F.lit(1.0)))
    return moves.withColumn("step", step).select(
        "city", "week_start", "matched_listings", "price_relative",
        F.product("step").over(ahead.rowsBetween(Window.unboundedPreceding, 0)).alias("price_index"))


def city_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Weekly price index per canonical city that compares each listing with
    itself alone, so that another mix of homes does not move it."""
    weekly = weekly_prices(decoded_feed(spark, base, "zpid", "timestamp", "price", "city"))
    located = with_canonical_city(weekly, tables.cities(spark, base)).drop("city")
    return price_index(located.withColumnRenamed("canonical_city", "city"))


def first_after(starts: DataFrame, events: DataFrame) -> DataFrame:
    """The time of each listing's first event after its start, from `starts`
    and `events` (zpid, at: a struct led by the time); listings without one
    are left out.

    Only events in the minute of the start are compared with it one by one. Of
    every later minute the first event is enough, so a listing with a large
    share of the events is reduced before it meets its start."""
    def by_minute(rows: DataFrame) -> DataFrame:
        return rows.select("zpid", utc_minute_start("at.timestamp").alias("minute"), "at")

    begun, timed = by_minute(starts).withColumnRenamed("at", "start"), by_minute(events)
    same = timed.join(begun, ["zpid", "minute"]).where("at > start").select("zpid", "at")
    firsts = timed.groupBy("zpid", "minute").agg(F.min("at").alias("at"))
    later = firsts.join(begun.withColumnRenamed("minute", "begun"), "zpid").where("minute > begun").select("zpid", "at")
    return same.unionByName(later).groupBy("zpid").agg(F.min("at.timestamp").alias("ended"))


def market_times(versions: DataFrame) -> DataFrame:
    """Per listing that was ever for sale: the raw `city` it entered the market
    in, whether it was `sold` later, and the full `days` until then, or until
    its last version."""
    known = shared(versions.where("zpid is not null and timestamp is not null").select(
        "zpid", "homeStatus", "city", F.struct(*VERSION_ORDER).alias("at")))
    for_sale = F.when(F.col("homeStatus") == "FOR_SALE", F.struct("at", "city"))
    entries = shared(known.groupBy("zpid").agg(F.min(for_sale).alias("entry"), F.max("at.timestamp").alias("last")).where(
        "entry is not null").select("zpid", "entry.at", "entry.city", "last"))
    sales = first_after(entries.select("zpid", "at"), known.where("homeStatus = 'SOLD'").select("zpid", "at"))
    micros = F.unix_micros(F.coalesce("ended", "last")) - F.unix_micros("at.timestamp")
    return entries.join(sales, "zpid", "left").select(
        "zpid", "city", F.col("ended").isNotNull().alias("sold"), F.floor(micros / _DAY_MICROS).cast("int").alias("days"))


def unsold_shares(times: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per city from `times` (city, sold, days): for
    each number of days with a sale the listings still on the market, the
    sales, and the share that stays unsold for longer."""
    per_day = times.groupBy("city", "days").agg(F.count("*").alias("listings"), F.count_if("sold").alias("sold"))
    ahead = Window.partitionBy("city").orderBy("days")
    at_risk = F.sum("listings").over(ahead.rowsBetween(0, Window.unboundedFollowing))
    left = F.product(1 - F.col("sold") / F.col("at_risk")).over(ahead.rowsBetween(Window.unboundedPreceding, 0))
    return per_day.withColumn("at_risk", at_risk).where("sold > 0").select("city", "days", "at_risk", "sold", left.alias("unsold_share"))


def time_to_sale_by_city(spark: SparkSession, base: str) -> DataFrame:
    """How long homes take to sell in each canonical city, with those not yet
    sold taken into account; unknown cities form one group."""
    times = market_times(decoded_feed(spark, base, "zpid", "timestamp", "homeStatus", "city"))
    located = with_canonical_city(times, tables.cities(spark, base)).drop("city")
    return unsold_shares(located.withColumnRenamed("canonical_city", "city"))
