"""Per-listing histories: price changes, status transitions, activity and
the busiest listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.times import utc_date, utc_minute_start
from listingflow.operators.cities import with_canonical_city
from listingflow.operators.materialize import shared
from listingflow.operators.ranking import top_k
from listingflow.operators.versions import previous_version
from listingflow.plans.feed import decoded_feed
from listingflow.plans.statistics import DECODED_LISTINGS_SQL
from listingflow.sources import tables

EVENT_ORDER = ["timestamp", "broker_ts", "partition", "offset"]
ARRIVAL_ORDER = ["broker_ts", "partition", "offset"]


def listing_change_log(spark: SparkSession, base: str) -> DataFrame:
    """One row each time a listing's price differs from its previous version
    (versions ordered by event time, then arrival), with the change in
    percent (null when the old price is 0)."""
    df = decoded_feed(spark, base, "zpid", "timestamp", "price").where(
        F.col("zpid").isNotNull() & F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    df = previous_version(df, "zpid", EVENT_ORDER, ["price"], utc_minute_start("timestamp"))
    old, new = F.col("prev_price"), F.col("price")
    return df.where(old.isNotNull() & (old != new)).select(
        "topic", "partition", "offset", "zpid", "timestamp",
        old.alias("old_price"), new.alias("new_price"),
        F.when(old != 0, (new - old) / old * 100).alias("change_pct"),
    )


#: What a period of a listing's history tells of it.
STATE = ["homeStatus", "price", "brokerName"]


def state_periods(decoded: DataFrame, state: list[str]) -> DataFrame:
    """The periods in which `state` of a listing stayed the same, from its
    versions in `decoded`: zpid, valid_from, valid_to (null for the last) and
    the state.

    Of versions with one event time the last to arrive counts. A listing's
    versions are compared with the ones before in groups of a minute, and the
    starts of periods likewise with the ones after, so that a listing with a
    large share of the feed is never ordered whole in one task."""
    arrival = F.struct("broker_ts", "partition", "offset", F.struct(*state).alias("state"))
    versions = (decoded.where("zpid is not null and timestamp is not null").groupBy("zpid", "timestamp")
                .agg(F.max(arrival).alias("v")).select("zpid", "timestamp", F.col("v.state").alias("state")))
    compared = previous_version(versions, "zpid", ["timestamp"], ["timestamp", "state"], utc_minute_start("timestamp"))
    starts = compared.where(F.col("prev_timestamp").isNull() | ~F.col("state").eqNullSafe(F.col("prev_state")))
    backwards = starts.select("zpid", "timestamp", "state", (-F.unix_micros("timestamp")).alias("back"))
    ended = previous_version(backwards, "zpid", ["back"], ["timestamp"], F.floor(F.col("back") / 60_000_000))
    return ended.select("zpid", F.col("timestamp").alias("valid_from"), F.col("prev_timestamp").alias("valid_to"), "state.*")


def listing_history(spark: SparkSession, base: str) -> DataFrame:
    """Every listing's status, price and broker with the times from and until
    which they held, to look up its state at any past moment."""
    return state_periods(decoded_feed(spark, base, "zpid", "timestamp", *STATE), STATE)


def daily_inventory(versions: DataFrame) -> DataFrame:
    """Listings in the inventory at the end of each day, from `versions`
    (zpid, event_date, city, homeStatus, price), the last of each listing and
    day: per date and city all `listings`, those `for_sale` and their average
    price.

    A version enters its city on its date, and takes the listing's version
    before out of that one's city. Entries less exits, summed over the dates,
    give each day's inventory; so the work follows the changes, however long
    listings stay. Prices are summed as decimals, which leave nothing behind
    when they are taken out again."""
    before = F.lag(F.struct("city", "homeStatus", "price")).over(Window.partitionBy("zpid").orderBy("event_date"))
    changes = versions.withColumn("gone", before).select("event_date", F.explode(F.array(
        F.struct("city", "homeStatus", "price", F.lit(1).alias("sign")),
        F.when(F.col("gone").isNotNull(), F.struct("gone.city", "gone.homeStatus", "gone.price", F.lit(-1).alias("sign"))))).alias("c"))
    on_sale = F.when(F.col("c.homeStatus") == "FOR_SALE", F.col("c.sign")).otherwise(0)
    price = F.col("c.price").cast("decimal(30,8)")
    moves = changes.where("c is not null").groupBy("event_date", F.col("c.city").alias("city")).agg(
        F.sum("c.sign").alias("listings"), F.sum(on_sale).alias("for_sale"),
        F.sum(F.when(price.isNotNull(), on_sale).otherwise(0)).alias("priced"),
        F.sum(F.when(price.isNotNull(), price * on_sale).otherwise(0)).cast("decimal(38,8)").alias("total"))

    # A city's figures hold until its next change, on all dates in between.
    days = shared(moves.select("event_date").distinct().select(
        "event_date", F.row_number().over(Window.orderBy("event_date")).alias("day")))
    ahead = Window.partitionBy("city").orderBy("day")
    sums = (F.sum(c).over(ahead.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("listings", "for_sale", "priced", "total"))
    summed = moves.join(F.broadcast(days), "event_date").select("city", "day", *sums, (F.lead("day").over(ahead) - 1).alias("until"))
    until = F.coalesce("until", F.lit(days.agg(F.max("day")).first()[0]))
    standing = summed.withColumn("day", F.explode(F.sequence("day", until)))
    average = F.when(F.col("priced") > 0, F.col("total").cast("double") / F.col("priced"))
    return standing.where("listings > 0").join(F.broadcast(days), "day").select(
        "event_date", "city", "listings", "for_sale", average.alias("average_price"))


def daily_inventory_by_city(spark: SparkSession, base: str) -> DataFrame:
    """How many listings stand in each canonical city at the end of each UTC
    day, how many are for sale, and at what average price."""
    decoded = decoded_feed(spark, base, "zpid", "timestamp", "city", "homeStatus", "price")
    newest = F.max(F.struct(*EVENT_ORDER, "city", "homeStatus", "price")).alias("v")
    versions = decoded.where("zpid is not null and timestamp is not null").groupBy(
        "zpid", utc_date("timestamp").alias("event_date")).agg(newest).select("zpid", "event_date", "v.city", "v.homeStatus", "v.price")
    located = with_canonical_city(shared(versions), tables.cities(spark, base)).drop("city")
    return daily_inventory(located.withColumnRenamed("canonical_city", "city"))


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of consecutive sale-status pairs per canonical city (of the
    later version), with the number of distinct listings making each move."""
    df = decoded_feed(spark, base, "zpid", "timestamp", "homeStatus", "city").where(
        F.col("zpid").isNotNull() & F.col("timestamp").isNotNull() & F.col("homeStatus").isNotNull())
    df = previous_version(df, "zpid", EVENT_ORDER, ["homeStatus"], utc_minute_start("timestamp"))
    moves = df.where(F.col("prev_homeStatus").isNotNull() & (F.col("prev_homeStatus") != F.col("homeStatus")))
    moves = with_canonical_city(moves, tables.cities(spark, base))
    return moves.groupBy(
        F.col("canonical_city").alias("city"),
        F.col("prev_homeStatus").alias("from_status"),
        F.col("homeStatus").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("zpid").alias("listings"))


def listing_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per listing: messages, first and last event and broker times, and the
    number of distinct prices it was published with."""
    df = decoded_feed(spark, base, "zpid", "timestamp", "price").where(F.col("zpid").isNotNull())
    return df.groupBy("zpid").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.min("broker_ts").alias("first_broker"),
        F.max("broker_ts").alias("last_broker"),
        F.countDistinct("price").alias("distinct_prices"),
    )


def hot_listings(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The `k` listings with the most messages on each UTC broker date."""
    df = decoded_feed(spark, base, "zpid").where(F.col("zpid").isNotNull())
    counts = df.groupBy(utc_date("broker_ts").alias("broker_date"), "zpid").agg(
        F.count(F.lit(1)).alias("messages"))
    ranked = top_k(counts, ["broker_date"], [F.col("messages").desc(), F.col("zpid").asc()], k)
    return ranked.select("broker_date", "rank", "zpid", "messages")


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names, on the same independent decode as the statistics jobs; tests
# compare the jobs above with it.


LISTING_ACTIVITY_SQL = DECODED_LISTINGS_SQL + """
SELECT zpid, count(*) AS messages, min(ts) AS first_event, max(ts) AS last_event,
       min(broker_ts) AS first_broker, max(broker_ts) AS last_broker, count(DISTINCT price) AS distinct_prices
FROM decoded WHERE zpid IS NOT NULL GROUP BY zpid
"""

HOT_LISTINGS_SQL = DECODED_LISTINGS_SQL + """
SELECT broker_date, CAST(rank AS INTEGER) AS rank, zpid, messages FROM (
  SELECT broker_date, zpid, messages,
         row_number() OVER (PARTITION BY broker_date ORDER BY messages DESC, zpid) AS rank
  FROM (SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS broker_date, zpid, count(*) AS messages
        FROM decoded WHERE zpid IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
"""

LISTING_CHANGE_LOG_SQL = DECODED_LISTINGS_SQL + """
SELECT topic, "partition", "offset", zpid, ts AS "timestamp", old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN (price - old_price) / old_price * 100 END AS change_pct
FROM (
  SELECT *, lag(price) OVER (PARTITION BY zpid ORDER BY ts, broker_ts, "partition", "offset") AS old_price
  FROM decoded WHERE zpid IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
) WHERE old_price IS NOT NULL AND old_price <> price
"""
