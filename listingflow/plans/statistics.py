"""Batch statistics over the whole topic: per event-time window, per day and
per city and home type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.times import utc_date, utc_hour_of_day, utc_hour_start
from listingflow.operators.cities import with_canonical_city
from listingflow.operators.stats import STAT_COLUMNS, STAT_FIELDS, listing_measures, window_stats
from listingflow.plans.feed import decoded_feed
from listingflow.sources import tables


def city_minute_stats_batch(spark: SparkSession, base: str, window: str = "1 minute") -> DataFrame:
    """Backfill: statistics per city and event-time window of length `window`
    over every message, nothing dropped as late. Rows without an event time
    fall in no window."""
    decoded = decoded_feed(spark, base, "timestamp", "city", *STAT_FIELDS, keep=[])
    return window_stats(decoded, window)


def city_day_stats(spark: SparkSession, base: str) -> DataFrame:
    """Statistics per UTC event date and raw city, with message counts and
    distinct listings."""
    decoded = decoded_feed(spark, base, "timestamp", "zpid", "city", *STAT_FIELDS, keep=[])
    return (
        decoded.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("event_date"), "city")
        .agg(*listing_measures(), F.count(F.lit(1)).alias("messages"),
             F.countDistinct("zpid").alias("listings"))
    )


def city_type_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Statistics per (city, homeType), subtotals per city and a grand total,
    told apart by `level` so a null city or home type is not mistaken for a
    subtotal. One aggregation with grouping sets, not three passes."""
    decoded = decoded_feed(spark, base, "city", "homeType", *STAT_FIELDS, keep=[])
    agg = decoded.rollup("city", "homeType").agg(
        *listing_measures(), F.count(F.lit(1)).alias("messages"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "city_type").when(F.col("_gid") == 1, "city").otherwise("all")
    return agg.select(level.alias("level"), "city", "homeType", *STAT_COLUMNS, "messages")


def city_rank_by_price(spark: SparkSession, base: str) -> DataFrame:
    """Canonical cities ranked by mean asking price within each UTC hour of
    event time (dense rank, highest first)."""
    decoded = decoded_feed(spark, base, "timestamp", "city", "price", keep=[]).where(
        F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    part = decoded.groupBy(utc_hour_start("timestamp").alias("window_start"), "city").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_sum"))
    part = with_canonical_city(part, tables.cities(spark, base)).where(F.col("canonical_city").isNotNull())
    hourly = part.groupBy("window_start", F.col("canonical_city").alias("city")).agg(
        F.sum("_n").alias("messages"), (F.sum("_sum") / F.sum("_n")).alias("average_price"))
    w = Window.partitionBy("window_start").orderBy(F.col("average_price").desc())
    return hourly.withColumn("rank", F.dense_rank().over(w).cast("int"))


def city_price_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean asking price per canonical city and its change in percent
    from the previous calendar day's mean (null when that day has none)."""
    decoded = decoded_feed(spark, base, "timestamp", "city", "price", keep=[]).where(
        F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    part = decoded.groupBy(utc_date("timestamp").alias("event_date"), "city").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_sum"))
    part = with_canonical_city(part, tables.cities(spark, base)).where(F.col("canonical_city").isNotNull())
    daily = part.groupBy(F.col("canonical_city").alias("city"), "event_date").agg(
        F.sum("_n").alias("messages"), (F.sum("_sum") / F.sum("_n")).alias("average_price"))
    w = Window.partitionBy("city").orderBy("event_date")
    prev_date = F.lag("event_date").over(w)
    prev_avg = F.lag("average_price").over(w)
    prev = F.when(prev_date == F.date_sub(F.col("event_date"), 1), prev_avg)
    out = daily.withColumn("prev_average_price", prev)
    return out.withColumn(
        "change_pct",
        (F.col("average_price") - F.col("prev_average_price")) / F.col("prev_average_price") * 100,
    )


def activity_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Messages and distinct listings per canonical city and UTC hour of day.
    Messages are first counted per (raw city, hour, listing), so spellings
    are normalised on those rows; a listing seen under two spellings of one
    city is still counted once."""
    decoded = decoded_feed(spark, base, "timestamp", "city", "zpid", keep=[]).where(F.col("timestamp").isNotNull())
    part = decoded.groupBy("city", utc_hour_of_day("timestamp").alias("hour_of_day"), "zpid").agg(
        F.count(F.lit(1)).alias("_n"))
    part = with_canonical_city(part, tables.cities(spark, base))
    return part.groupBy(F.col("canonical_city").alias("city"), "hour_of_day").agg(
        F.sum("_n").alias("messages"), F.countDistinct("zpid").alias("listings"))


def approx_distinct_listings(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Messages and an estimate of distinct listings per canonical city and
    UTC event date. Each (raw spelling, date) keeps a mergeable HyperLogLog
    sketch of fixed size (2^lg_config_k registers, about 0.8% error at 14);
    the sketches of spellings of one city are merged, so listing ids are
    never shuffled. Sketches hold exact coupons while a group is small, so
    small counts come out exact."""
    decoded = decoded_feed(spark, base, "timestamp", "city", "zpid", keep=[]).where(
        F.col("zpid").isNotNull() & F.col("timestamp").isNotNull())
    part = decoded.groupBy("city", utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("zpid", lg_config_k).alias("_sketch"))
    part = with_canonical_city(part, tables.cities(spark, base))
    return part.groupBy(F.col("canonical_city").alias("city"), "event_date").agg(
        F.sum("_n").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("listings_estimate"),
    )


def running_listing_count(spark: SparkSession, base: str) -> DataFrame:
    """New listings per canonical city and day of first appearance, and the
    running total per city. A listing's first version is its earliest by
    event time, then broker time, partition and offset."""
    decoded = decoded_feed(spark, base, "timestamp", "zpid", "city")
    first = (
        decoded.where(F.col("zpid").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("zpid")
        .agg(F.min(F.struct("timestamp", "broker_ts", "partition", "offset", "city")).alias("_f"))
        .select("zpid", F.col("_f.timestamp").alias("timestamp"), F.col("_f.city").alias("city"))
    )
    first = with_canonical_city(first, tables.cities(spark, base))
    daily = first.groupBy(F.col("canonical_city").alias("city"), utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("new_listings"))
    w = Window.partitionBy("city").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_listings", F.sum("new_listings").over(w))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the statistics jobs with it. DECODED_LISTINGS_SQL
# decodes payloads with DuckDB's JSON functions and the same type rules: text
# fields take strings (or numbers as written), doubles any number, ints
# integers in range, event times integer epoch milliseconds; a payload that is
# not valid UTF-8 or not a JSON object decodes to nulls.
DECODED_LISTINGS_SQL = """
WITH texts AS (
  SELECT topic, "partition", "offset", broker_ts, key, value, try(decode(value)) AS t FROM feed_messages
), objects AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts
), decoded AS (
  SELECT topic, "partition", "offset", broker_ts,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN epoch_ms(CAST(j ->> '$.timestamp' AS BIGINT)) END AS ts,
    CASE WHEN json_type(j, '$.zpid') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.zpid' END AS zpid,
    CASE WHEN json_type(j, '$.city') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.city' END AS city,
    CASE WHEN json_type(j, '$.homeType') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.homeType' END AS home_type,
    CASE WHEN json_type(j, '$.homeStatus') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.homeStatus' END AS home_status,
    CASE WHEN json_type(j, '$.streetAddress') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.streetAddress' END AS street_address,
    CASE WHEN json_type(j, '$.state') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.state' END AS state,
    CASE WHEN json_type(j, '$.zipcode') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.zipcode' END AS zipcode,
    CASE WHEN json_type(j, '$.brokerName') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.brokerName' END AS broker_name,
    CASE WHEN json_type(j, '$.openHouse') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.openHouse' END AS open_house,
    CASE WHEN json_type(j, '$.detailUrl') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.detailUrl' END AS detail_url,
    CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$.zestimate') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.zestimate' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.zestimate' AS INTEGER) END AS zestimate,
    CASE WHEN json_type(j, '$.bedrooms') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.bedrooms' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.bedrooms' AS INTEGER) END AS bedrooms,
    CASE WHEN json_type(j, '$.bathrooms') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.bathrooms' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.bathrooms' AS INTEGER) END AS bathrooms,
    CASE WHEN json_type(j, '$.livingArea') IN ('UBIGINT', 'BIGINT')
          AND CAST(j ->> '$.livingArea' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(j ->> '$.livingArea' AS INTEGER) END AS living_area
  FROM objects
)
"""

_MEASURES_SQL = """avg(price) AS average_price, CAST(sum(living_area) AS BIGINT) AS total_living_area,
       avg(zestimate) AS average_zestimate, CAST(sum(bedrooms) AS BIGINT) AS total_bedrooms"""

CITY_MINUTE_STATS_BATCH_SQL = DECODED_LISTINGS_SQL + """
SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       city, """ + _MEASURES_SQL + """
FROM decoded WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""

CITY_MINUTE_STATS_TO_INDEX_SQL = DECODED_LISTINGS_SQL + """
, windows AS (
  SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
         city, """ + _MEASURES_SQL + """
  FROM decoded WHERE ts IS NOT NULL GROUP BY 1, 2, 3
)
SELECT CAST(epoch_us(window_start) AS VARCHAR) || ':' || CASE WHEN city IS NULL THEN '~' ELSE '=' || city END
         AS doc_id, w.*
FROM windows w
WHERE window_end <= (SELECT max(ts) FROM decoded) - INTERVAL 1 MINUTE
"""

CITY_HOUR_STATS_SQL = DECODED_LISTINGS_SQL + """
SELECT * FROM (
  SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
         city, """ + _MEASURES_SQL + """
  FROM decoded WHERE ts IS NOT NULL GROUP BY 1, 2, 3
) WHERE window_end <= (SELECT max(ts) FROM decoded) - INTERVAL 1 MINUTE
"""

CITY_SLIDING_STATS_SQL = DECODED_LISTINGS_SQL + """
, starts AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, * FROM decoded WHERE ts IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL 5 MINUTE AS window_start, * FROM decoded WHERE ts IS NOT NULL
)
SELECT * FROM (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, city, """ + _MEASURES_SQL + """
  FROM starts GROUP BY 1, 2, 3
) WHERE window_end <= (SELECT max(ts) FROM decoded) - INTERVAL 1 MINUTE
"""

CITY_TYPE_STATS_SQL = DECODED_LISTINGS_SQL + """
SELECT city, home_type AS "homeType", """ + _MEASURES_SQL + """
FROM decoded GROUP BY 1, 2
"""

CITY_TYPE_ROLLUP_SQL = DECODED_LISTINGS_SQL + """
SELECT CASE grouping(city, home_type) WHEN 0 THEN 'city_type' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, home_type AS "homeType", """ + _MEASURES_SQL + """, count(*) AS messages
FROM decoded GROUP BY ROLLUP (city, home_type)
"""

CITY_DAY_STATS_SQL = DECODED_LISTINGS_SQL + """
SELECT CAST(ts AS DATE) AS event_date, city, """ + _MEASURES_SQL + """, count(*) AS messages,
       count(DISTINCT zpid) AS listings
FROM decoded WHERE ts IS NOT NULL GROUP BY 1, 2
"""

CITY_STATS_FAN_OUT_SQL = """
SELECT 'index' AS sink, window_start, window_end, city, average_price, total_living_area, average_zestimate,
       total_bedrooms FROM (""" + CITY_MINUTE_STATS_TO_INDEX_SQL + """)
UNION ALL
SELECT 'console' AS sink, * FROM (""" + CITY_MINUTE_STATS_BATCH_SQL + """)
"""

# The same decode over the lines of the legacy archive, all of them
# (DECODED_ARCHIVE_LINES_SQL) or each distinct text once.
DECODED_ARCHIVE_LINES_SQL = DECODED_LISTINGS_SQL.replace(
    'SELECT topic, "partition", "offset", broker_ts, key, value, try(decode(value)) AS t FROM feed_messages',
    'SELECT NULL AS topic, NULL AS "partition", NULL AS "offset", NULL AS broker_ts, line AS t FROM archive_lines')
DECODED_DISTINCT_ARCHIVE_LINES_SQL = DECODED_ARCHIVE_LINES_SQL.replace(
    'line AS t FROM archive_lines', 'line AS t FROM (SELECT DISTINCT line FROM archive_lines)')

FILE_STREAM_CITY_STATS_SQL = DECODED_ARCHIVE_LINES_SQL + """
SELECT * FROM (
  SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
         city, """ + _MEASURES_SQL + """
  FROM decoded WHERE ts IS NOT NULL GROUP BY 1, 2, 3
) WHERE window_end <= (SELECT max(ts) FROM decoded) - INTERVAL 1 MINUTE
"""

ARCHIVE_REPLAY_STATS_SQL = DECODED_DISTINCT_ARCHIVE_LINES_SQL + """
SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       city, """ + _MEASURES_SQL + """
FROM decoded WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""
