"""Operational reports on the topic: consumer positions, feed rates,
lateness, payload quality and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.json_values import AGAIN, json_value
from listingflow.functions.times import utc_date, utc_hour_start, utc_minute_start, utc_timestamp
from listingflow.operators.cities import with_canonical_city
from listingflow.operators.payload_checks import is_object_text, with_payload_checks
from listingflow.plans.feed import decoded_feed
from listingflow.plans.statistics import DECODED_LISTINGS_SQL
from listingflow.schema import FIELD_NAMES
from listingflow.sources import tables
from listingflow.sources.topic import from_offsets, starting_offsets


def _log_ranges(feed: DataFrame) -> DataFrame:
    """Per topic partition: least offset and greatest offset plus one."""
    return feed.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end"))


def _latest_commits(offsets: DataFrame) -> DataFrame:
    """The latest commit per (group, topic, partition): greatest commit time,
    ties to the greater offset. Repeated rows cannot change a maximum."""
    latest = offsets.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
    return latest.select("group_id", "topic", "partition",
                         F.col("_c.committed_offset").alias("committed_offset"),
                         F.col("_c.committed_at").alias("committed_at"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer group and partition: the latest commit, the log's offset
    range and the messages still unread; flags commits past the end of the
    log or below its first retained offset."""
    ranges = _log_ranges(tables.feed_messages(spark, base).select("topic", "partition", "offset"))
    commits = _latest_commits(tables.group_offsets(spark, base))
    df = commits.join(ranges, ["topic", "partition"])
    c = F.col("committed_offset")
    pos = F.least(F.greatest(c, F.col("log_start")), F.col("log_end"))
    return df.select(
        "group_id", "topic", "partition", "committed_offset", "committed_at", "log_start", "log_end",
        (F.col("log_end") - pos).alias("lag"),
        (c > F.col("log_end")).alias("ahead"),
        (c < F.col("log_start")).alias("lost"),
    )


def group_positions(feed: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Where consumer group `group` resumes in each partition of `feed`, given
    all groups' commits `offsets`: its latest commit clamped to the retained
    log (the earliest offset when it never committed), how many messages it
    will read, how many it lost to retention, and where the log ends."""
    feed = feed.select("topic", "partition", "offset")
    ranges = _log_ranges(feed)
    commits = _latest_commits(offsets.where(F.col("group_id") == group))
    df = ranges.join(commits.drop("group_id", "committed_at"), ["topic", "partition"], "left")
    c, lo, hi = F.col("committed_offset"), F.col("log_start"), F.col("log_end")
    df = df.select(
        "topic", "partition",
        F.when(c.isNull(), lo).otherwise(F.least(F.greatest(c, lo), hi)).alias("start_offset"),
        F.when(c < lo, lo - c).otherwise(F.lit(0)).cast("bigint").alias("lost_messages"),
        F.coalesce((c < lo) | (c > hi), F.lit(False)).alias("reset"), "log_end",
    )
    to_read = from_offsets(feed, starting_offsets(df)).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("to_read"))
    out = df.join(to_read, ["topic", "partition"], "left")
    return out.select("topic", "partition", "start_offset",
                      F.coalesce("to_read", F.lit(0)).cast("bigint").alias("to_read"),
                      "lost_messages", "reset", "log_end")


def resume_positions(spark: SparkSession, base: str, group: str = "grp-archive") -> DataFrame:
    """Where consumer group `group` resumes in each partition of the topic,
    how many messages it will read and how many it lost to retention.
    `sources.topic.starting_offsets` turns the rows into what a topic reader
    starts from."""
    feed, offsets = tables.feed_messages(spark, base), tables.group_offsets(spark, base)
    return group_positions(feed, offsets, group).drop("log_end")


def start_offsets_for_time(spark: SparkSession, base: str, at: str = "2026-03-16 00:00:00") -> DataFrame:
    """Per partition, the first offset whose broker time is at or after `at`
    (UTC), or the log end when none is, and the messages from there on."""
    feed = tables.feed_messages(spark, base).select("topic", "partition", "offset", "broker_ts")
    t = utc_timestamp(at)
    per = feed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end"),
        F.min(F.when(F.col("broker_ts") >= t, F.col("offset"))).alias("_first"),
    )
    starts = per.select("topic", "partition", F.coalesce("_first", "log_end").alias("start_offset"))
    reads = feed.join(F.broadcast(starts), ["topic", "partition"])
    after = reads.groupBy("topic", "partition").agg(
        F.count(F.when(F.col("offset") >= F.col("start_offset"), 1)).alias("messages_after"))
    return starts.join(after, ["topic", "partition"])


def feed_rate_per_partition(spark: SparkSession, base: str) -> DataFrame:
    """Messages, payload bytes and offset range per partition and broker hour."""
    feed = tables.feed_messages(spark, base)
    return feed.groupBy("topic", "partition", utc_hour_start("broker_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def compacted_topic_view(spark: SparkSession, base: str) -> DataFrame:
    """The topic after log compaction: per partition and key, the message
    with the greatest offset; a null payload deletes its key."""
    feed = tables.feed_messages(spark, base).where(F.col("key").isNotNull())
    last = feed.groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", "broker_ts", "value")).alias("_m"))
    return last.where(F.col("_m.value").isNotNull()).select(
        "topic", "partition", "key", "_m.offset", "_m.broker_ts", "_m.value")


def with_lateness(decoded: DataFrame, window_minutes: int = 1, watermark_minutes: int = 1) -> DataFrame:
    """Add `watermark` and `late` to messages with an event time.

    The watermark a message meets is the greatest event time among messages
    that reached the broker strictly before it, minus the watermark delay;
    the message is late when its window ends at or before it. That running
    maximum is computed per broker minute (a small table with a prefix
    maximum across minutes) and within each minute, so no task ever sees
    the whole feed.
    """
    from listingflow.operators.materialize import shared

    df = shared(decoded.where(F.col("timestamp").isNotNull()).withColumn("_minute", utc_minute_start("broker_ts")))
    per_minute = df.groupBy("_minute").agg(F.max("timestamp").alias("_mmax"))
    before = per_minute.select(
        "_minute",
        F.max("_mmax").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    w = Window.partitionBy("_minute").orderBy(F.unix_micros("broker_ts")).rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.max("timestamp").over(w)).join(before, "_minute", "left")
    watermark = F.greatest("_prior", "_within") - F.expr(f"INTERVAL {watermark_minutes} MINUTES")
    start = F.window("timestamp", f"{window_minutes} minutes")
    df = df.withColumn("watermark", watermark).withColumn("_w", start)
    df = df.withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end"))
    late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
    return df.withColumn("late", late).drop("_minute", "_prior", "_within", "_w")


def late_message_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC broker date: messages with an event time, how many arrive too
    late for the one-minute watermark of the statistics stream, and their
    share."""
    df = with_lateness(decoded_feed(spark, base, "timestamp", keep=["broker_ts"]))
    return df.groupBy(utc_date("broker_ts").alias("broker_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("messages"))


def stream_late_data(spark: SparkSession, base: str) -> DataFrame:
    """The messages the statistics stream's one-minute watermark drops as
    late: their position, listing, city and event time, the window they
    miss and the watermark that had passed its end."""
    df = with_lateness(decoded_feed(spark, base, "timestamp", "zpid", "city"))
    return df.where("late").select("topic", "partition", "offset", "broker_ts", "zpid", "city", "timestamp",
                                   "window_start", "window_end", "watermark")


def event_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per broker hour: the count and approximate median, 90th and 99th
    percentile of the seconds between event time and broker arrival."""
    df = decoded_feed(spark, base, "timestamp", keep=["broker_ts"]).where(F.col("timestamp").isNotNull())
    lag = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / 1e6
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy(utc_hour_start("broker_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("hour_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def _object_payloads(spark: SparkSession, base: str) -> DataFrame:
    df = with_payload_checks(tables.feed_messages(spark, base))
    return df.where(F.col("_valid") & is_object_text(F.col("_text")))


def _known_fields():
    return F.array(*[F.lit(n) for n in FIELD_NAMES])


def _json_type(v):
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
            .otherwise("number"))


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Top-level payload keys outside the 44-field schema: how many payloads
    carry each, when it was first and last seen and which JSON types its
    values take."""
    df = _object_payloads(spark, base).select("broker_ts", json_value(F.col("_text")).cast("map<string,variant>").alias("_m"))
    ex = df.select("broker_ts", F.explode("_m").alias("_key", "_v"))
    # A key that an object repeats counts once, with the types of all its values.
    name = F.split_part("_key", F.lit(AGAIN), F.lit(1))
    ex = ex.withColumn("key", name).where(~F.array_contains(_known_fields(), F.col("key")))
    return ex.groupBy("key").agg(
        F.count(F.when(F.col("_key") == F.col("key"), 1)).alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
        F.array_sort(F.collect_set(_json_type(F.col("_v")))).alias("value_types"),
    )


# How a payload field fares in an object payload, in report column order.
FIELD_OUTCOMES = ["present", "nulls", "missing", "wrong_type"]


def field_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """For each of the 44 payload fields, across object payloads: how often
    it decodes to a value, holds JSON null, is missing, or holds a value of
    the wrong type. Each payload yields one outcome code per field; codes
    are counted per (field, outcome) with a map-side partial count, then
    pivoted into one row per field."""
    from listingflow.operators.decode import decode_text

    df = _object_payloads(spark, base)
    df = df.select("_text", F.from_json(F.col("_text"), "map<string,string>").alias("_m"))
    df = decode_text(df, F.col("_text"), FIELD_NAMES, ["_m"])
    codes = []
    for f in FIELD_NAMES:
        has_key = F.map_contains_key("_m", F.lit(f))
        codes.append(
            F.when(F.col(f"`{f}`").isNotNull(), 0)
            .when(~has_key, 2)
            .when(F.element_at("_m", F.lit(f)).isNull(), 1)
            .otherwise(3))
    exploded = df.select(F.posexplode(F.array(*codes)).alias("_pos", "_code"))
    counts = exploded.groupBy("_pos").agg(*[F.count(F.when(F.col("_code") == i, 1)).alias(n)
                                             for i, n in enumerate(FIELD_OUTCOMES)])
    names = F.element_at(F.array(*[F.lit(f) for f in FIELD_NAMES]), F.col("_pos") + 1)
    return counts.orderBy("_pos").select(names.alias("field"), *FIELD_OUTCOMES)


def city_name_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Every raw city spelling in the feed with its message count and the
    canonical city it maps to (null when none matches). Spellings are
    counted first, so only distinct names are normalised."""
    df = decoded_feed(spark, base, "city", keep=[])
    counts = df.groupBy(F.col("city").alias("raw_city")).agg(F.count(F.lit(1)).alias("messages"))
    out = with_canonical_city(counts, tables.cities(spark, base), raw_col="raw_city")
    return out.select("raw_city", "canonical_city", "messages")


def location_consistency(spark: SparkSession, base: str, max_degrees: float = 0.1) -> DataFrame:
    """Messages whose city is unknown, whose ZIP code is not the city's, or
    whose coordinates lie more than `max_degrees` from the city centre."""
    from listingflow.operators.materialize import shared

    df = shared(decoded_feed(spark, base, "zpid", "city", "zipcode", "latitude", "longitude").where(
        F.col("zpid").isNotNull()))
    # Normalise each distinct spelling once, then look the spellings up.
    spellings = with_canonical_city(df.select("city").distinct(), tables.cities(spark, base),
                                    extra=("canonical_zipcode", "centre_lat", "centre_lon"))
    df = df.join(spellings, df.city.eqNullSafe(spellings.city), "left").drop(spellings.city)
    known = F.col("canonical_city").isNotNull()
    zip_mismatch = F.when(known, F.col("zipcode").isNull() | (F.col("zipcode") != F.col("canonical_zipcode")))
    far = F.when(known & F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                 (F.abs(F.col("latitude") - F.col("centre_lat")) > max_degrees)
                 | (F.abs(F.col("longitude") - F.col("centre_lon")) > max_degrees))
    out = df.select("topic", "partition", "offset", "zpid", "city", "zipcode", "latitude", "longitude",
                    (~known).alias("unknown_city"), zip_mismatch.alias("zip_mismatch"),
                    far.alias("far_from_centre"))
    flagged = F.col("unknown_city") | F.coalesce("zip_mismatch", F.lit(False)) | F.coalesce(
        "far_from_centre", F.lit(False))
    return out.where(flagged)


# Open-house texts: weekday, a dot, a space, then start and end hours on a
# 12-hour clock, e.g. "Sat. 4pm-7pm".
OPEN_HOUSE_PATTERN = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\. (1[0-2]|[1-9])(am|pm)-(1[0-2]|[1-9])(am|pm)\z"


def _hour24(hour, half):
    h = hour.cast("int")
    return F.when(half == "am", F.when(h == 12, 0).otherwise(h)).otherwise(F.when(h == 12, 12).otherwise(h + 12))


def open_house_parse(spark: SparkSession, base: str) -> DataFrame:
    """Distinct open-house texts with their weekday and start and end hours
    (0-23), flagging those that end before they start; all null when a text
    does not have the expected shape."""
    df = decoded_feed(spark, base, "openHouse", keep=[]).where(F.col("openHouse").isNotNull())
    counts = df.groupBy(F.col("openHouse").alias("open_house")).agg(F.count(F.lit(1)).alias("messages"))
    t = F.col("open_house")
    ok = t.rlike(OPEN_HOUSE_PATTERN)

    def part(i):
        return F.regexp_extract(t, OPEN_HOUSE_PATTERN, i)

    start = F.when(ok, _hour24(part(2), part(3)))
    end = F.when(ok, _hour24(part(4), part(5)))
    return counts.select("open_house", F.when(ok, part(1)).alias("day"), start.alias("start_hour"),
                         end.alias("end_hour"), (end < start).alias("ends_before_start"), "messages")


def detail_url_parse(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (detail URL, city, state, ZIP code) with the state and ZIP
    code read from the URL's slug, and whether the slug agrees with the
    fields."""
    df = decoded_feed(spark, base, "detailUrl", "city", "state", "zipcode", keep=[]).where(
        F.col("detailUrl").isNotNull())
    counts = df.groupBy("detailUrl", "city", "state", "zipcode").agg(F.count(F.lit(1)).alias("messages"))
    url = F.col("detailUrl")
    slug = F.when(url.rlike("/homedetails/.*/$"), F.regexp_extract(url, "^.*/homedetails/(.*)/$", 1))
    shape = r"^(.*)-([^-]*)-([^-]*)$"
    has_shape = slug.rlike(shape)
    url_zip = F.when(has_shape, F.regexp_extract(slug, shape, 3))
    url_state = F.when(has_shape, F.regexp_extract(slug, shape, 2))
    head = F.when(has_shape, F.regexp_extract(slug, shape, 1))
    consistent = F.coalesce(
        (url_zip == F.col("zipcode")) & (url_state == F.col("state"))
        & F.endswith(head, F.concat(F.lit("-"), F.col("city"))),
        F.lit(False),
    )
    return counts.select("detailUrl", "city", "state", "zipcode", url_state.alias("url_state"),
                         url_zip.alias("url_zip"), consistent.alias("consistent"), "messages")


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the jobs above with them.

CONSUMER_LAG_SQL = """
WITH ranges AS (
  SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
  FROM feed_messages GROUP BY topic, "partition"
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM group_offsets
)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.committed_at, r.log_start, r.log_end,
       r.log_end - least(greatest(c.committed_offset, r.log_start), r.log_end) AS lag,
       c.committed_offset > r.log_end AS ahead, c.committed_offset < r.log_start AS lost
FROM ranked c JOIN ranges r USING (topic, "partition")
WHERE c.rn = 1
"""

START_OFFSETS_FOR_TIME_SQL = """
WITH per AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end,
         min("offset") FILTER (WHERE broker_ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00') AS first_after
  FROM feed_messages GROUP BY topic, "partition"
), starts AS (
  SELECT topic, "partition", coalesce(first_after, log_end) AS start_offset FROM per
)
SELECT s.topic, s."partition", s.start_offset,
       count(*) FILTER (WHERE f."offset" >= s.start_offset) AS messages_after
FROM starts s JOIN feed_messages f USING (topic, "partition")
GROUP BY s.topic, s."partition", s.start_offset
"""

FEED_RATE_PER_PARTITION_SQL = """
SELECT topic, "partition", date_trunc('hour', broker_ts) AS hour_start, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS payload_bytes,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM feed_messages GROUP BY 1, 2, 3
"""

COMPACTED_TOPIC_VIEW_SQL = """
SELECT topic, "partition", key, "offset", broker_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM feed_messages WHERE key IS NOT NULL
) WHERE rn = 1 AND value IS NOT NULL
"""

RESUME_POSITIONS_SQL = """
WITH ranges AS (
  SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
  FROM feed_messages GROUP BY topic, "partition"
), latest AS (
  SELECT topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_offsets WHERE group_id = 'grp-archive'
  ) WHERE rn = 1
), starts AS (
  SELECT r.topic, r."partition", r.log_start, r.log_end, l.committed_offset AS c,
         CASE WHEN l.committed_offset IS NULL THEN r.log_start
              ELSE least(greatest(l.committed_offset, r.log_start), r.log_end) END AS start_offset
  FROM ranges r LEFT JOIN latest l USING (topic, "partition")
)
SELECT s.topic, s."partition", s.start_offset,
       count(*) FILTER (WHERE f."offset" >= s.start_offset) AS to_read,
       CAST(CASE WHEN s.c < s.log_start THEN s.log_start - s.c ELSE 0 END AS BIGINT) AS lost_messages,
       coalesce(s.c < s.log_start OR s.c > s.log_end, false) AS reset
FROM starts s JOIN feed_messages f USING (topic, "partition")
GROUP BY s.topic, s."partition", s.start_offset, s.c, s.log_start, s.log_end
"""

OPEN_HOUSE_PARSE_SQL = DECODED_LISTINGS_SQL + """
, parsed AS (
  SELECT open_house, count(*) AS messages,
         regexp_matches(open_house,
           '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\\. (1[0-2]|[1-9])(am|pm)-(1[0-2]|[1-9])(am|pm)$') AS ok
  FROM decoded WHERE open_house IS NOT NULL GROUP BY open_house
), hours AS (
  SELECT *,
    CASE WHEN ok THEN regexp_extract(open_house, '^(\\w+)\\.', 1) END AS day,
    CASE WHEN ok THEN CAST(regexp_extract(open_house, '\\. (\\d+)', 1) AS INTEGER) END AS h1,
    CASE WHEN ok THEN regexp_extract(open_house, '\\. \\d+(am|pm)', 1) END AS m1,
    CASE WHEN ok THEN CAST(regexp_extract(open_house, '-(\\d+)', 1) AS INTEGER) END AS h2,
    CASE WHEN ok THEN regexp_extract(open_house, '-\\d+(am|pm)$', 1) END AS m2
  FROM parsed
), converted AS (
  SELECT open_house, day, messages,
    CASE WHEN m1 = 'am' THEN CASE WHEN h1 = 12 THEN 0 ELSE h1 END
         WHEN m1 = 'pm' THEN CASE WHEN h1 = 12 THEN 12 ELSE h1 + 12 END END AS start_hour,
    CASE WHEN m2 = 'am' THEN CASE WHEN h2 = 12 THEN 0 ELSE h2 END
         WHEN m2 = 'pm' THEN CASE WHEN h2 = 12 THEN 12 ELSE h2 + 12 END END AS end_hour
  FROM hours
)
SELECT open_house, day, start_hour, end_hour, end_hour < start_hour AS ends_before_start, messages FROM converted
"""

DEDUP_FEED_SQL = """
SELECT topic, "partition", "offset", broker_ts, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY broker_ts, "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY key, value) AS copies
  FROM feed_messages WHERE value IS NOT NULL
) WHERE rn = 1
"""

# Payload validity in DuckDB: valid UTF-8 and exactly one JSON value.
_VALID_PAYLOADS_SQL = """
WITH texts AS (
  SELECT topic, "partition", "offset", broker_ts, value, try(decode(value)) AS t FROM feed_messages
), checked AS (
  SELECT *, coalesce(t IS NOT NULL AND json_valid(t), false) AS valid FROM texts
)
"""

TAIL_RECORDS_SQL = _VALID_PAYLOADS_SQL + """
SELECT topic, "partition", "offset",
       CASE WHEN valid THEN replace(replace(t, chr(13), ''), chr(10), '') END AS value, valid AS is_valid
FROM checked
"""

ARCHIVE_TOPIC_BY_DATE_SQL = _VALID_PAYLOADS_SQL + """
SELECT replace(replace(t, chr(13), ''), chr(10), '') AS value,
       CAST(year(timezone('UTC', broker_ts)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', broker_ts)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', broker_ts)) AS INTEGER) AS day
FROM checked WHERE valid
"""

QUARANTINE_BAD_MESSAGES_SQL = _VALID_PAYLOADS_SQL + """
, reasons AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_payload'
    WHEN octet_length(value) = 0 THEN 'empty_payload'
    WHEN t IS NULL THEN 'invalid_utf8'
    WHEN NOT valid THEN 'invalid_json'
    WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(json_type(t, '$.timestamp'), 'NULL') NOT IN ('UBIGINT', 'BIGINT') THEN 'no_timestamp'
    WHEN coalesce(json_type(t, '$.zpid'), 'NULL') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN 'no_zpid'
  END AS reason FROM checked
)
SELECT topic, "partition", "offset", broker_ts, reason, value AS payload FROM reasons WHERE reason IS NOT NULL
"""

LATE_MESSAGE_REPORT_SQL = DECODED_LISTINGS_SQL + """
, timed AS (
  SELECT *, max(ts) OVER (ORDER BY broker_ts RANGE BETWEEN UNBOUNDED PRECEDING
                                             AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
  FROM decoded WHERE ts IS NOT NULL
)
SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS broker_date, count(*) AS messages,
       count(*) FILTER (WHERE seen IS NOT NULL
                         AND date_trunc('minute', ts) + INTERVAL 1 MINUTE <= seen - INTERVAL 1 MINUTE) AS late,
       count(*) FILTER (WHERE seen IS NOT NULL
                         AND date_trunc('minute', ts) + INTERVAL 1 MINUTE <= seen - INTERVAL 1 MINUTE)
         / count(*) AS late_share
FROM timed GROUP BY 1
"""


# Per field, over object payloads: decoded value present, key holding null,
# key missing, or a value of the wrong type (DuckDB dialect, same type rules
# as DECODE_FEED_TO_TABLE_SQL).
FIELD_QUALITY_REPORT_SQL = """
WITH texts AS (
  SELECT try(decode(value)) AS t FROM feed_messages
), objects AS (
  SELECT t AS j FROM texts WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), outcomes AS (
  SELECT 'timestamp' AS field, 0 AS pos,
         (CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN epoch_ms(CAST(j ->> '$.timestamp' AS BIGINT)) END) IS NOT NULL AS present,
         json_exists(j, '$.timestamp') AS has_key, coalesce(json_type(j, '$.timestamp') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'zpid' AS field, 1 AS pos,
         (CASE WHEN json_type(j, '$.zpid') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.zpid' END) IS NOT NULL AS present,
         json_exists(j, '$.zpid') AS has_key, coalesce(json_type(j, '$.zpid') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'homeStatus' AS field, 2 AS pos,
         (CASE WHEN json_type(j, '$.homeStatus') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.homeStatus' END) IS NOT NULL AS present,
         json_exists(j, '$.homeStatus') AS has_key, coalesce(json_type(j, '$.homeStatus') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'detailUrl' AS field, 3 AS pos,
         (CASE WHEN json_type(j, '$.detailUrl') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.detailUrl' END) IS NOT NULL AS present,
         json_exists(j, '$.detailUrl') AS has_key, coalesce(json_type(j, '$.detailUrl') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'address' AS field, 4 AS pos,
         (CASE WHEN json_type(j, '$.address') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.address' END) IS NOT NULL AS present,
         json_exists(j, '$.address') AS has_key, coalesce(json_type(j, '$.address') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'streetAddress' AS field, 5 AS pos,
         (CASE WHEN json_type(j, '$.streetAddress') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.streetAddress' END) IS NOT NULL AS present,
         json_exists(j, '$.streetAddress') AS has_key, coalesce(json_type(j, '$.streetAddress') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'city' AS field, 6 AS pos,
         (CASE WHEN json_type(j, '$.city') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.city' END) IS NOT NULL AS present,
         json_exists(j, '$.city') AS has_key, coalesce(json_type(j, '$.city') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'state' AS field, 7 AS pos,
         (CASE WHEN json_type(j, '$.state') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.state' END) IS NOT NULL AS present,
         json_exists(j, '$.state') AS has_key, coalesce(json_type(j, '$.state') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'country' AS field, 8 AS pos,
         (CASE WHEN json_type(j, '$.country') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.country' END) IS NOT NULL AS present,
         json_exists(j, '$.country') AS has_key, coalesce(json_type(j, '$.country') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'zipcode' AS field, 9 AS pos,
         (CASE WHEN json_type(j, '$.zipcode') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.zipcode' END) IS NOT NULL AS present,
         json_exists(j, '$.zipcode') AS has_key, coalesce(json_type(j, '$.zipcode') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'latitude' AS field, 10 AS pos,
         (CASE WHEN json_type(j, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.latitude' AS DOUBLE) END) IS NOT NULL AS present,
         json_exists(j, '$.latitude') AS has_key, coalesce(json_type(j, '$.latitude') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'longitude' AS field, 11 AS pos,
         (CASE WHEN json_type(j, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.longitude' AS DOUBLE) END) IS NOT NULL AS present,
         json_exists(j, '$.longitude') AS has_key, coalesce(json_type(j, '$.longitude') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'homeType' AS field, 12 AS pos,
         (CASE WHEN json_type(j, '$.homeType') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.homeType' END) IS NOT NULL AS present,
         json_exists(j, '$.homeType') AS has_key, coalesce(json_type(j, '$.homeType') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'price' AS field, 13 AS pos,
         (CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.price' AS DOUBLE) END) IS NOT NULL AS present,
         json_exists(j, '$.price') AS has_key, coalesce(json_type(j, '$.price') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'currency' AS field, 14 AS pos,
         (CASE WHEN json_type(j, '$.currency') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.currency' END) IS NOT NULL AS present,
         json_exists(j, '$.currency') AS has_key, coalesce(json_type(j, '$.currency') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'zestimate' AS field, 15 AS pos,
         (CASE WHEN json_type(j, '$.zestimate') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.zestimate' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.zestimate' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.zestimate') AS has_key, coalesce(json_type(j, '$.zestimate') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'rentZestimate' AS field, 16 AS pos,
         (CASE WHEN json_type(j, '$.rentZestimate') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.rentZestimate' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.rentZestimate' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.rentZestimate') AS has_key, coalesce(json_type(j, '$.rentZestimate') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'taxAssessedValue' AS field, 17 AS pos,
         (CASE WHEN json_type(j, '$.taxAssessedValue') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.taxAssessedValue' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.taxAssessedValue' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.taxAssessedValue') AS has_key, coalesce(json_type(j, '$.taxAssessedValue') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'lotAreaValue' AS field, 18 AS pos,
         (CASE WHEN json_type(j, '$.lotAreaValue') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.lotAreaValue' AS DOUBLE) END) IS NOT NULL AS present,
         json_exists(j, '$.lotAreaValue') AS has_key, coalesce(json_type(j, '$.lotAreaValue') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'lotAreaUnit' AS field, 19 AS pos,
         (CASE WHEN json_type(j, '$.lotAreaUnit') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.lotAreaUnit' END) IS NOT NULL AS present,
         json_exists(j, '$.lotAreaUnit') AS has_key, coalesce(json_type(j, '$.lotAreaUnit') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'bathrooms' AS field, 20 AS pos,
         (CASE WHEN json_type(j, '$.bathrooms') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.bathrooms' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.bathrooms' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.bathrooms') AS has_key, coalesce(json_type(j, '$.bathrooms') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'bedrooms' AS field, 21 AS pos,
         (CASE WHEN json_type(j, '$.bedrooms') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.bedrooms' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.bedrooms' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.bedrooms') AS has_key, coalesce(json_type(j, '$.bedrooms') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'livingArea' AS field, 22 AS pos,
         (CASE WHEN json_type(j, '$.livingArea') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.livingArea' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.livingArea' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.livingArea') AS has_key, coalesce(json_type(j, '$.livingArea') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'daysOnZillow' AS field, 23 AS pos,
         (CASE WHEN json_type(j, '$.daysOnZillow') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.daysOnZillow' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.daysOnZillow' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.daysOnZillow') AS has_key, coalesce(json_type(j, '$.daysOnZillow') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'isFeatured' AS field, 24 AS pos,
         (CASE WHEN json_type(j, '$.isFeatured') = 'BOOLEAN' THEN CAST(j ->> '$.isFeatured' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$.isFeatured') AS has_key, coalesce(json_type(j, '$.isFeatured') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'isPreforeclosureAuction' AS field, 25 AS pos,
         (CASE WHEN json_type(j, '$.isPreforeclosureAuction') = 'BOOLEAN' THEN CAST(j ->> '$.isPreforeclosureAuction' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$.isPreforeclosureAuction') AS has_key, coalesce(json_type(j, '$.isPreforeclosureAuction') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'timeOnZillow' AS field, 26 AS pos,
         (CASE WHEN json_type(j, '$.timeOnZillow') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.timeOnZillow' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.timeOnZillow' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.timeOnZillow') AS has_key, coalesce(json_type(j, '$.timeOnZillow') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'isNonOwnerOccupied' AS field, 27 AS pos,
         (CASE WHEN json_type(j, '$.isNonOwnerOccupied') = 'BOOLEAN' THEN CAST(j ->> '$.isNonOwnerOccupied' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$.isNonOwnerOccupied') AS has_key, coalesce(json_type(j, '$.isNonOwnerOccupied') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'isPremierBuilder' AS field, 28 AS pos,
         (CASE WHEN json_type(j, '$.isPremierBuilder') = 'BOOLEAN' THEN CAST(j ->> '$.isPremierBuilder' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$.isPremierBuilder') AS has_key, coalesce(json_type(j, '$.isPremierBuilder') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'isZillowOwned' AS field, 29 AS pos,
         (CASE WHEN json_type(j, '$.isZillowOwned') = 'BOOLEAN' THEN CAST(j ->> '$.isZillowOwned' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$.isZillowOwned') AS has_key, coalesce(json_type(j, '$.isZillowOwned') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'isShowcaseListing' AS field, 30 AS pos,
         (CASE WHEN json_type(j, '$.isShowcaseListing') = 'BOOLEAN' THEN CAST(j ->> '$.isShowcaseListing' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$.isShowcaseListing') AS has_key, coalesce(json_type(j, '$.isShowcaseListing') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'imgSrc' AS field, 31 AS pos,
         (CASE WHEN json_type(j, '$.imgSrc') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.imgSrc' END) IS NOT NULL AS present,
         json_exists(j, '$.imgSrc') AS has_key, coalesce(json_type(j, '$.imgSrc') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'hasImage' AS field, 32 AS pos,
         (CASE WHEN json_type(j, '$.hasImage') = 'BOOLEAN' THEN CAST(j ->> '$.hasImage' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$.hasImage') AS has_key, coalesce(json_type(j, '$.hasImage') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'brokerName' AS field, 33 AS pos,
         (CASE WHEN json_type(j, '$.brokerName') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.brokerName' END) IS NOT NULL AS present,
         json_exists(j, '$.brokerName') AS has_key, coalesce(json_type(j, '$.brokerName') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'listingSubType.is_FSBA' AS field, 34 AS pos,
         (CASE WHEN json_type(j, '$."listingSubType.is_FSBA"') = 'BOOLEAN' THEN CAST(j ->> '$."listingSubType.is_FSBA"' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$."listingSubType.is_FSBA"') AS has_key, coalesce(json_type(j, '$."listingSubType.is_FSBA"') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'priceChange' AS field, 35 AS pos,
         (CASE WHEN json_type(j, '$.priceChange') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.priceChange' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.priceChange' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.priceChange') AS has_key, coalesce(json_type(j, '$.priceChange') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'datePriceChanged' AS field, 36 AS pos,
         (CASE WHEN json_type(j, '$.datePriceChanged') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.datePriceChanged' AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(j ->> '$.datePriceChanged' AS BIGINT) END) IS NOT NULL AS present,
         json_exists(j, '$.datePriceChanged') AS has_key, coalesce(json_type(j, '$.datePriceChanged') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'openHouse' AS field, 37 AS pos,
         (CASE WHEN json_type(j, '$.openHouse') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.openHouse' END) IS NOT NULL AS present,
         json_exists(j, '$.openHouse') AS has_key, coalesce(json_type(j, '$.openHouse') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'priceReduction' AS field, 38 AS pos,
         (CASE WHEN json_type(j, '$.priceReduction') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.priceReduction' END) IS NOT NULL AS present,
         json_exists(j, '$.priceReduction') AS has_key, coalesce(json_type(j, '$.priceReduction') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'unit' AS field, 39 AS pos,
         (CASE WHEN json_type(j, '$.unit') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.unit' END) IS NOT NULL AS present,
         json_exists(j, '$.unit') AS has_key, coalesce(json_type(j, '$.unit') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'listingSubType.is_openHouse' AS field, 40 AS pos,
         (CASE WHEN json_type(j, '$."listingSubType.is_openHouse"') = 'BOOLEAN' THEN CAST(j ->> '$."listingSubType.is_openHouse"' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$."listingSubType.is_openHouse"') AS has_key, coalesce(json_type(j, '$."listingSubType.is_openHouse"') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'newConstructionType' AS field, 41 AS pos,
         (CASE WHEN json_type(j, '$.newConstructionType') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.newConstructionType' END) IS NOT NULL AS present,
         json_exists(j, '$.newConstructionType') AS has_key, coalesce(json_type(j, '$.newConstructionType') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'listingSubType.is_newHome' AS field, 42 AS pos,
         (CASE WHEN json_type(j, '$."listingSubType.is_newHome"') = 'BOOLEAN' THEN CAST(j ->> '$."listingSubType.is_newHome"' AS BOOLEAN) END) IS NOT NULL AS present,
         json_exists(j, '$."listingSubType.is_newHome"') AS has_key, coalesce(json_type(j, '$."listingSubType.is_newHome"') = 'NULL', false) AS is_null
  FROM objects
  UNION ALL
  SELECT 'videoCount' AS field, 43 AS pos,
         (CASE WHEN json_type(j, '$.videoCount') IN ('UBIGINT', 'BIGINT') AND CAST(j ->> '$.videoCount' AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(j ->> '$.videoCount' AS INTEGER) END) IS NOT NULL AS present,
         json_exists(j, '$.videoCount') AS has_key, coalesce(json_type(j, '$.videoCount') = 'NULL', false) AS is_null
  FROM objects
)
SELECT field, count(*) FILTER (WHERE present) AS present,
       count(*) FILTER (WHERE NOT present AND has_key AND is_null) AS nulls,
       count(*) FILTER (WHERE NOT present AND NOT has_key) AS missing,
       count(*) FILTER (WHERE NOT present AND has_key AND NOT is_null) AS wrong_type
FROM outcomes GROUP BY field, pos ORDER BY pos
"""

SCHEMA_DRIFT_REPORT_SQL = _VALID_PAYLOADS_SQL + """
, keys AS (
  SELECT broker_ts, t, unnest(json_keys(t)) AS key FROM checked WHERE valid AND json_type(t) = 'OBJECT'
), unknown AS (
  SELECT broker_ts, key,
         CASE json_type(t, '$."' || key || '"') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              ELSE 'number' END AS kind
  FROM keys
  WHERE key NOT IN (""" + ", ".join("'" + n + "'" for n in FIELD_NAMES) + """)
)
SELECT key, count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       list_sort(list_distinct(list(kind))) AS value_types
FROM unknown GROUP BY key
"""
