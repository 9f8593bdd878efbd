"""Per-listing streams: update sessions and price-drop alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from listingflow.operators.decode import decode_feed, field_list
from listingflow.operators.materialize import shared
from listingflow.operators.versions import previous_version
from listingflow.plans.statistics import DECODED_LISTINGS_SQL
from listingflow.sources.tables import read_table
from listingflow.streaming.jobs import feed_stream
from listingflow.streaming.runtime import await_query, new_run_dir, state_partitions
from listingflow.streaming.sinks import OwnFolders, SnapshotSink, batch_folders

#: An update 30 minutes after the last one starts a new session. Windows that
#: touch are merged, so the gap is a microsecond shorter and the end is moved.
SESSION_GAP = "1799999999 microseconds"


def update_sessions(decoded: DataFrame, gap: str = SESSION_GAP, watermark: str | None = "1 minute") -> DataFrame:
    """Event-time session windows per listing: a session ends when the
    listing has no update for `gap`. One row per session with its first
    event time, last event time plus the gap, and its message count."""
    df = decoded.where(F.col("zpid").isNotNull() & F.col("timestamp").isNotNull())
    if watermark:
        df = df.withWatermark("timestamp", watermark)
    s = df.groupBy("zpid", F.session_window("timestamp", gap).alias("s")).agg(F.count(F.lit(1)).alias("messages"))
    return s.select("zpid", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                    "messages")


def listing_sessions(spark: SparkSession, base: str, closed_only: bool = False) -> DataFrame:
    """Bursts of updates per listing as 30-minute-gap session windows over the
    topic stream. By default complete mode keeps every session, closed or
    open, in the result table, which each trigger snapshots; its state
    grows with the feed. With `closed_only`, append mode emits each session
    once the watermark has passed its end and drops it from state, which
    keeps a long-running stream's state bounded."""
    run = new_run_dir(spark, "listing-sessions")
    decoded = decode_feed(feed_stream(spark, base), field_list("zpid", "timestamp"), keep=[])
    sessions = update_sessions(decoded)
    with state_partitions(spark):
        if closed_only:
            q = (sessions.writeStream.format("parquet").outputMode("append").option("path", f"{run}/table")
                 .option("checkpointLocation", f"{run}/checkpoint").queryName("listing_sessions")
                 .trigger(availableNow=True).start())
            await_query(q)
            return spark.read.parquet(f"{run}/table")
        sink = SnapshotSink(f"{run}/table")
        q = (sessions.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", f"{run}/checkpoint").queryName("listing_sessions")
             .trigger(availableNow=True).start())
        await_query(q)
    return sink.read(spark)


ALERT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("zpid", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("previous_price", T.DoubleType()),
    T.StructField("new_price", T.DoubleType()),
    T.StructField("drop_pct", T.DoubleType()),
])
DROP_RATIO = 0.95
#: Order in which versions arrive, over all partitions.
ARRIVAL = ["broker_ts", "partition", "offset"]
VERSION_SCHEMA = ("topic string, partition int, offset bigint, broker_ts timestamp, zpid string, timestamp timestamp, "
                  "price double, role string")


def price_drops(versions: DataFrame) -> DataFrame:
    """Alerts for those of `versions` with the role `new` whose price is at
    least 5% below that of the version of the listing that arrived before."""
    priced = previous_version(versions, "zpid", ARRIVAL, ["price"], F.date_trunc("minute", "broker_ts"))
    drops = priced.where((F.col("role") == "new") & (F.col("prev_price") > 0)
                         & (F.col("price") <= DROP_RATIO * F.col("prev_price")))
    return drops.select("topic", "partition", "offset", "zpid", "timestamp", F.col("prev_price").alias("previous_price"),
                        F.col("price").alias("new_price"),
                        ((F.col("prev_price") - F.col("price")) / F.col("prev_price") * 100).alias("drop_pct"))


class PriceDropTable:
    """foreachBatch sink that writes price-drop alerts.

    A version is judged once all `partitions` partitions of the topic have
    passed its broker time, when none before it can still arrive; so alerts do
    not depend on how triggers split the input. Each trigger writes its alerts
    and the state that the next one starts from: versions held back (`new`),
    the last judged version of each listing (`last`) and the broker time that
    each partition has reached (`reached`). A replayed trigger starts from the
    same state and rewrites its own folders, so each alert is written once.

    With `idle_minutes`, a partition that falls silent holds nothing back for
    longer: a version is also judged once the newest message of all partitions
    is so much younger. A message that turns up even later is compared with
    what had arrived before it, and later versions are not judged again."""

    def __init__(self, path: str, partitions: int, idle_minutes: float | None = None):
        self.path = path.rstrip("/")
        self.partitions = partitions
        self.idle_minutes = idle_minutes
        self.own = OwnFolders()

    def _state(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        ids = [i for i in batch_folders(spark, f"{self.path}/state") if before is None or i < before]
        if not ids:
            return spark.createDataFrame([], VERSION_SCHEMA)
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/state/batch={ids[-1]}")

    def __call__(self, decoded: DataFrame, batch_id: int) -> None:
        arrived = decoded.select("topic", "partition", "offset", "broker_ts", "zpid", "timestamp", "price", F.lit("new").alias("role"))
        rows = shared(self._state(decoded.sparkSession, batch_id).unionByName(arrived))
        reached = rows.groupBy("topic", "partition").agg(F.max("broker_ts").alias("broker_ts"))
        seen, passed, newest = reached.agg(F.count("*"), F.min(F.unix_micros("broker_ts")), F.max(F.unix_micros("broker_ts"))).first()
        bounds = [passed] if seen >= self.partitions else []
        if self.idle_minutes is not None and seen:
            bounds.append(newest - int(self.idle_minutes * 60_000_000))
        in_order = F.unix_micros("broker_ts") < max(bounds) if bounds else F.lit(False)
        versions = rows.where("role != 'reached' and zpid is not null and price is not null")
        judged = versions.where((F.col("role") == "last") | in_order)
        price_drops(judged).write.mode("overwrite").parquet(f"{self.path}/alerts/batch={batch_id}")
        last = judged.groupBy("zpid").agg(F.max(F.struct(*ARRIVAL, "topic", "timestamp", "price")).alias("v"))
        state = (versions.where((F.col("role") == "new") & ~in_order)
                 .unionByName(last.select("zpid", "v.*", F.lit("last").alias("role")))
                 .unionByName(reached.withColumn("role", F.lit("reached")), allowMissingColumns=True))
        path = f"{self.path}/state/batch={batch_id}"
        self.own.add(path, batch_id)
        state.write.mode("overwrite").parquet(path)
        self.own.remove_before(decoded.sparkSession, batch_id - 1)

    def read(self, spark: SparkSession) -> DataFrame:
        """All alerts if the input ended here: those written, and those among
        the versions still held back."""
        held = price_drops(self._state(spark).where("role != 'reached'"))
        ids = batch_folders(spark, f"{self.path}/alerts")
        if not ids:
            return held
        return spark.read.schema(ALERT_SCHEMA).parquet(*[f"{self.path}/alerts/batch={i}" for i in ids]).unionByName(held)


def watch_price_drops(feed: DataFrame, run: str, partitions: int, available_now: bool = True,
                      idle_minutes: float = 10) -> StreamingQuery:
    """Start price-drop alerts on a topic stream of so many partitions. They
    go to the `PriceDropTable` in `run`/drops; a restart on the same `run`
    goes on where the last one stopped. On a stream that keeps running, a
    partition without messages delays alerts by `idle_minutes` at most; stored
    messages are read in any order of partitions, so there all are awaited."""
    decoded = decode_feed(feed, field_list("zpid", "timestamp", "price"))
    writer = (decoded.writeStream.foreachBatch(PriceDropTable(f"{run}/drops", partitions, None if available_now else idle_minutes))
              .option("checkpointLocation", f"{run}/checkpoint").queryName("price_drop_alerts"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def price_drop_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Listings that arrive with a price at least 5% below the one they last
    arrived with, over the topic stream."""
    run = new_run_dir(spark, "price-drop-alerts")
    partitions = read_table(spark, base, "feed_messages").select("topic", "partition").distinct().count()
    await_query(watch_price_drops(feed_stream(spark, base), run, partitions))
    return PriceDropTable(f"{run}/drops", partitions).read(spark)


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names, on the same independent decode as the statistics jobs; tests
# compare the streams above with it.
PRICE_DROP_ALERTS_SQL = DECODED_LISTINGS_SQL + """
SELECT topic, "partition", "offset", zpid, ts AS "timestamp", previous_price, price AS new_price,
       (previous_price - price) / previous_price * 100 AS drop_pct
FROM (
  SELECT *, lag(price) OVER (PARTITION BY zpid ORDER BY broker_ts, "partition", "offset") AS previous_price
  FROM decoded WHERE zpid IS NOT NULL AND price IS NOT NULL
) WHERE previous_price > 0 AND price <= 0.95::DOUBLE * previous_price
"""

LISTING_SESSIONS_SQL = DECODED_LISTINGS_SQL + """
, marked AS (
  SELECT zpid, ts, broker_ts, "partition", "offset",
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM decoded WHERE zpid IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY zpid ORDER BY ts, broker_ts, "partition", "offset")
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY zpid ORDER BY ts, broker_ts, "partition", "offset"
                              ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT zpid, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS messages
FROM numbered GROUP BY zpid, session
"""
