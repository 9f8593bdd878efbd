"""Jobs compared with their reference SQL run by DuckDB on the same tables."""


import duckdb
import pytest

from listingflow.plans import archive, current, feed, feed_health, histories, source_table, statistics
from listingflow.streaming import jobs, listing_streams, live
from tests.helpers import close, norm, rows_of

TABLES = ["feed_messages", "listing_source", "archive_lines", "group_offsets", "cities"]

CASES = [
    (feed_health.consumer_lag, feed_health.CONSUMER_LAG_SQL),
    (feed_health.start_offsets_for_time, feed_health.START_OFFSETS_FOR_TIME_SQL),
    (feed_health.feed_rate_per_partition, feed_health.FEED_RATE_PER_PARTITION_SQL),
    (feed_health.compacted_topic_view, feed_health.COMPACTED_TOPIC_VIEW_SQL),
    (feed_health.resume_positions, feed_health.RESUME_POSITIONS_SQL),
    (statistics.city_minute_stats_batch, statistics.CITY_MINUTE_STATS_BATCH_SQL),
    (jobs.city_minute_stats_console, statistics.CITY_MINUTE_STATS_BATCH_SQL),
    (jobs.city_minute_stats_upsert, statistics.CITY_MINUTE_STATS_BATCH_SQL),
    (jobs.city_minute_stats_to_index, statistics.CITY_MINUTE_STATS_TO_INDEX_SQL),
    (jobs.city_hour_stats, statistics.CITY_HOUR_STATS_SQL),
    (jobs.city_sliding_stats, statistics.CITY_SLIDING_STATS_SQL),
    (jobs.city_type_stats, statistics.CITY_TYPE_STATS_SQL),
    (statistics.city_type_rollup, statistics.CITY_TYPE_ROLLUP_SQL),
    (statistics.city_day_stats, statistics.CITY_DAY_STATS_SQL),
    (histories.listing_activity, histories.LISTING_ACTIVITY_SQL),
    (histories.hot_listings, histories.HOT_LISTINGS_SQL),
    (histories.listing_change_log, histories.LISTING_CHANGE_LOG_SQL),
    (current.listing_latest_state, current.LISTING_LATEST_STATE_SQL),
    (jobs.listing_latest_state, current.LISTING_LATEST_STATE_SQL),
    (feed_health.open_house_parse, feed_health.OPEN_HOUSE_PARSE_SQL),
    (jobs.dedup_feed, feed_health.DEDUP_FEED_SQL),
    (jobs.tail_records, feed_health.TAIL_RECORDS_SQL),
    (jobs.archive_topic_by_date, feed_health.ARCHIVE_TOPIC_BY_DATE_SQL),
    (feed.quarantine_bad_messages, feed_health.QUARANTINE_BAD_MESSAGES_SQL),
    (archive.archive_relayout, archive.ARCHIVE_RELAYOUT_SQL),
    (archive.archive_compaction, archive.ARCHIVE_COMPACTION_SQL),
    (feed_health.late_message_report, feed_health.LATE_MESSAGE_REPORT_SQL),
    (source_table.validate_listing_source, source_table.VALIDATE_LISTING_SOURCE_SQL),
    (listing_streams.price_drop_alerts, listing_streams.PRICE_DROP_ALERTS_SQL),
    (listing_streams.listing_sessions, listing_streams.LISTING_SESSIONS_SQL),
    (jobs.city_stats_fan_out, statistics.CITY_STATS_FAN_OUT_SQL),
    (jobs.file_stream_city_stats, statistics.FILE_STREAM_CITY_STATS_SQL),
    (archive.archive_replay_stats, statistics.ARCHIVE_REPLAY_STATS_SQL),
    (feed.decode_feed_to_table, feed.DECODE_FEED_TO_TABLE_SQL),
    (feed_health.field_quality_report, feed_health.FIELD_QUALITY_REPORT_SQL),
    (feed_health.schema_drift_report, feed_health.SCHEMA_DRIFT_REPORT_SQL),
    (archive.archive_file_report, archive.ARCHIVE_FILE_REPORT_SQL),
    (source_table.derive_listing_fields, source_table.DERIVE_LISTING_FIELDS_SQL),
    (source_table.listing_invariant_check, source_table.LISTING_INVARIANT_CHECK_SQL),
    (live.stats_stream_resume, live.STATS_STREAM_RESUME_SQL),
    (live.archive_resume, feed_health.ARCHIVE_TOPIC_BY_DATE_SQL),
]


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(v) for v in row) for row in rel.fetchall()]


def _key(t):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in t)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__name__}" for c in CASES])
def test_job_matches_reference_sql(spark, base, job, sql):
    cols, want = duck(base, sql)
    got = sorted(rows_of(job(spark, base), cols), key=_key)
    want = sorted(want, key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)
