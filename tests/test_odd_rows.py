"""A subset of the plain-Python checks over the small copy of the tables
that carries nulls, repeated rows and repeated keys."""

import pytest

from tests import test_current, test_feed_health, test_histories, test_more_reports, test_source_table
from tests import test_statistics, test_streaming
from tests.conftest import data_dir

CHECKS = [
    test_statistics.test_city_minute_stats_batch,
    test_statistics.test_city_type_rollup,
    test_statistics.test_city_day_stats,
    test_statistics.test_running_listing_count,
    test_current.test_listing_latest_state,
    test_current.test_top_priced_listings,
    test_current.test_price_per_sqft_by_city,
    test_current.test_price_outliers,
    test_histories.test_listing_change_log,
    test_feed_health.test_late_message_report,
    test_feed_health.test_field_quality_law,
    test_more_reports.test_dedup_feed,
    test_more_reports.test_comparable_listings_brute_force,
    test_more_reports.test_city_name_normalization,
    test_more_reports.test_activity_by_hour,
    test_source_table.test_invariant_check,
    test_source_table.test_validate_listing_source,
    test_streaming.test_index_holds_exactly_the_closed_windows,
    test_streaming.test_archive_topic_by_date,
    test_streaming.test_price_drop_alerts,
]


@pytest.mark.parametrize("check", CHECKS, ids=[c.__name__ for c in CHECKS])
def test_on_odd_rows(spark, check):
    check(spark, data_dir("odd"))
