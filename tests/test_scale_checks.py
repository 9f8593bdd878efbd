"""Checks whose groups only grow large enough to matter at the larger
scale of the test tables."""

from tests import test_current, test_more_reports, test_statistics
from tests.conftest import data_dir


def test_quantiles_at_larger_scale(spark):
    test_current.test_price_quantiles_within_rank_error(spark, data_dir("sf0.1"))
    test_more_reports.test_event_lag_quantiles_within_rank_error(spark, data_dir("sf0.1"))


def test_distinct_estimates_at_larger_scale(spark):
    test_statistics.test_approx_distinct_listings_within_bounds(spark, data_dir("sf0.1"))


def test_exact_medians_at_larger_scale(spark):
    test_current.test_price_per_sqft_by_city(spark, data_dir("sf0.1"))


def test_flagship_matches_reference_sql_everywhere(spark):
    from listingflow.plans import statistics
    from tests.test_reference_sql import test_job_matches_reference_sql

    for scale in ("sf0.1", "odd"):
        test_job_matches_reference_sql(spark, data_dir(scale), statistics.city_minute_stats_batch,
                                       statistics.CITY_MINUTE_STATS_BATCH_SQL)
