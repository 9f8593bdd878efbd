"""Jobs on the typed listing table: rule checks, validation before
publishing, derived fields, message encoding and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import listings_table as lt
from listingflow.operators.materialize import shared
from listingflow.sources import tables
from listingflow.streaming.runtime import new_run_dir


def listing_invariant_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows checked and violations of each of the producer's value rules."""
    return lt.invariant_counts(tables.listing_source(spark, base))


def write_validated(source: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write each distinct valid row of the typed table once to the clean
    table and the failing rows, with their status, to the quarantine. Both
    paths must be new. Returns all distinct rows with copies and status."""
    checked = shared(lt.validate_rows(source))
    checked.where("status = 'ok'").drop("status", "copies").write.parquet(clean_path)
    checked.where("status <> 'ok'").write.parquet(quarantine_path)
    return checked


def validate_listing_source(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean table and the quarantine; returns the distinct typed
    rows with their number of copies and validation status."""
    run = new_run_dir(spark, "validate-listing-source")
    checked = write_validated(tables.listing_source(spark, base), f"{run}/clean", f"{run}/quarantine")
    return checked.select("zpid", "event_time", "copies", "status")


def derive_listing_fields(spark: SparkSession, base: str, url_prefix: str = lt.DEFAULT_URL_PREFIX) -> DataFrame:
    """Address, detail URL, rent estimate and tax-assessed value per row."""
    return lt.derive_listing_fields(tables.listing_source(spark, base), url_prefix)


def encode_listings(spark: SparkSession, base: str) -> DataFrame:
    """The JSON message body of every typed listing row."""
    return lt.encode_listings(tables.listing_source(spark, base))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the jobs above with it. Products are doubles.
DERIVE_LISTING_FIELDS_SQL = """
SELECT zpid, event_time,
       'https://www.homefeed.example/homedetails/' || replace(street_address, ' ', '-') || '-' || city || '-'
         || state || '-' || zipcode || '/' AS detail_url,
       street_address || ', ' || city || ', ' || state || ' ' || zipcode AS address,
       CAST(trunc(price * CAST(0.004 AS DOUBLE)) AS INTEGER) AS rent_zestimate,
       CAST(trunc(price * CAST(0.7 AS DOUBLE)) AS INTEGER) AS tax_assessed_value
FROM listing_source
"""

LISTING_INVARIANT_CHECK_SQL = """
WITH r AS (
  SELECT 'bathrooms_range' AS rule, bathrooms IS NOT NULL AND bedrooms IS NOT NULL AS checked,
         NOT (bathrooms >= 1 AND bathrooms <= bedrooms + 2) AS bad FROM listing_source
  UNION ALL SELECT 'living_area_range', living_area IS NOT NULL AND bedrooms IS NOT NULL,
         NOT (400.0::DOUBLE * bedrooms <= living_area AND living_area <= 800.0::DOUBLE * bedrooms) FROM listing_source
  UNION ALL SELECT 'zestimate_range', zestimate IS NOT NULL AND price IS NOT NULL,
         NOT (trunc(0.9::DOUBLE * price) <= zestimate AND zestimate <= 1.1::DOUBLE * price) FROM listing_source
  UNION ALL SELECT 'bedrooms_range', bedrooms IS NOT NULL, NOT (bedrooms BETWEEN 1 AND 12) FROM listing_source
  UNION ALL SELECT 'lot_area_range', lot_area_value IS NOT NULL, NOT (lot_area_value BETWEEN 0.1 AND 8.0)
         FROM listing_source
  UNION ALL SELECT 'price_range', price IS NOT NULL, NOT (price BETWEEN 400000 AND 100000000) FROM listing_source
  UNION ALL SELECT 'price_change_range', price_change IS NOT NULL AND price IS NOT NULL,
         NOT (abs(price_change) <= 0.1::DOUBLE * price) FROM listing_source
  UNION ALL SELECT 'price_change_date', date_price_changed IS NOT NULL AND event_time IS NOT NULL,
         NOT (abs(date_price_changed - epoch_ms(event_time)) <= 2592000000) FROM listing_source
)
SELECT rule, count(*) FILTER (WHERE checked) AS checked, count(*) FILTER (WHERE checked AND bad) AS violations
FROM r GROUP BY rule
"""


def generate_listings(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """A synthetic twin of every listing id in the typed table: one generated
    listing per distinct zpid, keeping the id, with every other value drawn
    by the producer's rules over the reference cities. Useful to load-test
    the feed at the table's own scale without copying real listings."""
    from pyspark.sql import functions as F

    from listingflow.operators.generate import generate_listings as generate

    ids = tables.listing_source(spark, base).select(F.col("zpid").try_cast("long").alias("id")).where(
        "id IS NOT NULL").distinct()
    return generate(ids, tables.cities(spark, base), seed, keep_ids=True)

VALIDATE_LISTING_SOURCE_SQL = """
WITH distinct_rows AS (
  SELECT *, count(*) AS copies FROM listing_source GROUP BY ALL
)
SELECT zpid, event_time, copies,
       CASE WHEN event_time IS NULL THEN 'null_event_time' WHEN city IS NULL THEN 'null_city'
            WHEN price IS NULL THEN 'null_price' WHEN home_type IS NULL THEN 'null_home_type' ELSE 'ok' END AS status
FROM distinct_rows
"""
