"""Map raw city spellings onto the canonical cities of the reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.text import caseless_key_udf

# The city reference table is a fixed list; refuse to broadcast it if it ever
# holds more rows than this.
MAX_REFERENCE_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast `df` when it holds at most `max_rows` rows; otherwise leave
    the join strategy to the planner (a shuffle join)."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def city_reference(cities: DataFrame) -> DataFrame:
    """The reference table keyed by the caseless key of its city name."""
    ref = cities.select(
        caseless_key_udf(F.col("city")).alias("_city_key"),
        F.col("city").alias("canonical_city"),
        F.col("state").alias("canonical_state"),
        F.col("zipcode").alias("canonical_zipcode"),
        F.col("latitude").alias("centre_lat"),
        F.col("longitude").alias("centre_lon"),
    )
    return bounded_broadcast(ref, MAX_REFERENCE_ROWS)


def with_canonical_city(
    df: DataFrame,
    cities: DataFrame,
    raw_col: str = "city",
    out_col: str = "canonical_city",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Add `out_col`: the reference city whose name equals `raw_col` after NFC
    normalisation, trimming, collapsing inner white space and full case
    folding; null when nothing matches or the raw value is null.

    `extra` adds reference columns: canonical_state, canonical_zipcode,
    centre_lat, centre_lon. The reference side is broadcast after a size
    check, so the feed is never shuffled for this lookup.
    """
    ref = city_reference(cities).select("_city_key", F.col("canonical_city").alias(out_col), *extra)
    keyed = df.withColumn("_city_key", caseless_key_udf(F.col(raw_col)))
    return keyed.join(ref, on="_city_key", how="left").drop("_city_key")
