"""Generated listings keep the producer's ranges and dependencies, and the
same ids give the same rows under any partitioning."""

from pyspark.sql import functions as F

from listingflow.operators.generate import HOME_TYPES, generate_listings
from listingflow.operators.listings_table import invariant_counts
from listingflow.sources import tables


def test_generated_rows_follow_the_rules(spark, base):
    ids = spark.range(20000)
    df = generate_listings(ids, tables.cities(spark, base), seed=3).cache()
    rules = {r["rule"]: (r["checked"], r["violations"]) for r in invariant_counts(df).collect()}
    for rule, (checked, bad) in rules.items():
        assert bad == 0, rule
    assert rules["bedrooms_range"][0] == 20000
    rows = df.select("price", "home_type", "city", "zestimate", "rent_zestimate", "tax_assessed_value",
                     "lot_area_value", "open_house", "event_time").collect()
    n = len(rows)
    bands = [sum(1 for r in rows if lo <= r["price"] <= hi) / n
             for lo, hi in ((400_000, 1_000_000), (1_000_001, 3_000_000), (3_000_001, 10_000_000),
                            (10_000_001, 100_000_000))]
    for share, want in zip(bands, (0.4, 0.3, 0.2, 0.1)):
        assert abs(share - want) < 0.02
    assert {r["home_type"] for r in rows} == set(HOME_TYPES)
    assert len({r["city"] for r in rows}) == tables.cities(spark, base).count()
    for r in rows:
        assert r["rent_zestimate"] == int(r["price"] * 0.004)
        assert r["tax_assessed_value"] == int(r["price"] * 0.7)
        assert round(r["lot_area_value"], 4) == r["lot_area_value"]
    assert abs(sum(1 for r in rows if r["open_house"] is None) / n - 0.5) < 0.02


def test_generation_ignores_partitioning(spark, base):
    cities = tables.cities(spark, base)
    a = generate_listings(spark.range(0, 3000, numPartitions=1), cities)
    b = generate_listings(spark.range(0, 3000, numPartitions=7).repartition(5), cities)
    cols = [c for c in a.columns]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


def test_generated_ids_are_spaced_in_time(spark, base):
    df = generate_listings(spark.range(3), tables.cities(spark, base), start="2026-03-01 00:00:00", step_ms=2000)
    times = sorted(r[0] for r in df.select(F.unix_millis("event_time")).collect())
    assert [t - times[0] for t in times] == [0, 2000, 4000]
