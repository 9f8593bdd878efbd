"""Model jobs checked against the quality they promise."""

import collections
import statistics as pystats

from pyspark.sql import functions as F

from listingflow.plans import models
from listingflow.sources.tables import read_table
from tests import reference as ref


def _latest_source(base):
    best = {}
    for r in ref.load(base, "listing_source"):
        if r["event_time"] is None:
            continue
        if r["zpid"] not in best or r["event_time"] > best[r["zpid"]]["event_time"]:
            best[r["zpid"]] = r
    return best


def test_geo_clusters_are_lloyd_fixed_points(spark, base):
    rows = models.geo_clusters(spark, base).collect()
    pts = {z: (r["latitude"], r["longitude"]) for z, r in _latest_source(base).items()
           if r["latitude"] is not None and r["longitude"] is not None}
    assert {r["zpid"] for r in rows} == set(pts)
    centres = {r["cluster"]: (r["centre_lat"], r["centre_lon"]) for r in rows}
    assert len(centres) == min(20, len(set(pts.values())))
    members = collections.defaultdict(list)
    for r in rows:
        members[r["cluster"]].append(pts[r["zpid"]])
    for c, ps in members.items():
        assert abs(sum(p[0] for p in ps) / len(ps) - centres[c][0]) < 1e-6 * max(1, abs(centres[c][0]))
        assert abs(sum(p[1] for p in ps) / len(ps) - centres[c][1]) < 1e-6 * max(1, abs(centres[c][1]))

    def d2(p, c):
        return (p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2

    for r in rows:
        p = pts[r["zpid"]]
        assert d2(p, centres[r["cluster"]]) <= min(d2(p, c) for c in centres.values()) * (1 + 1e-6) + 1e-12
    total = sum(d2(pts[r["zpid"]], centres[r["cluster"]]) for r in rows)
    by_city = collections.defaultdict(list)
    src = _latest_source(base)
    for z, p in pts.items():
        by_city[src[z]["city"]].append(p)
    city_total = 0.0
    for ps in by_city.values():
        m = (sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps))
        city_total += sum(d2(p, m) for p in ps)
    assert total <= 1.5 * city_total


def test_price_model_beats_area_baseline(spark, base):
    ex = {z: r for z, r in _latest_source(base).items()
          if r["price"] is not None and r["price"] > 0 and r["living_area"] is not None}
    hold = {z for z in ex if int(z) % 10 == 0}
    train = [r for z, r in ex.items() if z not in hold and r["living_area"] > 0]
    per_city = collections.defaultdict(list)
    for r in train:
        per_city[r["city"]].append(r["price"] / r["living_area"])
    overall = pystats.median(r["price"] / r["living_area"] for r in train)
    base_err = pystats.median(
        abs(ex[z]["living_area"] * (pystats.median(per_city[ex[z]["city"]]) if per_city.get(ex[z]["city"])
                                    else overall) - ex[z]["price"]) / ex[z]["price"] for z in hold)
    got = {r["zpid"]: r["predicted_price"] for r in models.listing_price_model(spark, base).collect()}
    assert set(got) == hold
    err = pystats.median(abs(got[z] - ex[z]["price"]) / ex[z]["price"] for z in hold)
    assert err < base_err, (err, base_err)


def test_empty_clusters_move_to_far_points(spark):
    rows = [(str(i), float(i // 10), 0.0) for i in range(40)]
    pts = spark.createDataFrame(rows, "zpid string, latitude double, longitude double")
    assert sorted(models.settled_centres(pts, [(0.0, 0.0)] * 4)) == [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]
    assert set(models.settled_centres(pts.limit(10), [(5.0, 5.0)] * 3)) >= {(0.0, 0.0)}


def test_price_model_takes_many_cities(spark, base):
    src = read_table(spark, base, "listing_source").withColumn("city", F.concat("city", F.lit(" "), F.crc32("zpid") % 200))
    examples = models.price_examples(src)
    examples = models.with_area_estimate(examples, examples.where("not holdout"))
    assert examples.select("city").distinct().count() > 100
    predicted = models.predict_prices(examples)
    assert predicted.where("predicted_price > 0").count() == examples.where("holdout").count()
