"""K-nearest neighbours against a brute-force scan, with far-off and
invalid coordinates (points made up for the test)."""

import math
import random

from listingflow.operators.nearest import EARTH_RADIUS_KM, candidate_pairs, k_nearest


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_k_nearest_matches_brute_force(spark):
    rnd = random.Random(3)
    pts = []
    for i in range(400):
        g = rnd.choice(["a", "b", "c"])
        lat, lon = 34 + rnd.gauss(0, 0.05), -118 + rnd.gauss(0, 0.05)
        if i % 50 == 0:
            lat, lon = 0.0, 0.0
        if i % 77 == 0:
            lat, lon = lon, lat
        pts.append((f"{i:04d}", g, lat, lon))
    pts.append(("lonely", "d", 34.0, -118.0))
    # A group with fewer points than are asked for, and many at one place.
    pts += [("e1", "e", 34.27, -118.95), ("e2", "e", 34.25, -118.88), ("e3", "e", 34.25, -118.85)]
    pts += [(f"s{i:02d}", "a", 34.01, -118.01) for i in range(20)]
    df = spark.createDataFrame(pts, "id string, g string, lat double, lon double")
    got = {}
    for r in k_nearest(df, ["g"], 5).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["comp_id"], r["distance_km"]))
    for pid, g, lat, lon in pts:
        others = [(_hav((lat, lon), (b[2], b[3])), b[0]) for b in pts if b[1] == g and b[0] != pid]
        others.sort()
        want = [(i + 1, c, d) for i, (d, c) in enumerate(others[:5])]
        have = sorted(got.get(pid, []))
        assert [h[1] for h in have] == [w[1] for w in want], pid
        assert all(abs(h[2] - w[2]) < 1e-6 for h, w in zip(have, want))


def test_pairs_grow_in_line_with_a_dense_city(spark):
    rnd = random.Random(4)
    pts = [(str(i), "a", 34 + rnd.gauss(0, 0.05), -118 + rnd.gauss(0, 0.05)) for i in range(8000)]
    few, many = (candidate_pairs(spark.createDataFrame(pts[:n], "id string, g string, lat double, lon double"), ["g"], 5).count()
                 for n in (4000, 8000))
    assert many < 2.5 * few and many < 8000 * 200
